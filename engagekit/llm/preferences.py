"""Chat formatting of preference data.

A preference pair is two conversations, one chosen and one rejected.  The turns
that both begin with are rendered once as the prompt; what follows becomes a
pair of completions whose segments say which text the model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def gather_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns): the (role, text) turns of each conversation in order, repeated rows counted once.

    Turns without a conversation id belong to none and are left out.
    """
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return turns.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    equal = F.zip_with(F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter), lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(equal, False).cast("int")
    return F.when(first_difference == 0, shorter).otherwise(first_difference - 1)


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(ROLE_END))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """All turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def masked_segments(turns: Column) -> Column:
    """(text, trained) segments of all turns; only what the assistant writes, its end mark included, is trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")),
    )))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt`` and both conversations replaced by the masked segments of their completions.

    Null texts and roles are rendered as empty, and a null conversation as one
    without turns.  Two equal conversations have two empty completions.
    """
    filled = pairs.withColumns({c: F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in (chosen, rejected)})
    shared = common_turns(F.col(chosen), F.col(rejected))

    def rest(turns: str) -> Column:
        return masked_segments(F.slice(turns, shared + 1, F.size(turns)))

    return filled.withColumns({
        "prompt": render(F.slice(chosen, F.lit(1), shared)), chosen: rest(chosen), rejected: rest(rejected),
    })
