"""Benchmark decontamination that also catches re-parameterised questions.

Texts are reduced to templates: numbers, capitalised words and units of
measure become typed placeholders.  Windows of template words are joined by
their hash, so a question copied with other figures or names still meets its
original.  Names are also compared as plain words without regard to case, so a
copy in capitals or in lower case is found too.  A match counts only if the slots are filled consistently: where the
benchmark item repeats a number, name or unit, the document repeats its own, and
where they differ, the document's differ too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import materialize

#: Words in a template window.
WINDOW_WORDS = 8
#: Plain words that a benchmark window must hold: placeholders alone say nothing.
PLAIN_WORDS = 4
#: Share of an item's windows that a document must hold, consistently filled, to count as a leak.
LEAK_SHARE = 0.5

#: Units of measure, time and money.
UNITS = (
    "kg", "mg", "km", "cm", "mm", "ml", "mph", "lbs", "oz", "usd", "eur", "gbp",
    "gram", "grams", "kilogram", "kilograms", "pound", "pounds", "ounce", "ounces", "ton", "tons",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "kilometre", "kilometres",
    "inch", "inches", "mile", "miles", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents",
    "degree", "degrees", "percent",
)

_WORD = r"\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}]+"


def words(text: Column) -> Column:
    """The numbers and words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def template_word(word: Column) -> Column:
    """A word as it stands in a template: itself, or '<number>', '<unit>' or '<name>' (written with a capital)."""
    lower = F.lower(word)
    return (
        F.when(word.rlike(r"^\p{N}"), "<number>")
        .when(lower.isin(*UNITS), "<unit>")
        .when(lower != word, "<name>")
        .otherwise(word)
    )


def folded_word(word: Column) -> Column:
    """A word without regard to case: '<number>', '<unit>', or its lower-case form."""
    lower = F.lower(word)
    return F.when(word.rlike(r"^\p{N}"), "<number>").when(lower.isin(*UNITS), "<unit>").otherwise(lower)


#: The forms in which words are compared, as hashes.  Only items that templates cannot tell apart use 'exact'.
_FORMS = {"template": template_word, "folded": folded_word, "exact": F.lower}


def _with_forms(rows: DataFrame, forms: list[str]) -> DataFrame:
    """``rows`` with a column of word hashes for each form of their ``words``."""
    return rows.select("*", *[F.transform("words", lambda w: F.xxhash64(_FORMS[form](w))).alias(form) for form in forms])


def _windows(form: str, size: int) -> Column:
    """Hash of every window of ``size`` words in a form; empty for a shorter text.

    The form must be a column of the table: an expression would be worked out
    again for every window.
    """
    last = F.size(form) - size + 1
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(form, i, size)))
    return F.when(last > 0, hashes).otherwise(F.array().cast("array<long>"))


def _benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int, plain_words: int) -> DataFrame:
    """(window, item, item_at, form, size, filled) for the windows of all items; ``filled`` has the words.

    Windows with enough plain words stand in both template and folded form.
    An item without any has windows of exact words, or a single one if it is shorter.
    """
    rows = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    rows = _with_forms(rows, list(_FORMS)).withColumn("plain", F.transform("words", lambda w: ~F.startswith(template_word(w), F.lit("<"))))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    telling = F.filter(starts, lambda i: F.size(F.filter(F.slice("plain", i + 1, size), lambda x: x)) >= plain_words)
    rows = rows.withColumn("telling", F.when(F.size("words") >= size, telling).otherwise(F.array().cast("array<int>")))
    is_exact = F.size("telling") == 0
    places = rows.select("*", is_exact.alias("is_exact"), F.explode(F.when(is_exact, starts).otherwise(F.col("telling"))).alias("item_at"))
    forms = F.when(F.col("is_exact"), F.array(F.lit("exact"))).otherwise(F.array(F.lit("template"), F.lit("folded")))
    codes = F.when(F.col("form") == "exact", F.col("exact")).when(F.col("form") == "folded", F.col("folded")).otherwise(F.col("template"))
    return places.withColumn("form", F.explode(forms)).select(
        F.xxhash64(F.slice(codes, F.col("item_at") + 1, size)).alias("window"), "item", "item_at", "form",
        F.least(F.size("words"), F.lit(size)).alias("size"), F.slice("words", F.col("item_at") + 1, size).alias("filled"),
    )


def _consistent(pairs: Column) -> Column:
    """True if (item word, document word) pairs of the slots form a one-to-one mapping."""
    distinct = F.array_distinct(pairs)
    item_words = F.array_distinct(F.transform(distinct, lambda p: p["item_word"]))
    own_words = F.array_distinct(F.transform(distinct, lambda p: p["own_word"]))
    return (F.size(distinct) == F.size(item_words)) & (F.size(distinct) == F.size(own_words))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame,
    id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    window_words: int = WINDOW_WORDS, plain_words: int = PLAIN_WORDS, leak_share: float = LEAK_SHARE,
) -> DataFrame:
    """(id, item id, matched_windows, item_windows): the benchmark items that each document holds.

    Windows of all documents are compared.  Documents with a null id or text
    hold nothing, and neither do items with a null id or text or without a
    word.  Items shorter than a window, or with hardly a plain word, must occur in
    the same words.  Rows that repeat an id are judged together.
    """
    items = materialize(
        _benchmark_windows(benchmark.dropna(subset=[item_id, item_text]), item_id, item_text, window_words, plain_words),
        "benchmark-windows",
    )
    used = [(r["form"], r["size"]) for r in items.select("form", "size").distinct().collect()]
    forms = sorted({form for form, _ in used})
    texts = docs.dropna(subset=[id_col, text_col]).select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    every = F.array_distinct(F.concat(F.array().cast("array<long>"), *[_windows(form, size) for form, size in used]))
    windows = _with_forms(texts, forms).select("id", F.explode(every).alias("window"))
    suspects = materialize(
        windows.join(items.select("window").distinct(), "window").select("id").distinct(), "documents-with-matches"
    )

    # The words behind the windows are only looked at in documents that match somewhere.
    own = _with_forms(texts.join(suspects, "id"), forms)
    placed = [
        F.transform(_windows(form, size), lambda w, i: F.struct(
            w.alias("window"), i.alias("at"), F.slice("words", i + 1, size).alias("own"),
        )) for form, size in used
    ]
    nothing = F.array().cast("array<struct<window:long,at:int,own:array<string>>>")
    own_windows = own.select("id", F.explode(F.concat(nothing, *placed)).alias("w")).select("id", "w.*")
    slots = F.filter(
        F.zip_with("filled", "own", lambda a, b: F.struct(a.alias("item_word"), b.alias("own_word"))),
        lambda p: template_word(p["item_word"]).startswith("<"),
    )
    slots = F.transform(slots, lambda p: F.struct(F.lower(p["item_word"]).alias("item_word"), F.lower(p["own_word"]).alias("own_word")))
    matches = own_windows.join(items, "window")
    # Windows at the same distance come from one copy, whose slots must agree over its whole length.
    copies = matches.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("held"), F.flatten(F.collect_set(slots)).alias("slots")
    ).where(_consistent(F.col("slots")))
    held = copies.groupBy("id", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("matched_windows")
    )
    per_item = items.groupBy("item").agg(F.countDistinct("item_at").alias("item_windows"))
    leaks = held.join(per_item, "item").where(F.col("matched_windows") >= leak_share * F.col("item_windows"))
    return leaks.select(F.col("id").alias(id_col), F.col("item").alias(item_id), "matched_windows", "item_windows")
