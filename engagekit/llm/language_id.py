"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over bytes: a node is the up to ``max_order``
bytes before a position and holds the counts of the byte that follows.  A byte
unseen in a context costs that context's escape probability and is then
predicted by the next shorter context (escape method C with exclusion), down to
a uniform guess.  The counts are frozen after training, so the code length of
each (context, byte) is worked out once; scoring a text is a table lookup per
byte.  The language whose tree encodes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from engagekit.llm.buffers import utf8_bytes

UNDETERMINED = "und"
MAX_ORDER = 3
#: Upper bound (expected value) on the training documents of one language.
TRAINING_DOCS_PER_LANGUAGE = 1_500
#: Contexts seen less often than this in all languages together are left out of the trees.
MIN_CONTEXT_COUNT = 8
#: Where no limit was learnt, texts that even their best model needs more bits a byte for are in no known language.
REJECT_BITS_PER_BYTE = 7.0
#: A learnt limit is this quantile of the bits a byte of texts in the language, and so many bits more.
LIMIT_QUANTILE, LIMIT_MARGIN = 0.99, 0.5
#: Limits are learnt for texts from 2 to the first power to 2 to the last power characters, each from so many texts at least.
LIMIT_POWERS, LIMIT_TEXTS = range(3, 12), 30

_CHUNK = 1 << 18
RESULT = "lang_pred string, score double, bits_per_byte double"


@dataclass
class ContextTrees:
    """Frozen trees of all languages, as lookup tables.

    ``classes`` maps a byte to its class (0 stands for the start of a text, 1
    for every byte never seen in training), ``nodes`` maps the classes of the
    last ``order`` bytes to the deepest tree node that matches them, and
    ``bits[node * n_classes + class]`` holds the code length per language.
    """

    languages: list[str]
    order: int
    classes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @property
    def n_classes(self) -> int:
        return int(self.classes.max(initial=1)) + 1

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of every text under every language (rows x languages), and the texts' bytes."""
        data, bounds = utf8_bytes(texts)
        sizes = np.diff(bounds)
        total = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        starts = bounds[:-1][full]
        for low in range(0, len(data), _CHUNK):
            high = min(low + _CHUNK, len(data))
            context = max(0, low - self.order)
            symbols = self.classes[data[context:high]].astype(np.int32)
            code = np.zeros(high - low, np.int32)
            first = np.searchsorted(starts, context)
            last = np.searchsorted(starts, high)
            for back in range(self.order, 0, -1):
                before = np.zeros(high - low, np.int32)
                shifted = symbols[max(0, low - back - context) : high - back - context]
                before[high - low - len(shifted) :] = shifted
                # The bytes before a text's start belong to another text.
                for step in range(back):
                    at = starts[first:last] + step
                    at = at[(at >= low) & (at < high) & (step < sizes[full[first:last]])]
                    before[at - low] = 0
                code = code * self.n_classes + before
            cost = self.bits[self.nodes[code] * self.n_classes + symbols[low - context :]]
            row = np.searchsorted(starts, low, side="right") - 1
            edges = np.concatenate([[low], starts[row + 1 : last]]) - low
            total[full[row : row + len(edges)]] += np.add.reduceat(cost, edges, axis=0, dtype=np.float64)
        return total, sizes


def gram_codes(text: str, order: int) -> Iterator[np.ndarray]:
    """Each byte of ``text`` with the ``order`` bytes before it as one number, in pieces of ``_CHUNK`` bytes."""
    padded = np.concatenate([np.full(order, 256, np.int16), np.frombuffer(text.encode(), np.uint8)])
    for low in range(0, len(padded) - order, _CHUNK):
        part = padded[low : low + _CHUNK + order].astype(np.int64)
        code = np.zeros(len(part) - order, np.int64)
        for k in range(order + 1):
            code = code * 512 + part[k : k + len(code)]
        yield code


def _counted(language: str, codes: list[np.ndarray]) -> pd.DataFrame:
    gram, n = np.unique(np.concatenate(codes), return_counts=True)
    return pd.DataFrame({"lang": language, "gram": gram, "n": n})


def count_contexts(docs: DataFrame, text: str, lang: str, order: int = MAX_ORDER) -> DataFrame:
    """(lang, gram, n): how often each byte follows each full context, start of text as byte 256."""

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, group in batch.groupby("lang"):
                found, size = [], 0
                for code in (code for value in group["text"] for code in gram_codes(value, order)):
                    found.append(code)
                    size += len(code)
                    if size >= _CHUNK:
                        yield _counted(language, found)
                        found, size = [], 0
                if found:
                    yield _counted(language, found)

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return rows.mapInPandas(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(counts: pd.DataFrame, order: int = MAX_ORDER, min_count: int = MIN_CONTEXT_COUNT) -> ContextTrees:
    """Work out the code length of every (context, byte) of every language from the counts."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return ContextTrees([], 0, np.ones(256, np.uint8), np.zeros(1, np.int32), np.zeros((2, 0), np.float32))
    symbols = np.stack([counts["gram"].to_numpy() // 512 ** (order - k) % 512 for k in range(order + 1)], axis=1)
    seen = np.unique(symbols[symbols < 256])
    classes = np.ones(256, np.uint8 if len(seen) < 250 else np.uint16)
    classes[seen] = np.arange(2, len(seen) + 2)
    size = len(seen) + 2
    symbols = np.where(symbols == 256, 0, classes[np.minimum(symbols, 255)].astype(np.int64))
    language = np.searchsorted(languages, counts["lang"].to_numpy())
    n = counts["n"].to_numpy()

    # The root: a uniform guess over all byte classes, corrected by the order-0 counts below.
    probability = np.full((1, len(languages), size), 1 / 256)
    nodes = np.zeros(1, np.int64)
    tables = [probability]
    base = 0
    for depth in range(order + 1):
        context = np.zeros(len(n), np.int64)
        for k in range(order - depth, order):
            context = context * size + symbols[:, k]
        kept, inverse = np.unique(context, return_inverse=True)
        often = np.bincount(inverse, n) >= (min_count if depth else 0)
        kept, new = kept[often], (np.cumsum(often) - 1)[inverse]
        mine = often[inverse]
        table = np.zeros((len(kept), len(languages), size))
        np.add.at(table, (new[mine], language[mine], symbols[mine, order]), n[mine])
        parent_of = nodes[kept % max(1, size ** (depth - 1))] if depth else np.zeros(len(kept), np.int64)
        parent = np.concatenate(tables)[parent_of]
        total, distinct = table.sum(axis=2, keepdims=True), (table > 0).sum(axis=2, keepdims=True)
        left = 1 - np.where(table > 0, parent, 0).sum(axis=2, keepdims=True)
        escape = distinct / np.maximum(total + distinct, 1) / np.maximum(left, 1e-9)
        known = np.where(table > 0, table / np.maximum(total + distinct, 1), escape * parent)
        tables.append(np.where(total > 0, known, parent))
        base += len(tables[-2])
        # Longer histories first fall back to the node of their suffix.
        deeper = nodes[np.arange(size**depth) % max(1, size ** (depth - 1))] if depth else np.zeros(1, np.int64)
        deeper[kept] = base + np.arange(len(kept))
        nodes = deeper
    bits = -np.log2(np.maximum(np.concatenate(tables), 1e-12))
    bits = np.ascontiguousarray(bits.transpose(0, 2, 1).reshape(-1, len(languages)), np.float32)
    return ContextTrees(languages, order, classes, nodes.astype(np.int32), bits)


def _sample(docs: DataFrame, text: str, lang: str, docs_per_language: int) -> DataFrame:
    """About ``docs_per_language`` random labelled texts of each language."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    share = F.lit(0)
    for name, size in sizes.items():
        share = F.when(F.col(lang) == name, int(min(1.0, docs_per_language / size) * 1_000_003)).otherwise(share)
    return known.where(F.pmod(F.xxhash64(F.length(text), text), F.lit(1_000_003)) < share)


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = TRAINING_DOCS_PER_LANGUAGE
) -> ContextTrees:
    """Trees fitted on a random sample of about ``docs_per_language`` labelled texts of each language.

    Rows without a text or a language are not used; with no other rows the
    result knows no language and finds every text undetermined.  Whole texts are counted
    on Spark; only the counts of distinct byte grams come to the driver, and
    the sample bounds them.
    """
    return build_trees(count_contexts(_sample(docs, text, lang, docs_per_language), text, lang).toPandas())


def identify(model: ContextTrees, text: Column) -> Column:
    """struct(lang_pred, score, bits_per_byte) of ``text``.

    ``score`` is the chance of the best language against the runner-up, from
    the difference of their code lengths.  A null text or one without a letter
    is 'und' with score 0 and no bits_per_byte.
    """

    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])

    @arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not model.languages:
                yield pa.array([{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts), result_type)
                continue
            bits, sizes = model.code_lengths(texts)
            best = bits.argmin(axis=1)
            ranked = np.sort(bits, axis=1)
            lead = ranked[:, 1] - ranked[:, 0] if len(model.languages) > 1 else 8.0 * sizes - ranked[:, 0]
            score = 1 / (1 + np.exp2(-np.clip(lead, -60, 60)))
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            names = np.where(has_letter, np.array(model.languages, object)[best], UNDETERMINED)
            density = pa.array(ranked[:, 0] / np.maximum(sizes, 1), mask=~has_letter)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.where(has_letter, score, 0.0)), density],
                ["lang_pred", "score", "bits_per_byte"],
            )

    return scored(text)


def learn_limits(model: ContextTrees, docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The most bits a byte that texts of each language need, by length; ``docs`` must not be those the trees are fitted on.

    Short texts vary more and get wider limits, learnt from the beginnings of all labelled texts.
    """
    sizes = docs.sparkSession.createDataFrame([(1 << k,) for k in LIMIT_POWERS], "size int")
    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    starts = texts.join(F.broadcast(sizes), F.length("text") >= F.col("size"))
    scored = starts.select("lang", "size", identify(model, F.col("text").substr(F.lit(1), F.col("size"))).alias("r"))
    # As a filter the condition would score every text a second time.
    bits = F.when(F.col("r.lang_pred") == F.col("lang"), F.col("r.bits_per_byte"))
    rows = scored.select("lang", "size", bits.alias("bits")).groupBy("lang", "size").agg(
        F.percentile_approx("bits", LIMIT_QUANTILE).alias("bits"), F.count("bits").alias("n")
    ).where(F.col("n") >= LIMIT_TEXTS).collect()
    found = {(r["lang"], r["size"]): r["bits"] + LIMIT_MARGIN for r in rows}
    limits = {}
    for name in model.languages:
        limits[name] = []
        for k in LIMIT_POWERS:
            wider = limits[name][-1] if limits[name] else REJECT_BITS_PER_BYTE
            limits[name].append(min(found.get((name, 1 << k), wider), wider))
    return limits


def limit_of(limits: dict[str, list[float]], result: Column, text: Column) -> Column:
    """The most bits a byte for a text of its length in the language that ``identify`` found."""
    power = F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int") - LIMIT_POWERS[0]
    limit = F.lit(REJECT_BITS_PER_BYTE)
    for name, values in limits.items():
        at = F.least(power, F.lit(len(values) - 1))
        limit = F.when((result["lang_pred"] == name) & (at >= 0), F.get(F.array(*map(F.lit, values)), at)).otherwise(limit)
    return limit


def is_rejected(result: Column, most_bits: Column | float = REJECT_BITS_PER_BYTE) -> Column:
    """True for texts in no known language: 'und', or poorly predicted by every tree."""
    return (result["lang_pred"] == UNDETERMINED) | (result["bits_per_byte"] > most_bits)
