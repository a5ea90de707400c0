"""How the sources of a language differ in their words.

Every source is compared with every other source of its language, over all
terms, and with the language as a whole, term by term.  The terms that stand out most
are found with a dominance skyband.  How much a term stands out rises with its
count in the source and falls with its count in the language, and ties go to the
term that sorts first.  So a term that ``top`` others match or beat in all three
cannot be among the first ``top``.  Each partition keeps only the terms dominated
by fewer; the skybands are merged, reduced the same way and ranked exactly.

Most terms occur in few sources.  A pair's sum over all terms is therefore that
of two sources without any words, corrected for the terms that one of them has, and again
for those that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.buffers import utf8_bytes
from engagekit.session import materialize

LEAST_DOCS = 3
TOP_TERMS = 200
#: Shares of words are whole numbers of this fraction of one.
SHARE_UNIT = 1_000_000_000

#: Texts that a task counts together, in bytes, and the most rows it passes on at once.
_BYTES_AT_A_TIME, _ROWS_AT_A_TIME = 1 << 25, 1 << 16
_BLOCK = 512
#: Up to so many sources, a batch's sums for all pairs of them are held in one table.
_FEW_SOURCES = 1000

#: Terms are runs of letters A to Z, taken as lower case, and of all characters beyond ASCII.
_AS_TERMS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _tally(langs: list[str], sources: list[str], texts: pa.Array) -> pa.Table:
    """(lang, source, term, n, docs) of some documents.

    Terms become numbers, so that all occurrences can be sorted at once.
    """
    data, bounds = utf8_bytes(texts)
    cleaned = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(_AS_TERMS[data])])
    split = pc.ascii_split_whitespace(cleaned)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words = split.flatten().dictionary_encode()
    names: dict[tuple[str, str], int] = {}
    group = np.array([names.setdefault(name, len(names)) for name in zip(langs, sources)], np.int64)
    n_terms = max(1, len(words.dictionary))
    met = (group[doc] * n_terms + words.indices.to_numpy()) * len(texts) + doc
    met.sort()
    key = met // len(texts)
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    in_docs = np.add.reduceat(np.diff(met, prepend=-1) != 0, starts, dtype=np.int64) if len(starts) else starts
    of_group, term = np.divmod(key[starts], n_terms)
    lang, source = (pa.array([name[i] for name in names], pa.string()).take(pa.array(of_group)) for i in (0, 1))
    found = pa.table({
        "lang": lang, "source": source, "term": words.dictionary.take(pa.array(term)).cast(pa.string()),
        "n": np.diff(starts, append=len(key)), "docs": in_docs,
    })
    # White space at the ends of a text leaves an empty term.
    return found.filter(pc.not_equal(found["term"], ""))


def _count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, as far as each task counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def counted() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            texts = pa.chunked_array([c.cast(pa.large_string()) for c in rows["text"].chunks]).combine_chunks()
            yield from _tally(rows["lang"].to_pylist(), rows["source"].to_pylist(), texts).to_batches(_ROWS_AT_A_TIME)
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > _BYTES_AT_A_TIME:
                yield from counted()
        if held:
            yield from counted()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences among ``total``, at least 1."""
    short = F.call_function("div", (n + 1) * F.lit(SHARE_UNIT), total + terms)
    # A frequent word of a large corpus times the unit exceeds 64 bits.
    scaled = (n + 1).cast("decimal(19,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    long = F.call_function("div", scaled, (total + terms).cast("decimal(19,0)"))
    return F.lit(1) + F.when(n < (1 << 63) // SHARE_UNIT - 1, short).otherwise(long)


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _dominators(counts: np.ndarray, lang_counts: np.ndarray, n: np.ndarray, lang_n: np.ndarray) -> np.ndarray:
    """How many of the terms held match or beat each of the given counts."""
    found = [
        ((counts[:, None] >= n[at : at + _BLOCK]) & (lang_counts[:, None] <= lang_n[at : at + _BLOCK])).sum(axis=0)
        for at in range(0, len(n), _BLOCK)
    ]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _skyband(rows: DataFrame, k: int) -> DataFrame:
    """The rows of each (lang, source) dominated by fewer than ``k`` others of it in the same partition.

    Partitions must be sorted by language, source and term.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, counts, lang_counts = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.empty:
                continue
            change = (batch["lang"] != batch["lang"].shift()) | (batch["source"] != batch["source"].shift())
            stays = []
            for _, part in batch.groupby(change.cumsum(), sort=False):
                if group != (part["lang"].iloc[0], part["source"].iloc[0]):
                    group, counts, lang_counts = (part["lang"].iloc[0], part["source"].iloc[0]), counts[:0], lang_counts[:0]
                # Many terms have the same counts, and most are dominated by terms held already.
                alike, which = np.unique(part[["n", "lang_n"]].to_numpy(), axis=0, return_inverse=True)
                left = np.flatnonzero(_dominators(counts, lang_counts, *alike.T)[which.ravel()] < k)
                kept = np.zeros(len(part), bool)
                for at in range(0, len(left), _BLOCK):
                    block = left[at : at + _BLOCK]
                    n, lang_n = part["n"].to_numpy()[block], part["lang_n"].to_numpy()[block]
                    # All terms held, and those before a term in its block, sort earlier than it.
                    in_block = np.triu((n[:, None] >= n) & (lang_n[:, None] <= lang_n), 1).sum(axis=0)
                    few = _dominators(counts, lang_counts, n, lang_n) + in_block < k
                    counts, lang_counts = np.append(counts, n[few]), np.append(lang_counts, lang_n[few])
                    kept[block[few]] = True
                stays.append(kept)
            yield batch[np.concatenate(stays)]

    return rows.mapInPandas(reduce, rows.schema)


def _standing_out(terms: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each source that it uses more than its language does."""
    order = ["lang", "source", "term"]
    rows = terms.where("p > q").select(*order, "n", "lang_n", _apart(F.col("p"), F.col("q")).alias("value"))
    bands = _skyband(rows.sortWithinPartitions(*order), top)
    merged = _skyband(bands.repartition("lang", "source").sortWithinPartitions(*order), top)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    return merged.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank")).where(
        F.col("rank") <= top
    )


def _shared_terms(terms: DataFrame) -> DataFrame:
    """(lang, source, item, value): per pair of sources, what the terms that both have change in the sum."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_term = pd.DataFrame()
        for batch in batches:
            # The last term may go on in the next batch.
            rows = pd.concat([open_term, batch])
            last = (rows["term"] == rows["term"].iloc[-1]) & (rows["lang"] == rows["lang"].iloc[-1]) if len(rows) else []
            open_term = rows[last]
            yield from pairs(rows[~last])
        yield from pairs(open_term)

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for lang, part in rows.groupby("lang"):
            code, names = pd.factorize(part["source"])
            sizes = part.groupby("term", sort=False).size().to_numpy()
            ends = np.repeat(np.cumsum(sizes), sizes)
            p, p0, at = part["p"].to_numpy(), part["p0"].to_numpy(), np.arange(len(part))
            total = np.zeros((len(names), len(names)) if len(names) <= _FEW_SOURCES else (0, 0), np.int64)
            # Each row meets the one ``step`` places on in its term, both ways round.
            for step in range(1, sizes.max()):
                at = at[at + step < ends[at]]
                for one, other in ((at, at + step), (at + step, at)):
                    a, b, a0, b0 = p[one], p[other], p0[one], p0[other]
                    value = (a - b) ** 2 // b - (a - b0) ** 2 // b0 - (a0 - b) ** 2 // b + (a0 - b0) ** 2 // b0
                    if total.size:
                        np.add.at(total, (code[one], code[other]), value)
                    else:
                        yield pd.DataFrame({"lang": lang, "source": names[code[one]], "item": names[code[other]], "value": value})
            one, other = np.nonzero(total)
            yield pd.DataFrame({"lang": lang, "source": names[one], "item": names[other], "value": total[one, other]})

    rows = terms.select("lang", "term", "source", "p", "p0").repartition("term", "lang").sortWithinPartitions("term", "lang")
    return rows.mapInPandas(add_up, "lang string, source string, item string, value long")


def _between_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum over all terms for every source and each other one of its language, ranked."""
    one = groups.select("lang", "source", "n_terms", F.col("p0").alias("a0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("b0"))
    without = one.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", (F.col("n_terms") * _apart(F.col("a0"), F.col("b0"))).alias("value")
    )
    # Terms with one count in a source are alike to every source that lacks them.
    alike = terms.groupBy("lang", "source", "p0", "p").agg(F.count("*").alias("times"))
    met = alike.join(other, "lang").where("source <> item")
    p, a0, b0 = F.col("p"), F.col("p0"), F.col("b0")
    as_one = met.select("lang", "source", "item", (F.col("times") * (_apart(p, b0) - _apart(a0, b0))).alias("value"))
    as_other = met.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * (_apart(b0, p) - _apart(b0, a0))).alias("value")
    )
    in_both = _shared_terms(terms)
    every = without.union(as_one).union(as_other).union(in_both)
    total = every.groupBy("lang", "source", "item").agg(F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return total.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def audit_sources(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_docs: int = LEAST_DOCS, top: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what each source of a language differs in.

    Part 'pair' has every other source of the language, part 'term' the ``top``
    terms that the source uses more than its language.  ``value`` is the squared
    difference of the shares over the second one.  Only terms in ``least_docs``
    documents of the language count.  A null text, language or source counts as
    '', and repeated rows as documents of their own.
    """
    filled = docs.select(*[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))
    ])
    counts = _count_terms(filled).repartition("term", "lang").groupBy("term", "lang", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    # By term first: sorting compares little more than the beginning of the first column.
    same_term = Window.partitionBy("term", "lang")
    in_lang = counts.select(
        "lang", "term", "source", "n", F.sum("n").over(same_term).alias("lang_n"), F.sum("docs").over(same_term).alias("lang_docs"),
        (F.min("source").over(same_term) == F.col("source")).alias("first"),
    )
    kept = materialize(in_lang.where(F.col("lang_docs") >= least_docs).drop("lang_docs"), "kept-terms")

    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    of_lang = of_source.groupBy("lang").agg(F.sum("n_source").alias("n_lang")).join(
        kept.groupBy("lang").agg(F.count_if("first").alias("n_terms")), "lang"
    )
    groups = filled.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
    empty = _share(F.lit(0), F.col("n_source"), F.greatest("n_terms", F.lit(1)))
    groups = materialize(groups.withColumn("p0", empty), "source-totals")

    terms = kept.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", "n", "lang_n", "p0",
        _share(F.col("n"), F.col("n_source"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("n_lang"), F.col("n_terms")).alias("q"),
    )
    return _standing_out(terms, top).union(_between_sources(terms, groups))
