"""Removal of long byte strings that occur before in the corpus, by prefix-free parsing.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in its own.

Sorting all suffixes of a corpus sorts its repetitive text again and again.
Prefix-free parsing sorts each distinct piece once:

1. A rolling hash picks one trigger in every string of ``LENGTH`` bytes, the
   smallest hash of a few bytes in it.  Neighbouring strings with the same
   trigger form a phrase, so equal strings lie in phrases of equal triggers.
2. Equal phrases are one entry of the dictionary, at the place where the corpus
   has it first.  All strings in later occurrences are repeats.
3. Strings of different entries can only be equal if these share a trigger.
   The strings of such entries are sorted, and all but the first in corpus
   order are repeats.
4. The parse, which says where each phrase stands, takes the repeats back to
   the documents.

Strings are told apart by two 64-bit hashes, not by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from engagekit.llm.buffers import utf8_bytes
from engagekit.session import materialize

LENGTH = 100
TRIGGER_BYTES = 56

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_CHUNK = 1 << 21
#: Rows of one id with different texts are told apart by so many bits of the text's hash.
_VERSIONS = 1 << 15

_PHRASE = "trigger long, phrase long, id long, version int, start int, width int"


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0 ... base ** size modulo 2 ** 64."""
    powers = np.full(size + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of all substrings of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray, base: int):
        size = 1 << len(data).bit_length()
        self.scale = _powers(pow(base, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(base, size)[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.scale[: len(self.sums)][start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
        return value ^ (value >> np.uint64(29))


def phrases(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, trigger, phrase, start, width) of the phrases of several texts laid end to end.

    The strings of a phrase start at ``start`` and the ``width`` bytes after it.
    """
    n = len(data)
    valid = np.zeros(n + 1, np.int32)
    long = np.diff(bounds) >= LENGTH
    np.add.at(valid, bounds[:-1][long], 1)
    np.add.at(valid, bounds[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    rolling = RollingHash(data, _BASES[0])
    grams = rolling.of(slice(0, n - TRIGGER_BYTES + 1), slice(TRIGGER_BYTES, n + 1))
    # The smallest hash of each string, the leftmost of equal ones: spans double until they cover it.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = 1, LENGTH - TRIGGER_BYTES + 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, starts, side="right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(trigger) != 0) | (np.diff(text) != 0)]))
    first, last = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1]
    trigger = trigger[new]
    phrase = rolling.of(first, last + LENGTH) + ((trigger - first) * 256 + last - first).astype(np.uint64)
    return text[new], grams[trigger].view(np.int64), phrase.view(np.int64), first - bounds[text[new]], last - first


def _by_size(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts with about ``_CHUNK`` bytes."""
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CHUNK, side="right")) - 1)
        yield at, end
        at = end


def _parse(texts: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, bounds = utf8_bytes(batch.column(2))
            for low, high in _by_size(bounds):
                text, *found = phrases(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
                trigger, phrase, start, width = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger), pa.array(phrase), pa.array(ids[low + text]), pa.array(versions[low + text]),
                     pa.array(start.astype(np.int32)), pa.array(width.astype(np.int32))],
                    ["trigger", "phrase", "id", "version", "start", "width"],
                )

    return texts.select("id", "version", "text").mapInArrow(parse, _PHRASE)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both hashes of every string of the entries listed with each text."""
    for batch in batches:
        found = []
        for text, entries in zip(batch["text"], batch["entries"]):
            data = np.frombuffer(text.encode(), np.uint8)
            first = np.array([e["start"] for e in entries])
            width = np.array([e["width"] for e in entries]) + 1
            start = np.repeat(first + width - np.cumsum(width), width) + np.arange(width.sum())
            found.append((*(RollingHash(data, base).of(start, start + LENGTH).view(np.int64) for base in _BASES), start))
        one, two, start = (np.concatenate(column) for column in zip(*found))
        sizes = [len(f[2]) for f in found]
        yield pd.DataFrame({
            "one": one, "two": two, "id": np.repeat(batch["id"].to_numpy(), sizes),
            "version": np.repeat(batch["version"].to_numpy(), sizes), "start": start.astype(np.int32),
        })


def _repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, version, spans): the byte ranges of each text that occur earlier."""
    same_trigger = Window.partitionBy("trigger")
    # Ranks and not row numbers: equal places are the same string of a repeated row.
    in_corpus_order = Window.partitionBy("trigger", "phrase").orderBy("id", "start")
    occurrences = _parse(texts).withColumns({
        "first": F.dense_rank().over(in_corpus_order) == 1,
        "alone": F.min("phrase").over(same_trigger) == F.max("phrase").over(same_trigger),
    })
    parsed = materialize(occurrences.where("not (first and alone)"), "repeated-phrases")
    entries = parsed.where("first").groupBy("id", "version").agg(F.collect_set(F.struct("start", "width")).alias("entries"))
    strings = texts.hint("merge").join(entries, ["id", "version"]).select("id", "version", "text", "entries").mapInPandas(
        _strings, "one long, two long, id long, version int, start int"
    )
    order = F.dense_rank().over(Window.partitionBy("one", "two").orderBy("id", "start"))
    later = strings.withColumn("order", order).where("order > 1").select("id", "version", "start", F.lit(0).alias("width"))
    return parsed.where("not first").select("id", "version", "start", "width").union(later).groupBy("id", "version").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("width") + LENGTH).alias("end"))).alias("spans")
    )


def _cut(text: Column, spans: Column) -> Column:
    """struct(n_bytes, n_removed, n_spans, kept) of a text without the given byte ranges."""

    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), ranges.to_pylist()):
            data = (text or "").encode()
            kept, at, n_spans = [], 0, 0
            open_until = -1
            for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                if start > open_until:
                    n_spans += 1
                    kept.append(data[max(at, 0) : start])
                open_until = max(open_until, end)
                at = open_until
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": n_spans, "kept": left})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut(text, spans)


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` holds the remaining bytes.

    Ids are integers.  A null text is empty.  A row with a null id is kept whole
    and nothing is compared with it.  Rows that share an id count as versions of
    one document, and equal rows are not repeats of each other.
    """
    version = F.pmod(F.xxhash64(text_col), F.lit(_VERSIONS)).cast("int")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    usable = texts.where("id is not null and text is not null")
    spans = materialize(_repeated_spans(usable), "repeated-spans").hint("shuffle_hash")
    joined = texts.join(spans, ["id", "version"], "left")
    return joined.select(F.col("id").alias(id_col), _cut(F.col("text"), F.col("spans")).alias("cut")).select(id_col, "cut.*")
