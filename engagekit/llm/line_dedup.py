"""Line-level deduplication: blocks of lines that an earlier document has are deleted.

Every block of lines that a document has in common with an earlier one, that is
one with a smaller id, is deleted from it, wherever the block stands in either.

1. Documents overlap if they share enough rare lines, that is lines that few
   documents have.  Each document is paired with the earlier one with which it
   shares most of them, so there are never more pairs than documents.
2. Patience diff aligns the two, and the aligned blocks go.
3. An alignment keeps one order and knows one partner.  So what it leaves is cut
   into its shortest runs of lines with enough characters: the one that starts,
   and the one that ends, at each line.  Each run is looked up once, by hash, for
   the smallest id that holds it.  A run in a million documents makes a million
   matches and not a million squared, and nothing has to be left out for being
   frequent or short.

Runs within an aligned block need no look-up: an earlier document has them, so
this one is never the first that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.patience import common_blocks
from engagekit.llm.repeated_text import RollingHash
from engagekit.session import discard, materialize

#: Common blocks with fewer characters stay: short phrases and notices recur by themselves.
BLOCK_CHARS = 100
#: A line is rare if at most so many documents have it.
RARE_HOLDERS = 10
#: Documents overlap if the rare lines that they share make up at least this part of the earlier one.
#: So the lines sent for all alignments are at most ten times the lines of the corpus.
OVERLAP = 0.1

_KEPT = "array<struct<start:int,length:int>>"
#: The first hash of a run is a polynomial of its lines' hashes, modulo a prime, and the second one modulo 2 ** 64.
_SECOND_BASE = 0xD6E8FEB86659FD93
_BASE, _PRIME = 1_469_598_103_934_665_603, (1 << 61) - 1


def run_bounds(chars: np.ndarray, block_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end line of the shortest runs with ``block_chars`` characters that start or end at each line."""
    before = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
    ends = np.searchsorted(before, before[:-1] + block_chars)
    starts = np.searchsorted(before, before[1:] - block_chars, side="right") - 1
    places = np.arange(len(chars))
    from_here, to_here = ends <= len(chars), starts >= 0
    bounds = np.concatenate([
        np.stack([places[from_here], ends[from_here]], axis=1), np.stack([starts[to_here], places[to_here] + 1], axis=1),
    ])
    code = np.unique(bounds[:, 0] * (len(chars) + 1) + bounds[:, 1])
    return code // (len(chars) + 1), code % (len(chars) + 1)


def _sequences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, copy, hashes, chars): the lines of every distinct text of an id; ``copy`` tells texts of one id apart."""
    lines = F.split(text_col, "\n")
    return docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("copy"),
        F.transform(lines, lambda x: F.xxhash64(F.btrim(x))).alias("hashes"),
        F.transform(lines, lambda x: F.length(F.btrim(x))).alias("chars"),
    ).dropDuplicates(["id", "copy"])


def overlapping_documents(sequences: DataFrame) -> DataFrame:
    """(id, copy, partner): for each document the earlier one that shares most rare lines with it, if they overlap."""
    held = sequences.select("id", "copy", F.size("hashes").alias("n_lines"), F.explode(F.array_distinct("hashes")).alias("line"))
    rare = held.groupBy("line").agg(
        F.count(F.lit(1)).alias("holders"), F.min(F.struct("id", "copy", "n_lines")).alias("partner")
    ).where(F.col("holders").between(2, RARE_HOLDERS))
    shared = held.join(rare.select("line", "partner"), "line").where("partner.id < id")
    overlaps = shared.groupBy("id", "copy", "partner").agg(F.count(F.lit(1)).alias("n_shared"))
    most_first = F.struct((-F.col("n_shared")).alias("order"), "partner")
    return (
        overlaps.where(F.col("n_shared") >= OVERLAP * F.col("partner.n_lines"))
        .groupBy("id", "copy").agg(F.min(most_first)["partner"].alias("partner"))
    )


def aligned_blocks(hashes: np.ndarray, chars: np.ndarray, earlier: np.ndarray | None, block_chars: int) -> list[tuple[int, int]]:
    """First and past-the-end line of the blocks with ``block_chars`` characters that align with ``earlier``."""
    if earlier is None:
        return []
    blocks = [(start, start + length) for start, _, length in common_blocks(hashes.tolist(), earlier.tolist())]
    return [(start, end) for start, end in blocks if chars[start:end].sum() >= block_chars]


def _blocks_and_runs(sequences: DataFrame, block_chars: int) -> DataFrame:
    """(id, copy, n_lines, start, end, aligned, run, check): aligned blocks, and all runs outside them by two hashes."""
    partners = overlapping_documents(sequences).select(
        "id", "copy", F.col("partner.id").alias("partner_id"), F.col("partner.copy").alias("partner_copy")
    )
    lines = sequences.select(F.col("id").alias("partner_id"), F.col("copy").alias("partner_copy"), F.col("hashes").alias("earlier"))
    earlier = partners.join(lines, ["partner_id", "partner_copy"]).select("id", "copy", "earlier")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = [1]
        for batch in batches:
            sizes, runs = [], []
            starts, ends, checks, aligned = ([np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, bool))
            for hashes, chars, other in zip(batch["hashes"], batch["chars"], batch["earlier"]):
                blocks = aligned_blocks(hashes, chars, other, block_chars)
                aligned_to = np.zeros(len(hashes), np.int64)
                for start, end in blocks:
                    aligned_to[start:end] = end
                start, end = run_bounds(chars, block_chars)
                outside = end > aligned_to[start]
                start, end = start[outside], end[outside]
                while len(powers) <= len(hashes):
                    powers.append(powers[-1] * _BASE % _PRIME)
                prefix = list(accumulate(hashes.tolist(), lambda p, h: (p * _BASE + h) % _PRIME, initial=0))
                runs += [0] * len(blocks)
                runs += [(prefix[e] - prefix[s] * powers[e - s]) % _PRIME for s, e in zip(start.tolist(), end.tolist())]
                checks += [np.zeros(len(blocks), np.int64), RollingHash(hashes, _SECOND_BASE).of(start, end).view(np.int64)]
                aligned += [np.ones(len(blocks), bool), np.zeros(len(start), bool)]
                starts += [np.array([a for a, _ in blocks], np.int64), start]
                ends += [np.array([b for _, b in blocks], np.int64), end]
                sizes.append(len(blocks) + len(start))
            of = np.repeat(np.arange(len(batch)), sizes)
            yield pd.DataFrame({
                "id": batch["id"].to_numpy()[of], "copy": batch["copy"].to_numpy()[of],
                "n_lines": batch["chars"].map(len).to_numpy()[of],
                "start": np.concatenate(starts), "end": np.concatenate(ends), "aligned": np.concatenate(aligned),
                "run": np.array(runs, np.int64), "check": np.concatenate(checks),
            })

    id_type = sequences.schema["id"].dataType.simpleString()
    return sequences.join(earlier, ["id", "copy"], "left").mapInPandas(
        find, f"id {id_type}, copy long, n_lines int, start int, end int, aligned boolean, run long, check long"
    )


def shared_lines(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """(id, copy, kept, n_removed): the runs of lines that stay in each document that loses some."""
    sequences = materialize(_sequences(docs, id_col, text_col), "line-hashes")
    cuts = materialize(_blocks_and_runs(sequences, block_chars), "line-runs")
    runs = cuts.where("not aligned")
    first = materialize(
        runs.groupBy("run", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("run", "check", "first"),
        "first-holders",
    )
    place = ["id", "copy", "n_lines", "start", "end"]
    repeated = runs.join(first, ["run", "check"]).where("first < id").select(*place)
    found = cuts.where("aligned").select(*place).unionByName(repeated).groupBy("id", "copy").agg(
        F.max("n_lines").alias("n_lines"), F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for id_, copy, n_lines, starts, ends in batch.itertuples(index=False):
                depth = np.bincount(starts, minlength=n_lines + 1) - np.bincount(ends, minlength=n_lines + 1)
                stays = np.cumsum(depth[:-1]) == 0
                edges = np.flatnonzero(np.diff(stays.astype(np.int8), prepend=0, append=0)).tolist()
                kept = [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]
                done.append((id_, copy, kept, n_lines - int(stays.sum())))
            yield pd.DataFrame(done, columns=["id", "copy", "kept", "n_removed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    out = materialize(found.mapInPandas(cut, f"id {id_type}, copy long, kept {_KEPT}, n_removed int"), "kept-lines")
    discard(sequences, cuts, first)
    return out


def remove_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """(document, n_removed_lines): every row of ``docs`` as a struct, with its text's shared blocks deleted.

    A null id or text is left as it is and shares nothing.  Rows with the same
    id are never compared with each other.  A text of ``block_chars`` characters
    or more that occurs before as a whole becomes empty.
    """
    edits = shared_lines(docs, id_col, text_col, block_chars)
    # The texts move once, to their edits, at every size; the edits of a partition fit in its hash table.
    edits = edits.hint("shuffle_hash")
    packed = docs.select(F.struct("*").alias("document"))
    id_, text = F.col("document").getField(id_col), F.col("document").getField(text_col)
    joined = packed.join(edits, (id_ == edits["id"]) & (F.xxhash64(text) == edits["copy"]), "left")
    lines = F.split(text, "\n")
    left = F.flatten(F.transform("kept", lambda r: F.slice(lines, r["start"] + 1, r["length"])))
    return joined.select(
        F.col("document").withField(text_col, F.when(F.col("kept").isNull(), text).otherwise(F.array_join(left, "\n"))).alias("document"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed_lines"),
    )
