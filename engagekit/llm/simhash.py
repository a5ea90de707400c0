"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles, so near copies differ in few bits.  Two fingerprints within
``MAX_BITS`` differing bits are linked, and linked documents form a group.

Finding the links: cut the 64 bits into ``MAX_BITS + 1`` blocks.  Fingerprints
within ``MAX_BITS`` bits agree in at least one whole block, so each distinct
fingerprint is dealt to one shard per block, named by the block's value.  Every
shard is a BK-tree: children hang under their parent by their integer Hamming
distance to it, and a search follows only edges within the radius.  The trees
travel to the tasks that search them by one shuffle; no tree of all documents
is ever gathered or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from engagekit.llm.bk_tree import linked_to
from engagekit.llm.buffers import utf8_bytes
from engagekit.llm.components import connected_components
from engagekit.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Row b holds the eight bits of byte b.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    lanes = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    ones = (lanes @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of UTF-8 ``text``; 0 without words.

    Letters A-Z count as lower case, and words are what ASCII white space
    separates.  A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        hashes = [digest(b" ".join(words), HASH_SEED)]
    else:
        hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*(words[k:] for k in range(shingle_words)))]
    return _majority(np.array(hashes, np.uint64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a long; 0 for a null text."""

    @arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        data, bounds = utf8_bytes(texts)
        raw = memoryview(np.ascontiguousarray(data))
        return pa.array(
            [fingerprint_of(bytes(raw[a:b]), shingle_words) for a, b in zip(bounds, bounds[1:])], pa.int64()
        )

    return of_batch(text)


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """(shard, fp): each fingerprint once per block, under the block's place and value."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    blocks = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
        )
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    return prints.select("fp", F.explode(F.array(*blocks)).alias("shard")).select("shard.*", "fp")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join the same fingerprints as all pairs within ``max_bits`` bits do.

    ``prints`` holds distinct fingerprints in ``fp``.  A shard returns a link
    from each fingerprint to the first of those it is joined with in the shard,
    so its output grows with its size and not with its pairs.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            last = (batch["block"] == batch["block"].iloc[-1]) & (batch["value"] == batch["value"].iloc[-1])
            held.append(batch[~last])
            if not last.all():
                yield links(pd.concat(held))
                held = []
            held.append(batch[last])
        if held:
            yield links(pd.concat(held))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        change = (rows[["block", "value"]].diff() != 0).any(axis=1).to_numpy()
        points = rows["fp"].to_numpy()
        first = linked_to(points.view(np.uint64), np.cumsum(change), max_bits)
        far = first != np.arange(len(points))
        return pd.DataFrame({"a": points[far], "b": points[first[far]]})

    dealt = _shards(prints, max_bits).repartition("block", "value").sortWithinPartitions("block", "value", "fp")
    return dealt.mapInPandas(search, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Repeated ids and texts stay separate rows.  Rows with a null id
    have their fingerprint's group too; the group is null if it has no other id.
    """
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints"
    )
    prints = materialize(rows.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_links(prints, max_bits))
    labelled = prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    group_of = materialize(
        materialize(labelled, "fingerprint-groups").join(materialize(least, "group-ids"), "component").select("fp", "component_id"),
        "fingerprint-labels",
    )
    return rows.join(group_of, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
