"""Shards through virtual slots: even sizes, gapless places and edits that move little; all rows are made up."""

from __future__ import annotations

import random
import zlib

import pytest

from engagekit.llm import sharding

DOCS = "doc_id long, text string, shard string, size int"


def sharded(spark, rows, shards=4, slots=256):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS).repartition(3)
    records = sharding.measure(docs, slots=slots)
    sizes, counts = sharding.slot_sizes(records, slots)
    return sharding.place(records, sharding.rebalance(sizes, shards), counts).collect()


def test_shards_are_even_and_places_have_no_gaps(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randrange(200)) for i in range(3000)] + [(5000 + i, "the same text") for i in range(1500)]
    rows += [(9000, None), (9001, ""), (None, "a"), (None, "b"), (7, "again"), (7, "again"), (9002, "x" * 20_000)]
    got = sharded(spark, rows)
    assert sorted((r.id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    bytes_of, places = [0] * 4, [[] for _ in range(4)]
    for r in got:
        bytes_of[r.shard] += r.size
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert max(bytes_of) < 1.01 * sum(bytes_of) / 4
    assert sharded(spark, []) == []


def test_edits_move_few_bytes():
    rng = random.Random(2)
    sizes = [rng.randrange(1000) for _ in range(1000)] + [0] * 24
    first = sharding.rebalance(sizes, 8)
    grown = sharding.rebalance(sizes, 9, first)
    moved = sum(n for n, before, after in zip(sizes, first.owner, grown.owner) if before != after)
    to_the_new_one = sum(n for n, after in zip(sizes, grown.owner) if after == 8)
    assert abs(to_the_new_one * 9 / sum(sizes) - 1) < 0.01 and moved < 1.01 * to_the_new_one
    assert sharding.rebalance(sizes, 9, grown).owner == grown.owner and grown.version == 2
    shrunk = sharding.rebalance(sizes, 8, grown)
    loads = [sum(n for n, shard in zip(sizes, shrunk.owner) if shard == s) for s in range(8)]
    assert max(loads) < 1.01 * sum(sizes) / 8 and set(shrunk.owner) == set(range(8))
    with pytest.raises(ValueError, match="slots"):
        sharding.rebalance(sizes[:10], 8, first)


def test_maps_keep_their_versions(spark, tmp_path):
    first = sharding.rebalance([3, 1, 2], 2)
    second = sharding.rebalance([3, 1, 2], 3, first)
    for slot_map in (first, second):
        slot_map.save(spark, str(tmp_path))
    assert [sharding.SlotMap.load(spark, str(tmp_path), v) for v in (1, 2)] == [first, second]
    with pytest.raises(Exception, match="exist"):
        first.save(spark, str(tmp_path))
