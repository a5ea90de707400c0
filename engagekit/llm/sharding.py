"""Shards of nearly equal size through fixed virtual slots.

Records are hashed into thousands of slots, a number that never changes.  A
small map says which shard owns each slot.  It is drawn up from the bytes in the
slots, and adding a shard or evening out sizes edits the map: only the
slots that change hands move, and every record's slot stays what it was.

Each edit of the map is stored as a new version, so readers of an older one are
not disturbed, and a mistaken edit can be taken back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.session import materialize

SLOTS = 4096
SHARDS = 8
#: Slots move until the largest shard is within this share of the mean, or no move helps.
TOLERANCE = 0.001


@dataclass
class SlotMap:
    """The shard that owns each slot."""

    version: int
    owner: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store as the next version below ``folder``; an existing version is never written over."""
        rows = spark.createDataFrame(list(enumerate(self.owner)), "virtual_slot int, shard int")
        rows.coalesce(1).write.mode("error").parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> "SlotMap":
        rows = spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()
        return cls(version, [r["shard"] for r in rows])


def rebalance(sizes: list[int], shards: int, before: SlotMap | None = None, tolerance: float = TOLERANCE) -> SlotMap:
    """The map after an edit that evens out the bytes of ``shards`` shards, moving few slots.

    ``sizes`` has the bytes of every slot.  Slots without a shard, or whose
    shard is gone, go to the lightest one, largest first.  Then slots go from
    the heaviest shard to the lightest as long as that brings the two closer.
    """
    owner = list(before.owner) if before else [-1] * len(sizes)
    if len(owner) != len(sizes):
        raise ValueError(f"the map has {len(owner)} slots and not {len(sizes)}")
    load, held = [0] * shards, [set() for _ in range(shards)]
    homeless = [slot for slot, shard in enumerate(owner) if not 0 <= shard < shards]

    def move(slot: int, shard: int) -> None:
        if 0 <= owner[slot] < shards and slot in held[owner[slot]]:
            held[owner[slot]].remove(slot)
            load[owner[slot]] -= sizes[slot]
        owner[slot] = shard
        held[shard].add(slot)
        load[shard] += sizes[slot]

    for slot, shard in enumerate(owner):
        if 0 <= shard < shards:
            move(slot, shard)
    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        move(slot, min(range(shards), key=lambda s: (load[s], len(held[s]), s)))
    mean = sum(sizes) / shards
    while True:
        heavy, light = max(range(shards), key=lambda s: (load[s], -s)), min(range(shards), key=lambda s: (load[s], s))
        gap = load[heavy] - load[light]
        # Neither shard should cross the mean, or it would have to give back or fetch slots later.
        wanted = min(load[heavy] - mean, mean - load[light])
        useful = [slot for slot in held[heavy] if 0 < sizes[slot] < gap]
        if gap <= tolerance * mean or not useful:
            return SlotMap(before.version + 1 if before else 1, owner)
        move(min(useful, key=lambda s: (abs(sizes[s] - wanted), s)), light)


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from nothing but its key."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """(bytes, records) of every slot, from the columns ``virtual_slot`` and ``size``."""
    sizes, counts = [0] * slots, [0] * slots
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[row["virtual_slot"]], counts[row["virtual_slot"]] = row["size"], row["n"]
    return sizes, counts


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """(id, size, text_crc32, virtual_slot) of every document, written once.

    ``size`` is the UTF-8 length of the text and one byte for its end; a null
    text has no bytes.  Documents are told apart by id and text, so many
    documents without an id, or with the same one, still spread over slots.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(F.encode(text, "UTF-8"))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32")
    )
    return materialize(rows.withColumn("virtual_slot", virtual_slot(F.col("id"), F.col("text_crc32"), slots=slots)), "document-sizes")


def place(records: DataFrame, slot_map: SlotMap, counts: list[int]) -> DataFrame:
    """Add ``shard`` and ``place``, the record's number in its shard, from 0 without gaps.

    Records are numbered within their slots, and the slots of a shard follow
    each other, so no task has to sort a shard.
    """
    filled = [0] * (max(slot_map.owner) + 1)
    starts = []
    for slot, shard in enumerate(slot_map.owner):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += counts[slot]
    owners = records.sparkSession.createDataFrame(starts, "virtual_slot int, shard int, before long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return records.withColumn("place", F.row_number().over(in_slot) - 1).join(F.broadcast(owners), "virtual_slot").withColumn(
        "place", F.col("before") + F.col("place")
    ).drop("before")
