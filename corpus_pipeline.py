"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and works on the documents that the
stage before kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import decontamination, language_id, line_dedup, packing, simhash
from engagekit.llm.jobs import is_held_out, tokenizer_vocabulary
from engagekit.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    taught = docs.where(~is_held_out(F.col("doc_id")))
    for_limits = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = language_id.train(taught.where(~for_limits))
    limits = language_id.learn_limits(model, taught.where(for_limits))
    found = docs.select(F.struct("*").alias("document"), language_id.identify(model, F.col("text")).alias("found"))
    most_bits = language_id.limit_of(limits, F.col("found"), F.col("document.text"))
    return found.where(~language_id.is_rejected(F.col("found"), most_bits)).select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with nothing left go."""
    cleaned = line_dedup.remove_shared_lines(docs)
    return cleaned.where("n_removed_lines = 0 or document.text <> ''").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, and all documents without an id."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without an id are told apart by their texts."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text").cast("string")))
    found = decontamination.find_leaks(docs.select(key.alias("key"), "text"), benchmark, id_col="key")
    leaking = materialize(found.select("key").distinct(), "leaking-documents")
    return docs.join(leaking, key == leaking["key"], "left_anti")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in 2048-token sequences with an even mix of sources."""
    return packing.pack(docs, tokenizer_vocabulary())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            docs = materialize(docs, name.lower().replace(" ", "-"))
    return docs
