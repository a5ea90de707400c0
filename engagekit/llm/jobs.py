"""Jobs over the tables of a data folder, each a function of (spark, data folder).

They read whole tables, apply one operator with its production settings and
return one row per document, or per piece of one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import (
    centroids, decontamination, divergence, language_id, license_scan, line_dedup, packing, quality, repeated_text, sharding,
    simhash, toxicity,
)
from engagekit.session import new_output_path

FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == 0, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by byte context trees fitted on the training folds."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~is_held_out(F.col("doc_id"))))
    result = language_id.identify(model, F.col("text"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), result.alias("r")).select(
        "doc_id", "held_out", "r.lang_pred", "r.score", "r.bits_per_byte"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that it shares with an earlier one."""
    cleaned = line_dedup.remove_shared_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("document.doc_id", "n_removed_lines", "document.text")


def tokenizer_vocabulary() -> str:
    """The 50k byte-level BPE vocabulary in the folder that TOKENIZER_DIR names, without a file ending."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 2048-token sequences that mirror the corpus's mix of sources."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_vocabulary())


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, verbatim or with other numbers and names."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the fences of its language and source."""
    return quality.judge_quality(_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, by trees fitted on labelled documents of the training folds."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    keep = {"doc_id": F.col("doc_id"), "held_out": is_held_out(F.col("doc_id"))}
    return toxicity.score(model, docs, keep).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence texts and notices that documents hold."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"), license_scan.known_licenses(spark))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when 100-byte strings that occur earlier go, and a digest of the rest."""
    cut = repeated_text.remove_repeated_text(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding with its squared distance, the inertia of the clustering and its centroids' digests."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", order, dimensions=64)
    inertia = {r["cluster"]: int(r["total"]) for r in found.assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")
    ).collect()}
    digests = [
        (c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(found.centroids)
    ]
    clusters = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every source differs from the others of its language, and the terms that set it apart."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, such that all shards have nearly the same number of bytes, and its place there."""
    records = sharding.measure(_table(spark, data_dir, "documents"))
    sizes, counts = sharding.slot_sizes(records)
    slot_map = sharding.rebalance(sizes, sharding.SHARDS)
    slot_map.save(spark, new_output_path(spark, "slot-map"))
    return sharding.place(records, slot_map, counts).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
