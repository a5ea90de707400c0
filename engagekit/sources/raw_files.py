"""Readers of the raw text files the tables come from.

* The article catalogue and the impression logs are headerless, tab-separated
  files, one folder (or file) per split: 8 catalogue columns (id, category,
  subcategory, title, abstract, url, title entities, abstract entities) and 5
  log columns (impression id, user, time, history, shown list).
* Uploaded headline lists are CSV files with a header.

Fields are read verbatim: no quote handling, no escapes, no "NA"-style null
words; only an empty field is null.  Every reader declares its schema, so
nothing is inferred, and adds the ``split`` column from the caller's mapping.
Each file is read by many tasks in parallel (``spark.sql.files.maxPartitionBytes``
cuts it), so a large log is never read by one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.operators.ordering import global_row_number
from engagekit.schemas import BEHAVIORS, NEWS
from engagekit.sources.uploads import read_headline_batch

_NEWS_FILE = T.StructType([f for f in NEWS.fields if f.name != "split"])
_BEHAVIORS_FILE = T.StructType([f for f in BEHAVIORS.fields if f.name != "split"])


def _tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _by_split(spark: SparkSession, paths: Mapping[str, str], schema: T.StructType, columns: list[str]) -> DataFrame:
    parts = [_tsv(spark, path, schema).withColumn("split", F.lit(split)) for split, path in paths.items()]
    return reduce(DataFrame.unionByName, parts).select(*columns)


def read_news_tsv(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """The catalogue from headerless TSV files, ``paths`` mapping split -> file or folder."""
    return _by_split(spark, paths, _NEWS_FILE, NEWS.fieldNames())


def read_behaviors_tsv(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """The impression logs from headerless TSV files, ``paths`` mapping split -> file or folder."""
    return _by_split(spark, paths, _BEHAVIORS_FILE, BEHAVIORS.fieldNames())


def read_headline_csv(spark: SparkSession, path: str, upload_id: int) -> DataFrame:
    """One uploaded CSV (with a header) as headline-batch rows.

    The header decides the columns: ``headline`` is required (the upload is
    rejected without it) and a missing ``category`` becomes 'news'.  Lines are
    numbered from 1 in file order.  Every column is read as text.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("inferSchema", False).csv(path)
    # Increasing in file order across partitions; numbered without a single-task sort.
    numbered = global_row_number(raw.withColumn("_order", F.monotonically_increasing_id()), ["_order"])
    lines = numbered.select(
        F.lit(upload_id).cast("long").alias("upload_id"),
        (F.col("row_idx") + 1).cast("int").alias("line_no"),
        *[c for c in raw.columns],
    )
    return read_headline_batch(lines)
