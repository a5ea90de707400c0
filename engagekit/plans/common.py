"""Shared inputs of the jobs: raw tables, the engagement table and the article
feature table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import engagement as eng
from engagekit.operators import features as feat
from engagekit.operators import impressions as imp
from engagekit.session import materialize, new_output_path, use_utc
from engagekit.sources.store import input_state
from engagekit.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


@dataclass
class Engagement:
    """The labelled engagement table and the training median it was labelled with."""

    table: DataFrame
    train_median: float | None


# Written engagement tables of this process by (Spark application, data folder,
# state of its files), so a table is derived anew once an input has changed.
# ``forget_derived_tables`` drops the memo (timing runs use it).
_ENGAGEMENT: dict[tuple[str, str, str], tuple[str, float | None]] = {}
# The impression lists that ``stored_tokens`` wrote, by the same keys.
_LISTS: dict[tuple[str, str, str], DataFrame] = {}


def forget_derived_tables() -> None:
    _ENGAGEMENT.clear()
    _LISTS.clear()


def _inputs(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the impression log with its validity, for jobs that read them more than once.

    The log without its repeated rows is written first, still packed, so they are
    removed once and each reader splits the lists without a shuffle.
    """
    key = _inputs(spark, data_dir)
    if key not in _LISTS:
        _LISTS[key] = materialize(imp.packed_lists(table(spark, data_dir, "behaviors")), "impression-lists")
    return imp.split_tokens(_LISTS[key])


def engagement(spark: SparkSession, data_dir: str) -> Engagement:
    """The engagement table with labels.

    The per-article aggregate is written to the shared folder before the median
    is taken, so the impression log is scanned and shuffled once, and later
    stages and jobs read article-grain rows instead of replaying the log.
    """
    key = _inputs(spark, data_dir)
    if key in _ENGAGEMENT:
        path, median = _ENGAGEMENT[key]
        base = spark.read.parquet(path)
    else:
        tokens = stored_tokens(spark, data_dir) if key in _LISTS else imp.all_tokens(table(spark, data_dir, "behaviors"))
        base = eng.engagement_base(imp.shown_articles(tokens), table(spark, data_dir, "news"))
        path = new_output_path(spark, "engagement")
        base.write.mode("overwrite").parquet(path)
        base = spark.read.parquet(path)
        median = eng.train_median_ctr(base)
        _ENGAGEMENT[key] = (path, median)
    return Engagement(eng.with_labels(base, median), median)


def article_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    """Engagement rows with the 22 text features (category_code not included)."""
    e = engagement(spark, data_dir)
    return feat.with_text_features(e.table), e.train_median


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = article_features(spark, data_dir)
    return rows.where(F.col("split") == "train")
