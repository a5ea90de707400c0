"""The article catalogue: validation and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.text import trim_ws
from engagekit.schemas import NEWS, SPLITS

TEXT_COLUMNS = [f.name for f in NEWS.fields if f.name not in ("news_id", "split")]


def _empty_to_null(name: str):
    return F.when(F.col(name) == "", F.lit(None)).otherwise(F.col(name)).alias(name)


def valid_news_rows(news: DataFrame):
    """Condition of a usable catalogue row: a known split and a non-blank id."""
    return F.col("split").isin(*SPLITS) & F.col("news_id").isNotNull() & (trim_ws(F.col("news_id")) != "")


def ingest_news(news: DataFrame, verbatim: tuple[str, ...] = ()) -> DataFrame:
    """One clean row per (split, news_id).

    Rows with an unknown split or a null or blank id are set aside (see
    ``rejected_news``).  Text is kept verbatim except that an empty string
    becomes null, unless the column is one of ``verbatim``.  Rows equal in (split, news_id) are copies, so keeping any one
    of them is exact.
    """
    return (
        news.where(valid_news_rows(news))
        .dropDuplicates(["split", "news_id"])
        .select("news_id", "split", *[c if c in verbatim else _empty_to_null(c) for c in TEXT_COLUMNS])
    )


def rejected_news(news: DataFrame) -> DataFrame:
    """Rows that ``ingest_news`` sets aside."""
    return news.where(~F.coalesce(valid_news_rows(news), F.lit(False)))


def clean_category(col):
    """Null or the whole value 'nan' becomes 'unknown'; other values are kept verbatim."""
    return F.when(col.isNull() | (col == "nan"), F.lit("unknown")).otherwise(col)
