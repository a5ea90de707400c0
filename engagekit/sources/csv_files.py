"""Result tables as standard CSV: a header row, fields quoted when needed and
quotes inside a field doubled (RFC 4180), so spreadsheets and other readers
get the same values back, also for text holding commas, quotes or line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header under ``path`` (replacing what is there)."""
    df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` with the given schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
