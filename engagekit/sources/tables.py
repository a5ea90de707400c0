"""Read a raw table of a data folder with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` read with the declared schema of ``name``.

    Declaring the schema keeps the column types fixed whatever the files say,
    and lets Catalyst prune columns and push filters into the scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
