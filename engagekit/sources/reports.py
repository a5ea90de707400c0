"""The insights report on storage: one JSON document, written and read back.

The report is a single row, so it is written as one JSON file.  Reading it
back uses the schema of the report that was written (the reader never infers
one), so maps stay maps and absent values come back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from engagekit.operators.insights import missing_sections


def write_insights(report: DataFrame, path: str) -> StructType:
    """Write the one-row report as a single JSON document under ``path``; returns its schema.

    Nulls are written as JSON ``null`` (``ignoreNullFields`` off), so every key
    is present in the file.
    """
    missing = missing_sections(report)
    if missing:
        raise ValueError(f"insights report lacks {missing}")
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return report.schema


def read_insights(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_insights`` with its schema."""
    return spark.read.schema(schema).json(path)
