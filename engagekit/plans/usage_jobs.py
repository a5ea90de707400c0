"""Jobs over the application usage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import usage
from engagekit.plans.common import table
from engagekit.session import new_output_path
from engagekit.sources import usage_log
from engagekit.sources.store import growing_table, latest_version, new_version, publish


def parse_usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log, store good events and quarantined lines (append), return the events."""
    path = new_output_path(spark, "usage_log")
    usage_log.store_usage_log(table(spark, data_dir, "usage_log"), path)
    return usage_log.stored_events(spark, path)


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by name and in total over the good lines of the log.

    Malformed lines are stored aside (quarantined in ``<path>/lines``) with
    their count (``<path>/quarantine_count``).
    """
    path = new_output_path(spark, "usage_report")
    usage_log.store_usage_log(table(spark, data_dir, "usage_log"), path)
    quarantined = usage_log.stored_quarantine(spark, path)
    quarantined.agg(F.count(F.lit(1)).alias("quarantined_lines")).write.mode("overwrite").json(f"{path}/quarantine_count")
    return usage.usage_counts(usage_log.stored_events(spark, path))


def usage_log_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log: line_no, line, and the upload_id of lines that an upload added.

    It begins with the lines of the ``usage_log`` table as they are.
    """
    version = latest_version(spark, data_dir, "usage_log")
    if version is None:
        version = new_version(spark, data_dir, "usage_log")
        table(spark, data_dir, "usage_log").select("line_no", "line").write.parquet(f"{version}/lines")
        publish(spark, version)
    added = growing_table(spark, data_dir, "upload_events")
    # An empty write makes the folder readable before the first upload.
    spark.createDataFrame([], usage_log.ADDED_LINES).write.mode("append").parquet(added)
    return usage_log.grown_log(spark.read.parquet(f"{version}/lines"), spark.read.schema(usage_log.ADDED_LINES).parquet(added))


def record_uploads(spark: SparkSession, data_dir: str, uploads: DataFrame) -> None:
    """Add one ``batch_optimization`` line for each upload that has none yet.

    ``uploads`` has an ``upload_id`` and further columns, which go into the event's data.
    """
    log = usage_log_with_uploads(spark, data_dir)
    new = usage_log.upload_events(log, uploads)
    new.write.mode("append").parquet(growing_table(spark, data_dir, "upload_events"))


def log_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every uploaded headline list once in the stored usage log, and count the log's events as read back."""
    record_uploads(spark, data_dir, table(spark, data_dir, "headline_batch").select("upload_id").distinct())
    events = usage_log.with_parsed_line(usage_log_with_uploads(spark, data_dir)).where("good")
    return usage.usage_counts(events, added=F.col("upload_id").isNotNull())


def malformed_line_count(spark: SparkSession, data_dir: str) -> int:
    """How many log lines are set aside as malformed."""
    return usage_log.malformed_lines(table(spark, data_dir, "usage_log")).count()


def recent_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The latest n good events with their clock time."""
    return usage.recent_events(usage_log.parse_usage_log(table(spark, data_dir, "usage_log")), n)


# DuckDB restatement of ``usage_report`` over the raw ``usage_log`` table.
USAGE_REPORT_SQL = r"""
WITH p AS (
  SELECT line, try_cast(line AS JSON) AS j FROM usage_log
), good AS (
  SELECT json_extract_string(j, '$.event') AS event FROM p
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.timestamp') = 'VARCHAR'
    AND try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) IS NOT NULL
    AND NOT starts_with(trim(line), '{''')
)
SELECT event, false AS is_total, CAST(count(*) AS BIGINT) AS n FROM good GROUP BY event
UNION ALL
SELECT 'ALL' AS event, true AS is_total, CAST(count(*) AS BIGINT) AS n FROM good
"""

RECENT_EVENTS_SQL = r"""
WITH p AS (
  SELECT line_no, line, try_cast(line AS JSON) AS j FROM usage_log
), good AS (
  SELECT line_no, try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS ts,
         json_extract_string(j, '$.event') AS event
  FROM p
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.timestamp') = 'VARCHAR'
    AND try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) IS NOT NULL
    AND NOT starts_with(trim(line), '{''')
)
SELECT line_no, ts, event, strftime(ts, '%H:%M') AS hhmm FROM good ORDER BY ts DESC, line_no DESC LIMIT 5
"""

PARSE_USAGE_LOG_SQL = r"""
WITH p AS (
  SELECT line_no, line, try_cast(line AS JSON) AS j FROM usage_log
)
SELECT line_no, try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS ts,
       json_extract_string(j, '$.event') AS event,
       CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)) END AS data
FROM p
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND json_type(j, '$.timestamp') = 'VARCHAR'
  AND try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) IS NOT NULL
  AND NOT starts_with(trim(line), '{''')
"""
