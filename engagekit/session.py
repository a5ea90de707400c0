"""Session settings and shared storage locations.

Jobs that write intermediate tables (to cut lineage so a lost executor does not
replay a long plan) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without it (tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import math
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}

#: Spark deletes the shuffle files of a query as soon as it ends, and hands rows to
#: Python in batches of few bytes, since 10,000 long texts at once need much memory.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

_HELD: dict = {}
_HELD_LOCK = threading.Lock()

#: Folders of intermediate tables that this process named and may delete again.
_INTERMEDIATE: set[str] = set()


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "engagekit", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI; ``conf`` adds settings."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Log times carry no zone and are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local session
    without it gets a fresh private folder, registered as its checkpoint dir.
    A cluster session without it is an error: a machine-local folder would not
    be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running engagekit jobs")
    key = id(spark.sparkContext)
    if key not in _LOCAL_SCRATCH:
        path = tempfile.mkdtemp(prefix="engagekit-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
        _LOCAL_SCRATCH[key] = path
    return _LOCAL_SCRATCH[key]


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings_for_writing(spark: SparkSession) -> Iterator[None]:
    """Hold ``_WHILE_WRITING``; the settings return once no thread needs them any more."""
    with _HELD_LOCK:
        if not _HELD:
            _HELD.update(threads=0, before={key: spark.conf.get(key, None) for key in _WHILE_WRITING})
            for key, value in _WHILE_WRITING.items():
                spark.conf.set(key, value)
        _HELD["threads"] += 1
    try:
        yield
    finally:
        with _HELD_LOCK:
            _HELD["threads"] -= 1
            if not _HELD["threads"]:
                for key, value in _HELD["before"].items():
                    spark.conf.unset(key) if value is None else spark.conf.set(key, value)
                _HELD.clear()


def materialize(df: DataFrame, name: str, task_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: later stages read the written files, so a lost executor
    costs a re-read instead of a replay of the whole plan.  Their size is also
    known then, so Spark broadcasts the table only if it is small.  The shuffle
    files behind it go at once.  Pass the result to ``discard`` when nothing
    reads it any more.  With ``task_rows``, a task reads about so many rows, for
    small tables that are read very often.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    with _settings_for_writing(spark):
        df.write.mode("overwrite").parquet(path)
    _INTERMEDIATE.add(path)
    written = spark.read.schema(df.schema).parquet(path)
    if task_rows:
        written = written.coalesce(max(1, math.ceil(written.count() / task_rows)))
    written._intermediate_path = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that ``materialize`` wrote in this process."""
    for table in tables:
        path = getattr(table, "_intermediate_path", None)
        if path in _INTERMEDIATE:
            _INTERMEDIATE.discard(path)
            jvm_path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(jvm_path, True)
