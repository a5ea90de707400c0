"""Stored results that later runs open again: feature tables, models, the search corpus.

Each run writes a new version below ``<store>/<name>/<inputs>/`` and publishes
it with a marker file once it is whole.  Readers open the latest published
version, so a rerun replaces a result without touching files that a running
query still reads, and a run that broke off is never opened.  ``<inputs>``
identifies the state of the input files and the version of this library: a change of
either starts afresh.

The store is the folder in the setting ``spark.engagekit.store``, or a folder
below the shared checkpoint folder.  Earlier versions stay until you delete them.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

import engagekit
from engagekit.session import shared_dir

STORE_SETTING = "spark.engagekit.store"
_MARKER = "_PUBLISHED"


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest that changes when a file below ``data_dir`` is added, removed or replaced."""
    folder, system = _file_system(spark, data_dir)
    files = system.listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr((engagekit.__version__, sorted(found))).encode()).hexdigest()[:16]


def _versions(spark: SparkSession, data_dir: str, name: str) -> str:
    store = spark.conf.get(STORE_SETTING, None) or f"{shared_dir(spark)}/store"
    return f"{store.rstrip('/')}/{name}/{input_state(spark, data_dir)}"


def new_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder for a new version of ``name``; call ``publish`` once everything is in it."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{_versions(spark, data_dir, name)}/{now}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    marker, system = _file_system(spark, f"{version}/{_MARKER}")
    system.create(marker).close()


def published_versions(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The folders of all published versions of ``name`` for the present inputs, oldest first."""
    folder, system = _file_system(spark, _versions(spark, data_dir, name))
    published = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, f"*/{_MARKER}"))
    return sorted(file.getPath().getParent().toString() for file in published or [])


def latest_version(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The folder of the latest published version of ``name`` for the present inputs, if any."""
    return max(published_versions(spark, data_dir, name), default=None)


def growing_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a table that runs add rows to, as long as the inputs stay the same."""
    return f"{_versions(spark, data_dir, name)}/all"
