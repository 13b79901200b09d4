"""Create a Spark session and share it between concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_LOCAL_FOLDER_SETTING = "spark.tallygrid.localFolder"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load has more codegen stages than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tallygrid")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_local_folder(spark: SparkSession) -> str | None:
    """Return the temporary folder used as shared storage in local mode, or None on a cluster."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        return None
    if not spark.conf.get(_LOCAL_FOLDER_SETTING, None):
        spark.conf.set(_LOCAL_FOLDER_SETTING, tempfile.mkdtemp(prefix="tallygrid-"))
    return spark.conf.get(_LOCAL_FOLDER_SETTING)


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large tables: the session's setting, or Zstandard if unset."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small jobs use the cores that large ones leave idle.

    Returns the results in input order. If a step fails, its error is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
