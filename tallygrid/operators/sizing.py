"""Size estimates and heuristics for broadcasting and partitioning."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.filesystem import StoragePath

BROADCAST_LIMIT_SETTING = "spark.tallygrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_TASK = 500_000

_TINY_BYTES = 8 * 2**10
_SMALL_BYTES = 2 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on the input files, without running a job.

    Filters and aggregations do not reduce the estimate, and a source without statistics is treated
    as very large.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether file metadata alone shows that a table is small enough to broadcast."""
    if estimate_size_bytes(df) > min(_SMALL_BYTES, _get_broadcast_limit(df)):
        return False
    # A CSV row takes at least one byte, whereas Parquet can compress millions into a few pages.
    parquet_paths = [
        unquote(uri) for uri in df.inputFiles() if not uri.endswith(".csv")
    ]
    row_counts = (
        StoragePath(df.sparkSession, path).parquet_rows() for path in parquet_paths
    )
    return sum(row_counts) <= MAX_BROADCAST_ROWS


def can_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    The row count is checked too, because compressed file size is a poor proxy for in-memory size.
    """
    return is_small(stored) or (
        estimate_size_bytes(stored) <= _get_broadcast_limit(stored)
        and stored.count() <= MAX_BROADCAST_ROWS
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether a table is too small to be worth partitioning, such as the list of years."""
    return estimate_size_bytes(df) <= _TINY_BYTES


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny table to one partition, so that aggregating it needs no shuffle stage."""
    return df.coalesce(1) if is_tiny(df) else df


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input too small for a parallel scan across all cores, by a unique key.

    Use before expensive per-row transformations. Larger inputs are returned without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if estimate_size_bytes(rows) > num_cores * _SMALL_BYTES
        else rows.repartition(num_cores, key)
    )


def compute_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count high enough to use every core and to fit each task's rows in memory."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
