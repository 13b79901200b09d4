"""Deduplicate rows by key.

Uses aggregates rather than window functions, so duplicates of a hot key are combined map-side
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallygrid.functions.keys import quoted
from tallygrid.operators.sizing import ROWS_PER_TASK, is_small, compute_task_count

_NUM_BUCKETS = 4096


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Keep the row with the lowest `order` per key. Only identical rows may tie within a key."""
    return _deduplicate(rows, keys, order, "min_by")


def keep_last(rows: DataFrame, keys: Sequence[str], order: str = "row_no") -> DataFrame:
    """Keep the row with the highest `order` per key. Only identical rows may tie within a key."""
    return _deduplicate(rows, keys, order, "max_by")


def keep_last_repartitioned(
    rows: DataFrame,
    keys: Sequence[str],
    deal_by: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply `keep_last` to a stored table with more keys than its scan tasks can hold in memory.

    Rows are first repartitioned by `deal_by`, a subset of `keys`, with the partition count derived
    from the row count. Only skewed hash buckets, such as those with a hot key, are deduplicated
    before the shuffle. The result keeps this partitioning, so a window partitioned by `deal_by`
    runs on the same bounded partitions.
    """
    if is_small(rows):
        return keep_last(rows, keys)
    bucket = pmod(xxhash64(*deal_by), lit(_NUM_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total_rows / _NUM_BUCKETS + rows_per_task
    ]
    num_partitions = compute_task_count(rows.sparkSession, total_rows, rows_per_task)
    if skewed_buckets:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.where(~is_skewed).union(keep_last(rows.where(is_skewed), keys))
    return keep_last(rows.repartition(num_partitions, *deal_by), keys)


def _deduplicate(
    rows: DataFrame, keys: Sequence[str], order: str, agg_func: str
) -> DataFrame:
    # Aggregate each column separately so the optimizer can prune unused columns.
    value_cols = [quoted(name) for name in rows.columns if name not in keys]
    agg_exprs = [
        expr(f"{agg_func}({name}, {quoted(order)}) AS {name}") for name in value_cols
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*map(quoted, rows.columns))
