"""Assign global row numbers in any sort order, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallygrid.functions.keys import quoted
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.sizing import can_broadcast
from tallygrid.session import get_default_task_count
from tallygrid.sources.scratch import materialize

# Spark pads the task number in a file name to five digits, so more files would not sort by name.
_MAX_SORTED_FILES = 100_000


def sort_for_write(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort so that the output files follow `order_by` when read in file name order.

    End `order_by` with a unique column so that long runs of ties can be split across partitions.
    If `num_partitions` is omitted, Spark chooses it from the compressed data size.
    """
    if (
        num_partitions is None
        and get_default_task_count(df.sparkSession) <= _MAX_SORTED_FILES
    ):
        return df.orderBy(*order_by)
    num_files = min(num_partitions or _MAX_SORTED_FILES, _MAX_SORTED_FILES)
    return df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)


def sorted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    """Run a left `lookup_join` and sort the result for writing by columns of `df`.

    A broadcast join preserves partitioning, so if `lookup_df` can be broadcast, it is joined after
    the repartition and its columns are not shuffled.
    """
    lookup_df = materialize(lookup_df)
    if not can_broadcast(lookup_df):
        return sort_for_write(lookup_join(df, lookup_df, on), order_by, num_partitions)
    partitioned_df = df.repartitionByRange(
        min(num_partitions, _MAX_SORTED_FILES), *order_by
    )
    return partitioned_df.join(
        broadcast(lookup_df), list(on), "left"
    ).sortWithinPartitions(*order_by)


def add_row_number_in_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a Parquet scan, ordered by file name and then row index."""
    indexed_df = scan_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    rows_before = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", rows_before.alias("_offset"))
    )
    return lookup_join(indexed_df, offsets_df, ["_file"]).select(
        *map(quoted, scan_df.columns),
        (col("_offset") + col("_row") + 1).alias(output_col),
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number. `order_by` must define a total order."""
    return add_row_number_in_file_order(
        materialize(sort_for_write(df, order_by)), output_col
    )
