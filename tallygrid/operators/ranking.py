"""Exact ranks within groups that are too large for one task.

A window partitioned by group would sort each whole group in one task. Instead, every group is
range-partitioned on the ordering column. A row's rank is its rank within its partition plus the
row count of the lower partitions. The range boundaries come from a quantile sketch, but they only
affect load balancing: any boundaries give the same result.

The input is scanned three times, so it should be a stored or materialized table. Group and ordering
columns must not be null; wrap a nullable group column in a struct.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
)

from tallygrid.functions.keys import quoted
from tallygrid.operators.sizing import is_tiny, estimate_size_bytes
from tallygrid.session import get_default_task_count
from tallygrid.sources.scratch import materialize

_PARTITION_KEY = ("_range", "_salt")

_RANGES_PER_TASK = 4
_MIN_BYTES_PER_TASK = 2**20
_MIN_RANGES, _MAX_RANGES = 2**7, 2**15
_MAX_SKETCH_SIZE = 2**16 - 1
_SKETCH_MERGE_TASKS = 512


@dataclass(frozen=True)
class SplitGroups:
    """Range-partitioned groups: `rows` with partition keys, and per-partition summaries in `parts`.

    A summary has `part_size`, `group_size`, `rows_before` (the row count of earlier partitions),
    `rows_below` (the row count of earlier partitions with smaller values) and `last_before` (the
    maximum value of the previous partition).
    """

    rows: DataFrame
    parts: DataFrame
    groups: Sequence[str]
    order: str
    weight: str | None
    is_salted: bool = True

    @property
    def part_key(self) -> list[str]:
        return [*self.groups, *_PARTITION_KEY]

    @property
    def within_part(self) -> WindowSpec:
        return Window.partitionBy(*self.part_key).orderBy(self.order)

    def stored(self) -> "SplitGroups":
        """Return a copy with the partition summaries materialized for reuse."""
        return replace(self, parts=materialize(self.parts))

    def dealt(self, tasks: int) -> "SplitGroups":
        """Return a copy with the rows repartitioned by partition key across `tasks` tasks."""
        # Spark drops a constant salt from a window's key, so including it would add a shuffle.
        partition_cols = self.part_key if self.is_salted else [*self.groups, "_range"]
        return replace(self, rows=self.rows.repartition(tasks, *partition_cols))

    def pooled(self, group_cols: Sequence[str]) -> "SplitGroups":
        """Return a copy with the partition summaries rolled up to the coarser `group_cols`."""
        sizes_df = self.parts.groupBy(*group_cols, *_PARTITION_KEY).agg(
            F.sum("part_size").alias("part_size"), F.max("_last").alias("_last")
        )
        return replace(
            self, parts=summarize_partitions(sizes_df, group_cols), groups=group_cols
        )

    def ranked(self) -> DataFrame:
        """Return the rows with their rank and position within each group.

        `value_rank` is one plus the number of smaller values, so ties share a rank.
        `value_position` is a row number from 1 to `group_size`, with ties ordered arbitrarily.
        """
        local_ranks_df = self.rows.select(
            "*",
            rank().over(self.within_part).alias("_rank"),
            row_number().over(self.within_part).alias("_position"),
        )
        return self.beside_parts(local_ranks_df).selectExpr(
            *self.rows.drop(*_PARTITION_KEY).columns,
            "group_size",
            "rows_below + _rank AS value_rank",
            "rows_before + _position AS value_position",
        )

    def beside_parts(self, windowed_df: DataFrame) -> DataFrame:
        """Join the summaries to rows already shuffled and sorted by a `within_part` window."""
        return windowed_df.join(self.parts.hint("merge"), self.part_key)


def rank_within_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `group_size`, `value_rank` and `value_position`, ordered by the finite double `value`."""
    return range_partition_groups(df, group_cols).ranked()


def add_sequence_numbers(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Number each group's rows by a unique numeric column.

    Adds a consecutive, 1-based `sequence_no` and `previous_<order_col>`, which is null in a group's
    first row. If `group_cols` is empty, the whole table is one group. Spark then warns about an
    unpartitioned window, but that window only processes the partition summaries.
    """
    previous_col = f"previous_{order_col}"

    def add_window_columns(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {
                "sequence_no": row_number().over(window).cast("bigint"),
                previous_col: lag(order_col).over(window),
            }
        )

    if is_tiny(df):
        return add_window_columns(
            df, Window.partitionBy(*group_cols).orderBy(order_col)
        )
    split_groups = range_partition_groups(df, group_cols, order_col, split_ties=False)
    windowed_df = add_window_columns(split_groups.rows, split_groups.within_part)
    return split_groups.beside_parts(windowed_df).select(
        *map(quoted, df.columns),
        expr("rows_before + sequence_no AS sequence_no"),
        coalesce(previous_col, "last_before").alias(previous_col),
    )


def range_partition_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str = "value",
    weight: str | None = None,
    split_ties: bool = True,
    tasks: int | None = None,
) -> SplitGroups:
    """Split every group into range partitions that each hold a small fraction of all rows.

    `weight` names a column with the number of times each row counts in the summaries. Hot values
    are salted by a hash of the whole row, so rows should include their key. If `tasks` is given,
    enough partitions are created for that many tasks.
    """
    keyed_df, is_salted = _add_partition_keys(df, order_col, split_ties, tasks)
    sizes_df = keyed_df.groupBy(*group_cols, *_PARTITION_KEY).agg(
        (F.sum(weight) if weight else F.count("*")).alias("part_size"),
        F.max(order_col).alias("_last"),
    )
    return SplitGroups(
        keyed_df,
        summarize_partitions(sizes_df, group_cols),
        group_cols,
        order_col,
        weight,
        is_salted,
    )


def summarize_partitions(sizes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build the `SplitGroups` summaries from each partition's `part_size` and maximum `_last`."""
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy(*_PARTITION_KEY)
    lower_ranges_window = group_window.orderBy("_range").rangeBetween(
        Window.unboundedPreceding, -1
    )
    row_count = F.sum("part_size")
    return sizes_df.select(
        "*",
        (row_count.over(ordered_window) - col("part_size")).alias("rows_before"),
        lag("_last").over(ordered_window).alias("last_before"),
        coalesce(row_count.over(lower_ranges_window), lit(0)).alias("rows_below"),
        row_count.over(group_window).alias("group_size"),
    )


def _add_partition_keys(
    df: DataFrame, order_col: str, split_ties: bool, tasks: int | None
) -> tuple[DataFrame, bool]:
    """Add `_range`, which is non-decreasing in `order_col`, and `_salt`, which splits hot values.

    A hot value is one that occurs as several range boundaries, and it gets its own range. All rows
    in that range are tied, so they can be distributed over one salt per occurrence. Also returns
    whether any value was salted.
    """
    # Adding zero normalizes -0.0 to 0.0, which keeps both in the same range.
    points_df = df.withColumn("_point", col(order_col).cast("double") + 0.0)
    boundary_counts = Counter(
        _compute_range_boundaries(points_df, "_point", tasks or 0)
    )
    hot_values = {
        value: count
        for value, count in boundary_counts.items()
        if split_ties and count > 1
    }
    bounds = sorted(
        {
            -math.inf,
            *boundary_counts,
            *(math.nextafter(value, math.inf) for value in hot_values),
            math.inf,
        }
    )

    bucketed_df = Bucketizer(
        splits=bounds, inputCol="_point", outputCol="_bucket"
    ).transform(points_df)
    # Make both columns non-nullable so that Spark does not recompute them for a join's null check.
    range_id = coalesce(col("_bucket").cast("int"), lit(0))
    salt = lit(0)
    if hot_values:
        salt_counts = ", ".join(str(hot_values.get(bound, 1)) for bound in bounds)
        salt_count = expr(f"array({salt_counts})")[range_id]
        salt = coalesce(pmod(F.hash(*df.columns), salt_count), salt)
    keyed_df = bucketed_df.withColumns({"_range": range_id, "_salt": salt}).drop(
        "_point", "_bucket"
    )
    return keyed_df, bool(hot_values)


def _compute_range_boundaries(
    df: DataFrame, column: str, min_tasks: int
) -> list[float]:
    """Return boundaries that split a double column into a few equal-frequency ranges per task."""
    tasks = min(
        get_default_task_count(df.sparkSession),
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    range_count = min(
        max(_RANGES_PER_TASK * max(tasks, min_tasks), _MIN_RANGES), _MAX_RANGES
    )
    sketch_size = min(8 * range_count, _MAX_SKETCH_SIZE)
    probabilities = ", ".join(f"{i / range_count}D" for i in range(1, range_count))
    boundaries_row = (
        df.groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS)
        .agg(kll_sketch_agg_double(column, sketch_size).alias("sketch"))
        .agg(
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
            F.count("*").alias("merged"),
        )
        .where("merged > 0")
        .selectExpr(f"kll_sketch_get_quantile_double(sketch, array({probabilities}))")
        .first()
    )
    return boundaries_row[0] if boundaries_row else [0.0]
