"""Exact, linearly interpolated quantiles for groups of any size.

The built-in `percentile` collects all of a group's values in one task. This module uses row counts
to find the few range partitions that contain the target positions, and shuffles and sorts only
those.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct

from tallygrid.operators.joins import lookup_join
from tallygrid.operators.ranking import SplitGroups, range_partition_groups


def compute_group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with `group_size`, each named quantile of `value`, and `floors`.

    `floors` is a struct with each quantile's lower interpolation bound, under the same names.
    A value in the group exceeds a quantile exactly when it exceeds that floor, so comparing
    against the floor avoids floating-point error.

    `weight` names a column of value counts. A count may be negative, to retract other counts of
    the same value. The input requirements of `tallygrid.operators.ranking` apply.
    """
    split_groups = range_partition_groups(
        df, group_cols, weight=weight, split_ties=weight is None
    )
    return compute_quantiles_from_splits(split_groups, quantiles)


def compute_quantiles_from_splits(
    split_groups: SplitGroups, quantiles: Mapping[str, float]
) -> DataFrame:
    """Like `compute_group_quantiles`, for groups that are already partitioned, e.g. for ranking."""
    positions = {
        name: _quantile_position_sql(probability)[0]
        for name, probability in quantiles.items()
    }
    target_partitions_df = filter_quantile_partitions(
        split_groups.parts, quantiles
    ).select(*split_groups.part_key, "group_size", "rows_before")
    running_count = F.sum(split_groups.weight) if split_groups.weight else row_number()
    positioned_df = lookup_join(
        split_groups.rows, target_partitions_df, split_groups.part_key, "inner"
    ).withColumn(
        "value_position",
        col("rows_before") + running_count.over(split_groups.within_part),
    )
    floors = [
        expr(f"{_value_at_position_sql(position)} AS {name}")
        for name, position in positions.items()
    ]
    return positioned_df.groupBy(*split_groups.groups, "group_size").agg(
        *(ranked_quantile(p).alias(name) for name, p in quantiles.items()),
        struct(*floors).alias("floors"),
    )


def filter_quantile_partitions(
    summaries_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Keep the summaries of partitions that contain a value needed to interpolate a quantile."""
    contains_position = " OR ".join(
        f"{_quantile_position_sql(probability)[0]} BETWEEN rows_before AND rows_before + part_size"
        for probability in quantiles.values()
    )
    return summaries_df.where(f"part_size > 0 AND ({contains_position})")


def ranked_quantile(probability: float) -> Column:
    """Return an aggregate expression for a quantile over the output of `rank_within_groups`.

    The rows must be grouped by their group columns and `group_size`.
    """
    position, fraction = _quantile_position_sql(probability)
    lower = _value_at_position_sql(position)
    upper = f"coalesce({_value_at_position_sql(f'{position} + 1')}, {lower})"
    # `upper - lower` can overflow when the signs differ, so use a weighted average in that case.
    return expr(f"""CASE WHEN {lower} < 0 AND {upper} > 0
                 THEN {lower} * (1 - {fraction}) + {upper} * {fraction}
                 ELSE {lower} + ({upper} - {lower}) * {fraction} END""")


def _quantile_position_sql(probability: float) -> tuple[str, str]:
    """Return SQL for the 1-based position at or below a quantile and the interpolation fraction.

    Uses integer arithmetic, because 0.7 * 90 is slightly less than 63 in floating point.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not at {probability}")
    numerator, denominator = (
        Fraction(probability).limit_denominator(100_000).as_integer_ratio()
    )
    scaled_index = f"(group_size - 1) * {numerator}"
    return (
        f"({scaled_index} DIV {denominator} + 1)",
        f"({scaled_index} % {denominator} / {denominator})",
    )


def _value_at_position_sql(position: str) -> str:
    return f"min(CASE WHEN value_position >= {position} THEN value END)"
