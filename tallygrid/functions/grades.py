"""Column expressions for letter grades and percentile ranks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_divide, when

from tallygrid.conventions import AGGREGATE_AREA_CODE, GRADE_THRESHOLDS, LOWEST_GRADE
from tallygrid.functions.keys import is_aggregate_area

THRESHOLD_COLUMNS = tuple(GRADE_THRESHOLDS.values())


def assign_grade(
    threshold_cols: Iterable[str] = THRESHOLD_COLUMNS,
    aggregate_area: int = AGGREGATE_AREA_CODE,
) -> Column:
    """Grade a row's `value` against the threshold columns for A, B and C.

    Returns the first grade whose threshold the value strictly exceeds, otherwise D. A null or NaN
    threshold is never exceeded. The grade is null for null values and for the aggregate area.
    """
    value = col("value")
    grade_expr = when(
        value.isNull() | is_aggregate_area(aggregate_area), lit(None).cast("string")
    )
    for grade, threshold_col in zip(GRADE_THRESHOLDS, threshold_cols, strict=True):
        grade_expr = grade_expr.when(value > col(threshold_col), grade)
    return grade_expr.otherwise(LOWEST_GRADE)


def percentile_position(
    rank_col: str = "value_rank", size_col: str = "group_size"
) -> Column:
    """Scale a rank to 0-100. Returns null for a single-row group, which has no peers to compare."""
    return try_divide(100.0 * (col(rank_col) - 1), col(size_col) - 1)
