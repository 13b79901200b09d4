"""Reports on grade assignment, grade changes over time, and sensitivity to thresholds.

*Graded* cells include the `grade` and threshold columns added by `scoring.with_supplied_grades`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tallygrid.analytics.series import series_window, with_previous_year
from tallygrid.conventions import (
    CELL_KEY,
    GRADE_THRESHOLDS,
    LOWEST_GRADE,
    SERIES_KEY,
    THRESHOLD_QUANTILES,
)
from tallygrid.functions.grades import THRESHOLD_COLUMNS
from tallygrid.functions.numbers import is_finite
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.quantiles import compute_quantiles_from_splits
from tallygrid.operators.ranking import range_partition_groups
from tallygrid.warehouse.scoring import (
    INDICATOR_KEY,
    compute_grade,
    compute_thresholds,
    with_supplied_grades,
)


def build_grade_crosstab(
    scorable_df: DataFrame, master_indicator_df: DataFrame
) -> DataFrame:
    """Count rows by indicator, supplied grade and computed grade."""
    thresholds_df = compute_thresholds(scorable_df).select(*INDICATOR_KEY, "floors")
    graded_df = lookup_join(
        with_supplied_grades(scorable_df, master_indicator_df),
        thresholds_df,
        INDICATOR_KEY,
    )
    return graded_df.groupBy(
        *INDICATOR_KEY,
        expr("grade AS supplied_grade"),
        compute_grade().alias("computed_grade"),
    ).agg(expr("count(*) AS row_count"))


def compute_yearly_thresholds(scorable_df: DataFrame) -> DataFrame:
    """Compute per-year thresholds and count rows graded differently than with pooled thresholds."""
    yearly_key = [*INDICATOR_KEY, "year"]
    splits = range_partition_groups(scorable_df, yearly_key).stored()
    yearly_df = compute_quantiles_from_splits(splits, THRESHOLD_QUANTILES)
    pooled_df = compute_quantiles_from_splits(
        splits.pooled(INDICATOR_KEY), THRESHOLD_QUANTILES
    )
    pooled_df = pooled_df.selectExpr(*INDICATOR_KEY, "floors AS pooled_floors")
    is_regraded = compute_grade() != compute_grade("pooled_floors")
    return (
        lookup_join(
            lookup_join(scorable_df, yearly_df, yearly_key), pooled_df, INDICATOR_KEY
        )
        .groupBy(*yearly_key, expr("group_size AS row_count"), *THRESHOLD_COLUMNS)
        .agg(count_if(is_regraded).alias("regraded_count"))
    )


def compute_grade_shortfalls(graded_df: DataFrame) -> DataFrame:
    """For each cell below A, return the lowest threshold for a better grade and the gap to it."""
    # Grades sort alphabetically, so `least` picks the better grade when two thresholds are equal.
    upgrade_candidates = [
        when(
            (col("grade") > grade) & is_finite(threshold_col),
            struct(col(threshold_col).alias("target"), lit(grade).alias("next_grade")),
        )
        for grade, threshold_col in GRADE_THRESHOLDS.items()
    ]
    return (
        graded_df.where(col("grade") != min(GRADE_THRESHOLDS))
        .withColumn("step", least(*upgrade_candidates))
        .selectExpr(
            *CELL_KEY,
            "value",
            "grade",
            "step.next_grade",
            "step.target",
            "step.target - value AS shortfall",
        )
    )


def count_grade_transitions(graded_df: DataFrame) -> DataFrame:
    """Count grade transitions between consecutive calendar years for each indicator."""
    transitions_df = (
        with_previous_year(graded_df, "grade", "from_grade")
        .where("from_grade IS NOT NULL")
        .groupBy(*INDICATOR_KEY, "from_grade", expr("grade AS to_grade"))
        .agg(expr("count(*) AS move_count"))
    )
    from_grade_total = F.sum("move_count").over(
        Window.partitionBy(*INDICATOR_KEY, "from_grade")
    )
    return transitions_df.withColumn("move_share", col("move_count") / from_grade_total)


def find_grade_streaks(
    graded_df: DataFrame, grade: str = LOWEST_GRADE, min_years: int = 3
) -> DataFrame:
    """Find streaks of at least `min_years` consecutive years in which a series has `grade`."""
    # Gaps and islands: year minus row number is constant within a streak.
    streak_id = col("year").cast("bigint") - row_number().over(series_window())
    return (
        graded_df.where(col("grade") == grade)
        .withColumn("run", streak_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("int(count(*)) AS year_count"),
            expr("max(value) AS best_value"),
        )
        .where(col("year_count") >= min_years)
        .drop("run")
    )
