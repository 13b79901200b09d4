"""Comparisons between areas, against national values, and between indicators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, try_divide

from tallygrid.conventions import CELL_KEY
from tallygrid.functions.numbers import is_finite
from tallygrid.operators.correlation import correlation_matrix
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.quantiles import compute_group_quantiles, ranked_quantile
from tallygrid.operators.ranking import rank_within_groups
from tallygrid.operators.sizing import compute_task_count
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.dimensions import get_stored_attributes
from tallygrid.warehouse.scoring import with_positions

_INDICATOR_YEAR_KEY = ("indicator_code", "year")


def compute_inequality_metrics(cells_df: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and P90/P10 ratio of non-negative values per indicator and year.

    In sorted order, each value is added once per preceding value and subtracted once per following
    value, which sums all pairwise differences without a self-join.
    """
    ranked_df = rank_within_groups(
        materialize(cells_df.where("value >= 0")), _INDICATOR_YEAR_KEY
    )
    gini_expr = "try_divide(sum((2 * value_position - group_size - 1) * value), group_size * sum(value))"
    return (
        ranked_df.groupBy(*_INDICATOR_YEAR_KEY, "group_size")
        .agg(
            expr(gini_expr).alias("gini"),
            try_divide(ranked_quantile(0.9), ranked_quantile(0.1)).alias(
                "decile_ratio"
            ),
        )
        .withColumnRenamed("group_size", "cell_count")
    )


def get_top_and_bottom_areas(cells_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `top` and `bottom` cells per indicator and year, breaking ties by lower area code.

    Spark applies the limit in each task before the shuffle, so only candidate rows are shuffled.
    """

    def get_top_n(side: str, order_expr: str) -> DataFrame:
        window = Window.partitionBy(*_INDICATOR_YEAR_KEY).orderBy(
            expr(order_expr), "area_code"
        )
        return cells_df.select(
            *_INDICATOR_YEAR_KEY,
            lit(side).alias("list_side"),
            row_number().over(window).alias("place"),
            "area_code",
            "area_name",
            "value",
        ).where(col("place") <= limit)

    return get_top_n("top", "-value").union(get_top_n("bottom", "value"))


def compare_to_national_values(
    cells_df: DataFrame, national_df: DataFrame
) -> DataFrame:
    """Join each cell to the reported national value and compute the gap and ratio."""
    reported_df = national_df.selectExpr(
        *_INDICATOR_YEAR_KEY, "value AS aggregate_value"
    )
    return lookup_join(cells_df, reported_df, _INDICATOR_YEAR_KEY).selectExpr(
        *CELL_KEY,
        "value",
        "aggregate_value",
        "value - aggregate_value AS gap",
        "try_divide(value, aggregate_value) AS ratio",
    )


def reconcile_national_values(cells_df: DataFrame, national_df: DataFrame) -> DataFrame:
    """Compare each national value with the areas' sum (if its `unit` is a count) or mean."""
    totals_df = cells_df.groupBy(*_INDICATOR_YEAR_KEY).agg(
        expr("count(*) AS area_count"), expr("sum(value) AS total")
    )
    return lookup_join(national_df, totals_df, _INDICATOR_YEAR_KEY).selectExpr(
        *_INDICATOR_YEAR_KEY,
        "unit",
        "value AS reported_value",
        "coalesce(area_count, 0) AS area_count",
        "IF(unit = 'Count', total, total / area_count) AS derived_value",
        "try_divide(derived_value, value) AS ratio",
    )


def summarize_revisions(provisional_df: DataFrame, final_df: DataFrame) -> DataFrame:
    """Summarize the count and size of upward and downward revisions per indicator and year.

    Size is reported as the median and P90 of the absolute percent change, which are robust to
    data entry errors. Cells with a provisional value of 0 are counted but excluded from the
    quantiles, because their relative change is undefined.
    """
    baseline_df = provisional_df.selectExpr(*CELL_KEY, "value AS provisional")
    revisions_df = materialize(
        final_df.join(baseline_df.hint("merge"), list(CELL_KEY)).selectExpr(
            *CELL_KEY,
            "value - provisional AS change",
            "100 * abs(try_divide(value - provisional, provisional)) AS value",
        )
    )
    counts_df = revisions_df.groupBy(*_INDICATOR_YEAR_KEY).agg(
        expr("count(*) AS cell_count"),
        expr("count_if(change > 0) AS raised_count"),
        expr("count_if(change < 0) AS lowered_count"),
    )
    quantiles = {"median_percent": 0.5, "upper_decile_percent": 0.9}
    magnitudes_df = compute_group_quantiles(
        revisions_df.where(is_finite("value")), _INDICATOR_YEAR_KEY, quantiles
    )
    return counts_df.join(
        magnitudes_df.select(*_INDICATOR_YEAR_KEY, *quantiles),
        list(_INDICATOR_YEAR_KEY),
        "left",
    )


def compute_category_scores(
    cells_df: DataFrame, dim_indicator_df: DataFrame
) -> DataFrame:
    """Compute the mean, min and max percentile rank per area, year and indicator category."""
    categories_df = get_stored_attributes(
        dim_indicator_df, "indicator_code", "category_id"
    )
    cells_df = materialize(cells_df)
    num_partitions = compute_task_count(cells_df.sparkSession, cells_df.count())
    percentiles_df = with_positions(cells_df, tasks=num_partitions).where(
        "group_size > 1"
    )
    return (
        lookup_join(
            percentiles_df,
            categories_df.where("category_id IS NOT NULL"),
            ["indicator_code"],
            "inner",
        )
        .repartition(num_partitions, "area_code")
        .groupBy("area_code", "year", "category_id")
        .agg(
            expr("count(*) AS indicator_count"),
            expr("avg(q_position) AS score"),
            expr("min(q_position) AS lowest_position"),
            expr("max(q_position) AS highest_position"),
        )
    )


def compute_percentile_correlations(
    cells_df: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Correlate the percentile ranks of each indicator pair over their shared areas and years."""
    # Percentiles are rescaled ranks, so raw ranks give the same correlation and are exact.
    ranked_df = with_positions(materialize(cells_df))
    return (
        correlation_matrix(
            ranked_df, ["area_code", "year"], "indicator_code", "value_rank"
        )
        .where(col("pair_count") >= min_pairs)
        .withColumnsRenamed({"first": "indicator_a", "second": "indicator_b"})
    )
