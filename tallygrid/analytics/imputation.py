"""Impute every cell of the panel without using the cell's own value.

A cell's estimate is the median of the other years in its series, each adjusted for the indicator's
trend. A series with no other years falls back to the area's mean z-score on its other indicators.
Values are asinh-transformed, which makes steady growth linear and handles zeros safely.

The indicator statistics used for an area are fitted only on areas in other folds. Known cells are
therefore estimated exactly like missing ones, and their errors are a valid out-of-sample measure.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, lag

from tallygrid.analytics.series import series_window
from tallygrid.conventions import CELL_KEY, SERIES_KEY
from tallygrid.operators.joins import lookup_join
from tallygrid.sources.scratch import materialize

FOLD_COUNT = 5
MIN_KNOWN_VALUES = 20

# Larger yearly changes (asinh scale) are treated as data entry errors and excluded from the trend.
_MAX_STEP = 0.5


def estimate_cells(cells_df: DataFrame, min_known: int = MIN_KNOWN_VALUES) -> DataFrame:
    """Return `known_value` and `estimate` per cell for indicators with enough known values.

    `cells_df` must have one row per key, with a null `value` for missing cells.
    """
    features_df = materialize(_add_series_features(cells_df))
    with_models_df = lookup_join(
        features_df,
        _fit_indicator_models(features_df, min_known),
        ["indicator_code", "fold"],
        "inner",
    )
    # No leakage: a cell only uses this z-score if its series has no other known value, and such
    # series are excluded here.
    area_zscores_df = (
        with_models_df.where("level IS NOT NULL AND size(known) > 1 AND spread > 0")
        .groupBy("area_code")
        .agg(expr("avg(greatest(-3, least(3, (level - centre) / spread))) AS standing"))
    )
    estimates_df = lookup_join(
        with_models_df, area_zscores_df, ["area_code"], balanced=True
    ).selectExpr(
        "*",
        """sort_array(transform(filter(known, other -> other.year != year),
                                other -> other.level + trend * (bigint(year) - other.year)))
           AS moved""",
        "(get(moved, int((size(moved) - 1) / 2)) + get(moved, int(size(moved) / 2))) / 2 AS own",
        "sinh(coalesce(own, centre + spread * coalesce(standing, 0))) AS learned",
        # If all of an indicator's values are in one fold, fall back to another key's value.
        "IF(first_known.key = (area_code, year), last_known.value, first_known.value) AS borrowed",
    )
    return estimates_df.selectExpr(
        *CELL_KEY,
        "value AS known_value",
        "IF(centre IS NULL, borrowed, greatest(lowest, least(highest, learned))) AS estimate",
    )


def completed_panel(estimates_df: DataFrame) -> DataFrame:
    """Fill missing values with their estimates and flag those rows with `is_estimated`."""
    return estimates_df.selectExpr(
        *CELL_KEY,
        "coalesce(known_value, estimate) AS value",
        "known_value IS NULL AS is_estimated",
    )


def compute_imputation_errors(estimates_df: DataFrame) -> DataFrame:
    """Compute each indicator's median absolute error on known values, and a baseline error.

    The baseline always predicts the median. Medians are approximate, which is enough for reporting.
    """
    known_df = estimates_df.where("known_value IS NOT NULL")
    medians_df = known_df.groupBy("indicator_code").agg(
        expr("percentile_approx(known_value, 0.5, 1000) AS median_value")
    )
    return (
        lookup_join(known_df, medians_df, ["indicator_code"])
        .groupBy("indicator_code")
        .agg(
            expr("count(*) AS known_count"),
            expr("percentile_approx(abs(estimate - known_value), 0.5, 1000) AS error"),
            expr(
                "percentile_approx(abs(median_value - known_value), 0.5, 1000) AS baseline"
            ),
        )
    )


def _add_series_features(cells_df: DataFrame) -> DataFrame:
    """Add `fold`, `level`, the yearly `step` from the previous row and the series' `known` cells."""
    transformed_df = cells_df.selectExpr(
        *CELL_KEY,
        "value",
        "sign(value) * asinh(abs(value)) AS level",
        f"int(pmod(xxhash64(area_code), {FOLD_COUNT})) AS fold",
    )
    level_diff = col("level") - lag("level").over(series_window())
    year_diff = col("year").cast("bigint") - lag("year").over(series_window())
    known_cells = collect_list(expr("IF(level IS NULL, NULL, struct(year, level))"))
    return transformed_df.select(
        "*",
        (level_diff / year_diff).alias("step"),
        known_cells.over(Window.partitionBy(*SERIES_KEY)).alias("known"),
    )


def _fit_indicator_models(features_df: DataFrame, min_known: int) -> DataFrame:
    """Compute the out-of-fold trend, mean, standard deviation and range per indicator and fold."""
    fold_stats_df = (
        features_df.where("value IS NOT NULL")
        .selectExpr("*", f"IF(abs(step) <= {_MAX_STEP}, step, NULL) AS usual_step")
        .groupBy("indicator_code", expr("fold AS source_fold"))
        .agg(
            expr(
                """struct(count(*) AS n, sum(level) AS total, sum(level * level) AS squares,
                          count(usual_step) AS steps, sum(usual_step) AS rise,
                          min(value) AS lowest, max(value) AS highest) AS sums"""
            ),
            expr("min(struct((area_code, year) AS key, value)) AS first_known"),
            expr("max(struct((area_code, year) AS key, value)) AS last_known"),
        )
    )
    out_of_fold_df = fold_stats_df.selectExpr(
        "*", f"explode(sequence(0, {FOLD_COUNT - 1})) AS fold"
    ).selectExpr("*", "IF(source_fold != fold, sums, NULL) AS other")
    mean_expr = "sum(other.total) / sum(other.n)"
    mean_square_expr = "sum(other.squares) / sum(other.n)"
    models_df = out_of_fold_df.groupBy("indicator_code", "fold").agg(
        expr("sum(sums.n) AS known_count"),
        expr("coalesce(try_divide(sum(other.rise), sum(other.steps)), 0) AS trend"),
        expr(f"{mean_expr} AS centre"),
        expr(f"sqrt(greatest(0, {mean_square_expr} - pow({mean_expr}, 2))) AS spread"),
        expr("min(other.lowest) AS lowest"),
        expr("max(other.highest) AS highest"),
        expr("min(first_known) AS first_known"),
        expr("max(last_known) AS last_known"),
    )
    return materialize(models_df.where(col("known_count") >= min_known))
