"""Time series analytics per area and indicator.

A series has at most one cell per year, so window partitions stay small regardless of data skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, collect_list, expr, lag, lead, sort_array, when

from tallygrid.conventions import CELL_KEY, SERIES_KEY
from tallygrid.operators.grid import cross_join_axis
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.masters import get_distinct_keys


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by year."""
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def with_previous_year(cells: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the previous calendar year's `input_col` as `output_col`, or null if that year is absent."""
    is_consecutive = lag("year").over(series_window()) + 1 == col("year")
    return cells.withColumn(
        output_col, when(is_consecutive, lag(input_col).over(series_window()))
    )


def compute_yoy_changes(cells: DataFrame) -> DataFrame:
    """Compute each cell's year-over-year change and percent growth."""
    return with_previous_year(cells, "value", "previous_value").selectExpr(
        *CELL_KEY,
        "value",
        "previous_value",
        "value - previous_value AS value_change",
        "try_divide(100 * (value - previous_value), abs(previous_value)) AS growth_percent",
    )


def forward_fill(cells: DataFrame, years: DataFrame) -> DataFrame:
    """Return each series' latest value and its age as of each `year` in `years`.

    A value is valid until the next cell in its series and is carried forward over the gap.
    """
    intervals = cells.withColumn("next_year", lead("year").over(series_window()))

    def is_valid_as_of(axis_row: Column) -> Column:
        year = axis_row["as_of_year"]
        next_year = col("next_year")
        return (year >= col("year")) & ((year < next_year) | next_year.isNull())

    as_of_years = get_distinct_keys(years, "year", "as_of_year")
    return cross_join_axis(intervals, as_of_years, where=is_valid_as_of).selectExpr(
        *SERIES_KEY,
        "as_of_year",
        "value",
        "year AS value_year",
        "bigint(as_of_year) - year AS age_years",
    )


def interpolate_missing_years(cells: DataFrame) -> DataFrame:
    """Return the cells plus linearly interpolated values for panel years between two cells."""
    cells = materialize(cells)
    intervals = cells.select(
        "*",
        lead("year").over(series_window()).alias("next_year"),
        lead("value").over(series_window()).alias("next_value"),
    )

    def is_in_interval(axis_row: Column) -> Column:
        year = axis_row["panel_year"]
        return (year == col("year")) | (
            (year > col("year")) & (year < col("next_year"))
        )

    weight_sql = "(bigint(panel_year) - year) / (bigint(next_year) - year)"
    panel_years = get_distinct_keys(cells, "year", "panel_year")
    return cross_join_axis(intervals, panel_years, where=is_in_interval).selectExpr(
        *SERIES_KEY,
        "panel_year AS year",
        f"IF(panel_year = year, value, value + (next_value - value) * ({weight_sql})) AS value",
        "panel_year != year AS is_filled",
    )


def forecast_linear_trend(cells: DataFrame, min_cells: int = 3) -> DataFrame:
    """Forecast the year after the panel's last year from each series' least-squares trend."""
    trends = materialize(
        cells.groupBy(*SERIES_KEY).agg(
            expr("count(*) AS cell_count"),
            expr("max(year) AS last_year"),
            expr("regr_slope(value, year) AS slope"),
            expr("avg(year) AS mean_year"),
            # Avoid floating-point rounding error in the mean of a constant series.
            expr("IF(min(value) = max(value), min(value), avg(value)) AS mean_value"),
        )
    )
    forecast_year = trends.selectExpr("bigint(max(last_year)) + 1").scalar()
    return (
        trends.where(col("cell_count") >= min_cells)
        .withColumn("forecast_year", forecast_year)
        .selectExpr(
            *SERIES_KEY,
            "cell_count",
            "forecast_year",
            "mean_value + slope * (forecast_year - mean_year) AS forecast",
        )
    )


def find_implausible_values(
    cells: DataFrame, factor: float = 10.0, min_values: int = 3
) -> DataFrame:
    """Return cells that are negative, above 100 percent, or outliers within their series.

    Requires an `is_percent` column. An outlier is more than `factor` times larger or smaller than
    the lower median of the series' positive values.
    """
    positive_values = collect_list(expr("IF(value > 0, value, NULL)"))
    return (
        cells.withColumn(
            "positives",
            sort_array(positive_values.over(Window.partitionBy(*SERIES_KEY))),
        )
        .selectExpr(
            *CELL_KEY,
            "value",
            f"""IF(size(positives) >= {min_values}, positives[int((size(positives) - 1) / 2)], NULL)
                AS typical_value""",
            f"""CASE WHEN value < 0 THEN 'negative'
                     WHEN is_percent AND value > 100 THEN 'percent_over_100'
                     WHEN value > {factor} * typical_value THEN 'too_large'
                     WHEN {factor} * value < typical_value THEN 'too_small' END AS reason""",
        )
        .where("reason IS NOT NULL")
    )
