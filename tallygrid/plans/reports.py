"""Jobs that compare areas, regions, indicators and years in the staged panel."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.analytics import comparisons, regional, series
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.dimensions import read_dimensions
from tallygrid.warehouse.scoring import with_supplied_grades
from tallygrid.warehouse.staged import get_aggregate_cells, area_cells


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's areas that have a value, per stored indicator and year.

    Combinations with zero coverage are included, since those matter most.
    """
    tables = Tables(spark, data_dir)
    return regional.compute_regional_coverage(
        area_cells(tables.staged_panel), read_dimensions(tables)
    )


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count A, B, C and D grades per region, indicator and year.

    Grades use the master's thresholds; regions come from the stored area dimension.
    """
    tables = Tables(spark, data_dir)
    graded_df = with_supplied_grades(
        area_cells(tables.staged_panel), tables.master_indicator
    )
    return regional.count_grades_by_region(graded_df, tables.dim_area)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, median and range per indicator and year at three geographic levels.

    `rollup_level` identifies the level: area type within a region, whole region, or all areas.
    """
    tables = Tables(spark, data_dir)
    return regional.summarize_by_region(
        area_cells(tables.staged_panel), tables.dim_area
    )


def income_gap(
    spark: SparkSession, data_dir: str, low: str = "L", high: str = "H"
) -> DataFrame:
    """Compute the medians of two income levels and their ratio, per indicator and year.

    A ratio that falls towards 1 over time means that poorer areas are catching up.
    """
    tables = Tables(spark, data_dir)
    return regional.compute_income_level_gaps(
        area_cells(tables.staged_panel), tables.dim_area, low, high
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's percentile rank among areas of the same income level in that year.

    Shows which areas perform well relative to income. Areas with no income level are excluded.
    """
    tables = Tables(spark, data_dir)
    return regional.compute_peer_percentiles(
        area_cells(tables.staged_panel), tables.dim_area
    )


def indicator_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top-to-bottom decile ratio, per indicator and year.

    Both are unitless, so they are comparable across indicators. Negative values are excluded.
    """
    return comparisons.compute_inequality_metrics(
        area_cells(Tables(spark, data_dir).staged_panel)
    )


def area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max percentile rank per area, year and indicator category.

    Only reported indicators are included, so missing values do not lower a score.
    """
    tables = Tables(spark, data_dir)
    return comparisons.compute_category_scores(
        area_cells(tables.staged_panel), tables.dim_indicator
    )


def top_bottom_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten areas by value, per indicator and year.

    Ties are broken by ascending area code to keep the result deterministic.
    """
    return comparisons.get_top_and_bottom_areas(
        area_cells(Tables(spark, data_dir).staged_panel, "area_name")
    )


def gap_to_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference and ratio between each area's value and the reported national value.

    Both are null where the national value is missing.
    """
    panel_df = Tables(spark, data_dir).staged_panel
    return comparisons.compare_to_national_values(
        area_cells(panel_df), get_aggregate_cells(panel_df)
    )


def reconcile_aggregate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each national value against the sum (for counts) or mean of the area values.

    A ratio far from 1 indicates missing areas or an incorrect value.
    """
    panel_df = Tables(spark, data_dir).staged_panel
    return comparisons.reconcile_national_values(
        area_cells(panel_df), get_aggregate_cells(panel_df, "unit")
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the percentile ranks of each indicator pair over their shared areas and years.

    A value near 1 suggests a redundant indicator; a negative value means an inverse relationship.
    """
    return comparisons.compute_percentile_correlations(
        area_cells(Tables(spark, data_dir).staged_panel)
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's absolute and percent change from the previous calendar year.

    No change is computed if that year is missing, since using an older year would overstate it.
    """
    return series.compute_yoy_changes(area_cells(Tables(spark, data_dir).staged_panel))


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series across the stored years, and report the age of each value.

    Intended for maps and tables that need a value for each area in a given year.
    """
    tables = Tables(spark, data_dir)
    return series.forward_fill(area_cells(tables.staged_panel), tables.dim_year)


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each series by linear interpolation, flagging those rows with `is_filled`.

    Does not extrapolate before a series' first value or after its last.
    """
    return series.interpolate_missing_years(
        area_cells(Tables(spark, data_dir).staged_panel)
    )


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each series' linear trend to the year after the panel ends.

    Series with fewer than three values get no forecast.
    """
    return series.forecast_linear_trend(
        area_cells(Tables(spark, data_dir).staged_panel)
    )
