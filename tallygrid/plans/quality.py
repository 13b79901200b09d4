"""Data quality jobs that validate and profile the inputs and suggest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallygrid.analytics import area_names, comparisons, number_repair, series
from tallygrid.conventions import SHEET_YEARS
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import cells, checks, deliveries, inbox, surrogate_keys
from tallygrid.warehouse.cells import finished_rows
from tallygrid.warehouse.dimensions import read_dimensions
from tallygrid.warehouse.masters import Axes
from tallygrid.warehouse.observations import screen_sheets
from tallygrid.warehouse.staged import area_cells, cast_keys_to_string


def audit_source_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each file in the inbox listing, with missing headers for rejected files.

    Only headers are parsed, so a skipped sheet can be diagnosed without running a load.
    """
    return inbox.audit_listing(Tables(spark, data_dir).inbox_files)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area names, indicator codes and years in the sheets that are missing from the masters.

    Each is returned with its row count and first occurrence.
    """
    tables = Tables(spark, data_dir)
    key_usage_df = checks.count_key_usage(finished_rows(tables.source_rows))
    return checks.find_unknown_keys(key_usage_df, Axes.read(tables))


def check_income_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find income master names that match no area, with their row count and first occurrence.

    Income levels for these names are not applied to any area.
    """
    tables = Tables(spark, data_dir)
    return checks.find_unknown_income_names(tables.master_income, tables.master_area)


def check_grid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple ids, codes with multiple units, and master rows without a key.

    Rows with an ambiguous name cannot be resolved; cells with an ambiguous unit may be misparsed.
    """
    return checks.find_invalid_grid_keys(Axes.read(Tables(spark, data_dir)))


def check_repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that were delivered more than once and count their versions.

    When there are multiple versions, a load keeps only the latest.
    """
    return checks.find_duplicate_deliveries(
        finished_rows(Tables(spark, data_dir).source_rows)
    )


def check_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null business keys in the stored dimensions.

    Facts reference only the lowest id for such a key.
    """
    return checks.find_invalid_dimension_keys(read_dimensions(Tables(spark, data_dir)))


def master_area_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose first and last master rows have conflicting attributes.

    For these areas, `grid_with_attributes` is inconsistent with the area dimension.
    """
    return checks.find_conflicting_area_rows(Tables(spark, data_dir).master_area)


def unresolved_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that fail a dimension lookup, and report which of the three keys is missing.

    A fact table built against the current dimensions would silently drop these rows.
    """
    tables = Tables(spark, data_dir)
    return surrogate_keys.find_unresolved_rows(
        tables.staged_panel, read_dimensions(tables)
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and populated cells per finished sheet and overall.

    The total row has a null sheet name. Populated cells are counted whether or not they are valid.
    """
    return deliveries.profile_sheets(finished_rows(Tables(spark, data_dir).source_rows))


def sheet_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells that a load accepts and drops, per sheet.

    A high `lost_share` identifies a reporting office that needs help with data quality.
    """
    tables = Tables(spark, data_dir)
    return screen_sheets(
        finished_rows(tables.source_rows), Axes.read(tables)
    ).sheet_outcomes()


def provisional_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between final sheet values and provisional staged values.

    Large revisions mean that an indicator's provisional values are unreliable.
    """
    tables = Tables(spark, data_dir)
    final_df = screen_sheets(
        finished_rows(tables.source_rows), Axes.read(tables)
    ).observations
    provisional_df = tables.staged_panel.where(col("year").isin(*SHEET_YEARS))
    return comparisons.summarize_revisions(
        cast_keys_to_string(area_cells(provisional_df)), final_df
    )


def approx_distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct area names and sheets, per indicator and overall.

    Runs in a single pass and is usually within 2%; use `profile_sources` for exact counts.
    """
    return deliveries.estimate_distinct_counts(
        finished_rows(Tables(spark, data_dir).source_rows)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that changed since their row's previous delivery, with the old and new text.

    Use this to trace an unexpected value back to its source sheet.
    """
    return deliveries.find_revised_cells(
        finished_rows(Tables(spark, data_dir).source_rows)
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that are negative, exceed 100 percent, or differ tenfold from their series.

    These usually come from misplaced separators, and they skew ranks and thresholds.
    """
    is_percent = expr("unit = '%' AS is_percent")
    return series.find_implausible_values(
        area_cells(Tables(spark, data_dir).staged_panel, is_percent)
    )


def suggest_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest master name within edit distance 1 for each unknown area name.

    Differences in case, whitespace and Unicode normalization are ignored.
    """
    tables = Tables(spark, data_dir)
    return area_names.name_suggestions(
        finished_rows(tables.source_rows), tables.master_area
    )


def link_area_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group area codes into connected components linked by shared names.

    Each component with multiple codes is one conflict for the master's maintainers to resolve.
    """
    tables = Tables(spark, data_dir)
    return area_names.group_codes_by_shared_name(tables.master_area, tables.dim_area)


def repair_misread_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely intended value of each rejected or ambiguous cell, with supporting evidence.

    Suggestions are for the reporting offices to confirm; loads never apply them.
    """
    tables = Tables(spark, data_dir)
    source_df = cells.with_units(
        finished_rows(tables.source_rows), tables.master_indicator
    )
    return number_repair.propose_repairs(source_df)
