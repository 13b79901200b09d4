"""Views of a staged panel, which may contain duplicates, corrections, null values and null keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by

from tallygrid.conventions import AGGREGATE_AREA_CODE, CELL_KEY, SERIES_KEY
from tallygrid.functions.keys import all_not_null, is_aggregate_area, zero_pad_code
from tallygrid.functions.numbers import finite_or_null, is_finite
from tallygrid.operators.dedupe import keep_last_repartitioned
from tallygrid.operators.reshape import pivot_years


def select_staged_values(staged_panel: DataFrame) -> DataFrame:
    """Select the row number, cell key and `value`, replacing non-finite values with null."""
    return staged_panel.select(
        "row_no", *CELL_KEY, finite_or_null("value").alias("value")
    )


def is_scorable(aggregate_area: int = AGGREGATE_AREA_CODE) -> Column:
    """Return a predicate for the rows used in rankings and thresholds.

    A scorable row has non-null keys, a finite value and a non-aggregate area.
    """
    return (
        all_not_null(*CELL_KEY, "value")
        & ~is_aggregate_area(aggregate_area)
        & is_finite("value")
    )


def scorable_rows(
    staged_panel: DataFrame, aggregate_area: int = AGGREGATE_AREA_CODE
) -> DataFrame:
    """Return the scorable rows without deduplicating them."""
    return staged_panel.where(is_scorable(aggregate_area)).select(
        "row_no", *CELL_KEY, "value"
    )


def get_latest_staged_rows(
    staged_panel: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the latest staged row for each cell, including those of the aggregate area.

    Non-finite values are replaced with null.
    """
    keyed_df = staged_panel.where(all_not_null(*CELL_KEY))
    cells_df = keyed_df.select(*CELL_KEY, "value", "row_no", *extra_cols)
    latest_df = keep_last_repartitioned(cells_df, CELL_KEY, deal_by=SERIES_KEY)
    return latest_df.withColumn("value", finite_or_null("value"))


def area_cells(staged_panel: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the latest value for each cell, excluding the aggregate area.

    Cells whose latest value is null or non-finite are dropped.
    """
    areas_df = staged_panel.where(~is_aggregate_area())
    return (
        get_latest_staged_rows(areas_df, *extra_cols)
        .where("value IS NOT NULL")
        .drop("row_no")
    )


def get_aggregate_cells(
    staged_panel: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the latest reported country-level value for each indicator and year."""
    country_df = staged_panel.where(is_aggregate_area())
    return (
        get_latest_staged_rows(country_df, *extra_cols)
        .where("value IS NOT NULL")
        .drop("row_no", "area_code")
    )


def cast_keys_to_string(df: DataFrame) -> DataFrame:
    """Convert numeric `area_code` and `year` columns, if present, to the warehouse's string keys."""
    key_exprs = {
        "area_code": zero_pad_code("area_code"),
        "year": col("year").cast("string"),
    }
    return df.withColumns(
        {name: expr for name, expr in key_exprs.items() if name in df.columns}
    )


def build_wide_series(staged_panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per area and indicator, with the latest staged value for each given year."""
    keyed_df = select_staged_values(staged_panel.where(all_not_null(*SERIES_KEY)))
    return cast_keys_to_string(
        pivot_years(keyed_df, SERIES_KEY, years, max_by("value", "row_no"))
    )
