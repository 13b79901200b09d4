"""Manually maintained master tables. The latest row for a key supersedes earlier ones."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrid.functions.keys import zero_pad_code
from tallygrid.operators.dedupe import keep_last
from tallygrid.session import run_concurrently
from tallygrid.sources.csv_tables import CsvTable
from tallygrid.sources.schemas import (
    MASTER_AREA,
    MASTER_INCOME,
    MASTER_INDICATOR,
    MASTER_YEAR,
    Layout,
)
from tallygrid.sources.tables import Tables


@dataclass(frozen=True)
class Axes:
    """The three raw master tables that define the panel's axes, including duplicates and nulls."""

    area: DataFrame
    indicator: DataFrame
    year: DataFrame

    @classmethod
    def read(cls, tables: Tables) -> "Axes":
        """Read the three master tables, including columns not declared in their layouts."""
        layouts = (MASTER_AREA, MASTER_INDICATOR, MASTER_YEAR)
        readers = [
            partial(tables.read_with_added_columns, layout) for layout in layouts
        ]
        return cls(*run_concurrently(tables.spark, *readers))


@dataclass(frozen=True)
class Masters(Axes):
    """The area, indicator, year and income master tables."""

    income: DataFrame

    @classmethod
    def read(cls, tables: Tables, overrides: Tables | None = None) -> "Masters":
        """Read each master table from `overrides` if present there, otherwise from `tables`."""

        def read_master(layout: Layout) -> DataFrame:
            source = overrides if overrides and overrides.has(layout) else tables
            return source.read_with_added_columns(layout)

        layouts = (MASTER_AREA, MASTER_INDICATOR, MASTER_YEAR, MASTER_INCOME)
        return cls(
            *run_concurrently(
                tables.spark, *(partial(read_master, layout) for layout in layouts)
            )
        )


def read_area_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read the area master from CSV in line order, with warehouse column names and area codes."""
    return (
        CsvTable(spark, path)
        .read(MASTER_AREA)
        .select(
            expr("row_no AS line_no"),
            zero_pad_code("id").alias("area_code"),
            "area_name",
            "area_type",
            expr("region_group AS region_name"),
            expr("id_region AS region_code"),
        )
    )


def get_latest_rows(master: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each non-null key."""
    return keep_last(master.where(f"{key} IS NOT NULL"), [key])


def get_distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-null values of a column, optionally renamed to `alias`."""
    return (
        df.where(f"{key} IS NOT NULL").selectExpr(f"{key} AS {alias or key}").distinct()
    )


def get_distinct_years(master_year: DataFrame) -> DataFrame:
    """Return the master's distinct years, cast to strings to match the sheet headers."""
    return get_distinct_keys(
        master_year.selectExpr("CAST(year AS STRING) AS year"), "year"
    )


def build_unit_lookup(master_indicator: DataFrame) -> DataFrame:
    """Build an (`indicator_id`, `unit`) lookup table for sheet rows."""
    indicators = get_latest_rows(master_indicator, "indicator_code")
    return indicators.selectExpr("indicator_code AS indicator_id", "unit")


def build_area_id_lookup(master_area: DataFrame) -> DataFrame:
    """Return (`province`, `area_id`, `is_ambiguous`) for every current or former area name."""
    named_areas = master_area.where("id IS NOT NULL AND area_name IS NOT NULL")
    return named_areas.groupBy(expr("area_name AS province")).agg(
        expr("min(id) AS area_id"), expr("min(id) < max(id) AS is_ambiguous")
    )
