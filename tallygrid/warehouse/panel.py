"""Build the dense grid of areas, indicators and years, with a row for every missing value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode_outer, expr

from tallygrid.conventions import SHEET_YEARS
from tallygrid.functions.keys import zero_pad_code
from tallygrid.operators.dedupe import keep_first
from tallygrid.operators.grid import cross_join_axis
from tallygrid.operators.joins import lookup_join, large_lookup_join
from tallygrid.operators.reshape import year_columns, unpivot_years
from tallygrid.operators.sizing import is_small, repartition_small_input
from tallygrid.session import get_default_task_count
from tallygrid.warehouse.masters import Axes, get_latest_rows, get_distinct_years
from tallygrid.warehouse.surrogate_keys import with_area_ids

_AREA_COLUMNS = ("area_code", "area_name")
_INDICATOR_COLUMNS = ("indicator_code", "indicator_name", "unit")
GRID_COLUMNS = (*_AREA_COLUMNS, *_INDICATOR_COLUMNS, "year")


def build_dense_panel(
    series: DataFrame, axes: Axes, dim_area: DataFrame | None = None
) -> DataFrame:
    """Return one row per area, indicator and year in the masters, with its `value` or null.

    `series` has one `value_by_year` map per area and indicator. Each area is joined to an array of
    its series before the cross joins with indicators and years, so empty cells are never shuffled.
    If `dim_area` is given, `dim_area_id` is also added before the cross joins, which avoids joining
    the full grid when building a fact table.
    """
    latest_areas = get_latest_rows(axes.area, "id").select("id", "area_name")
    areas = _with_padded_area_code(latest_areas)
    num_tasks = _get_area_task_count(latest_areas)
    if dim_area is not None:
        areas = with_area_ids(areas, dim_area)
    series_by_area = (
        series.repartition(num_tasks, "area_code")
        .groupBy("area_code")
        .agg(expr("collect_list((indicator_code, value_by_year)) AS _all"))
        .selectExpr(
            "area_code",
            "_all.indicator_code AS _codes",
            "_all.value_by_year AS _values",
        )
    )
    joined = areas.repartition(num_tasks, "area_code").join(
        series_by_area.hint("merge"), "area_code", "left"
    )
    indicators = get_latest_rows(axes.indicator, "indicator_code").select(
        *_INDICATOR_COLUMNS
    )
    positions = (
        "sequence(nullif(int(array_position(_codes, indicator_code)), 0), size(_codes))"
    )
    dense_series = (
        cross_join_axis(joined, indicators)
        .withColumn("_place", explode_outer(expr(positions)))
        .where("_place IS NULL OR get(_codes, _place - 1) = indicator_code")
        .selectExpr(
            *areas.columns,
            *_INDICATOR_COLUMNS,
            "get(_values, _place - 1) AS value_by_year",
        )
    )
    return cross_join_axis(dense_series, get_distinct_years(axes.year)).selectExpr(
        *areas.columns, *_INDICATOR_COLUMNS, "year", "value_by_year[year] AS value"
    )


def build_key_grid(axes: Axes) -> DataFrame:
    """Cross join the masters' distinct areas, indicators and years, keeping spelling variants."""
    series = cross_join_axis(
        _get_distinct_areas(axes.area), _get_distinct_indicators(axes.indicator)
    )
    return cross_join_axis(series, get_distinct_years(axes.year))


def build_attribute_grid(axes: Axes) -> DataFrame:
    """Build the grid with all master attributes, taken from the first row of each member.

    Column names that collide with an earlier master's are prefixed with `indicator_` or `year_`.
    """
    areas = keep_first(axes.area.where("id IS NOT NULL"), ["id", "area_name"])
    indicators = keep_first(
        axes.indicator.where("indicator_code IS NOT NULL"), ["indicator_code", "unit"]
    ).withColumnsRenamed(
        {"area_id": "indicator_area_id", "area_type": "indicator_area_name"}
    )
    years = keep_first(axes.year.where("year IS NOT NULL"), ["year"]).withColumn(
        "year", col("year").cast("string")
    )
    grid = _build_area_axis(areas.drop("row_no"))
    for prefix, axis in (("indicator", indicators), ("year", years)):
        prefixed_names = {name: f"{prefix}_{name}" for name in grid.columns}
        grid = cross_join_axis(
            grid, axis.drop("row_no").withColumnsRenamed(prefixed_names)
        )
    return grid


def build_raw_panel(
    rows: DataFrame, axes: Axes, years: Sequence[int] = SHEET_YEARS
) -> DataFrame:
    """Build the key grid with the `row_id` and `raw_cell` of every sheet row matching each cell.

    This is equivalent to a left join from the grid, but heavily duplicated sheet rows would skew
    that join. Instead, sheet rows are inner joined to the axes and unioned with the missing cells,
    which are generated within each partition from the set of indicators each area has reported.
    """
    areas = _get_distinct_areas(axes.area)
    indicators = _get_distinct_indicators(axes.indicator)
    wide_rows = rows.selectExpr(
        "province AS area_name",
        "indicator_id AS indicator_code",
        "row_id",
        *year_columns(years),
    )
    matched = lookup_join(
        repartition_small_input(wide_rows, "row_id"), areas, ["area_name"], "inner"
    )
    matched = lookup_join(matched, indicators, ["indicator_code"], "inner")
    matched_cells = lookup_join(
        unpivot_years(matched, years), get_distinct_years(axes.year), ["year"], "semi"
    )

    codes_by_area = (
        lookup_join(wide_rows, indicators, ["indicator_code"], "semi")
        .groupBy("area_name")
        .agg(collect_set("indicator_code").alias("_codes"))
    )
    joined = large_lookup_join(areas, codes_by_area, ["area_name"]).repartition(
        _get_area_task_count(areas), *_AREA_COLUMNS
    )
    series = cross_join_axis(joined, indicators).selectExpr(
        *_AREA_COLUMNS,
        *_INDICATOR_COLUMNS,
        "array_contains(_codes, indicator_code) IS TRUE AS is_delivered",
    )
    missing_cells = cross_join_axis(series, get_distinct_years(axes.year)).where(
        ~col("is_delivered") | ~col("year").isin([str(year) for year in years])
    )
    return matched_cells.select(*GRID_COLUMNS, "row_id", "raw_cell").unionByName(
        missing_cells.select(*GRID_COLUMNS), allowMissingColumns=True
    )


def _get_distinct_areas(master_area: DataFrame) -> DataFrame:
    return _build_area_axis(
        master_area.where("id IS NOT NULL").select("id", "area_name").distinct()
    )


def _get_distinct_indicators(master_indicator: DataFrame) -> DataFrame:
    return (
        master_indicator.where("indicator_code IS NOT NULL")
        .select(*_INDICATOR_COLUMNS)
        .distinct()
    )


def _build_area_axis(areas: DataFrame) -> DataFrame:
    """Zero-pad the area codes and repartition, since each area expands to hundreds of rows."""
    return _with_padded_area_code(areas).repartition(
        _get_area_task_count(areas), *_AREA_COLUMNS
    )


def _with_padded_area_code(areas: DataFrame) -> DataFrame:
    return areas.withColumn("id", zero_pad_code("id")).withColumnRenamed(
        "id", "area_code"
    )


def _get_area_task_count(areas: DataFrame) -> int:
    spark = areas.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small(areas)
        else get_default_task_count(spark)
    )
