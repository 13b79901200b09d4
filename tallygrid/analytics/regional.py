"""Panel aggregations by area dimension attributes: region, area type and income level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide, when

from tallygrid.conventions import (
    CELL_KEY,
    EMPTY_ATTRIBUTE_PLACEHOLDER,
    GRADE_THRESHOLDS,
    LOWEST_GRADE,
)
from tallygrid.functions.keys import is_aggregate_area
from tallygrid.operators.grid import cross_join_axis
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.quantiles import compute_group_quantiles
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.dimensions import Dimensions, get_stored_attributes
from tallygrid.warehouse.masters import get_distinct_keys
from tallygrid.warehouse.scoring import with_positions

_INDICATOR_YEAR_KEY = ("indicator_code", "year")


def with_area_attributes(
    cells: DataFrame, dim_area: DataFrame, *attributes: str
) -> DataFrame:
    """Join area attributes onto each cell, dropping cells whose area is not in the dimension."""
    areas = get_stored_attributes(dim_area, "area_code", *attributes)
    return lookup_join(cells, areas, ["area_code"], "inner", balanced=True)


def compute_regional_coverage(cells: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute the fraction of each region's areas with a cell, per stored indicator and year."""
    areas = dimensions["area"].where(~is_aggregate_area())
    area_counts = (
        get_stored_attributes(areas, "area_code", "region_code")
        .groupBy(struct("region_code").alias("region"))
        .agg(expr("count(*) AS area_count"))
    )
    grid = cross_join_axis(
        area_counts, get_distinct_keys(dimensions["indicator"], "indicator_code")
    )
    grid = cross_join_axis(grid, get_distinct_keys(dimensions["year"], "year"))
    # Wrapping the region code in a struct makes the join key null-safe.
    reporting_counts = (
        with_area_attributes(cells, areas, "region_code")
        .groupBy(struct("region_code").alias("region"), *_INDICATOR_YEAR_KEY)
        .count()
    )
    return grid.join(
        reporting_counts, ["region", *_INDICATOR_YEAR_KEY], "left"
    ).selectExpr(
        "region.region_code",
        *_INDICATOR_YEAR_KEY,
        "area_count",
        "coalesce(count, 0) AS reporting_count",
        "coalesce(count, 0) / area_count AS coverage",
    )


def count_grades_by_region(graded_cells: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Count the cells with each grade, per region, indicator and year."""
    grade_counts = [
        expr(f"count_if(grade = '{grade}') AS {grade.lower()}_count")
        for grade in (*GRADE_THRESHOLDS, LOWEST_GRADE)
    ]
    return (
        with_area_attributes(graded_cells, dim_area, "region_code")
        .groupBy("region_code", *_INDICATOR_YEAR_KEY)
        .agg(expr("count(*) AS cell_count"), *grade_counts)
    )


def summarize_by_region(cells: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Roll up count, mean, exact median, min and max by region and area type, region, and overall."""
    enriched = materialize(
        with_area_attributes(cells, dim_area, "region_code", "area_type")
    )
    rollup_rows = enriched.selectExpr(
        *CELL_KEY,
        "value",
        """explode(array(
            struct('area_type' AS rollup_level, region_code, area_type),
            struct('region' AS rollup_level, region_code, NULL AS area_type),
            struct('all' AS rollup_level, NULL AS region_code, NULL AS area_type)
        )) AS scope""",
    )
    group_cols = [*_INDICATOR_YEAR_KEY, "scope"]
    medians = compute_group_quantiles(rollup_rows, group_cols, {"median_value": 0.5})
    stats = rollup_rows.groupBy(*group_cols).agg(
        expr("avg(value) AS mean_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    return stats.join(medians, group_cols).selectExpr(
        *_INDICATOR_YEAR_KEY,
        "scope.*",
        "group_size AS cell_count",
        "mean_value",
        "median_value",
        "min_value",
        "max_value",
    )


def compute_income_level_gaps(
    cells: DataFrame, dim_area: DataFrame, low_level: str, high_level: str
) -> DataFrame:
    """Compute the medians of two income levels and their ratio, per indicator and year."""
    income_level = col("income_level_code")
    enriched = with_area_attributes(cells, dim_area, "income_level_code")
    filtered = enriched.where(income_level.isin(low_level, high_level))
    medians = compute_group_quantiles(
        materialize(filtered),
        [*_INDICATOR_YEAR_KEY, "income_level_code"],
        {"median_value": 0.5},
    )
    level_conditions = {
        "low": income_level == low_level,
        "high": income_level == high_level,
    }
    count_exprs = [
        F.sum(when(condition, col("group_size")).otherwise(0)).alias(f"{prefix}_count")
        for prefix, condition in level_conditions.items()
    ]
    median_exprs = [
        F.max(when(condition, col("median_value"))).alias(f"{prefix}_median")
        for prefix, condition in level_conditions.items()
    ]
    return (
        medians.groupBy(*_INDICATOR_YEAR_KEY)
        .agg(*count_exprs, *median_exprs)
        .withColumn("gap_ratio", try_divide("high_median", "low_median"))
    )


def compute_peer_percentiles(cells: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Compute each cell's percentile rank within its indicator, year and income level."""
    enriched = with_area_attributes(cells, dim_area, "income_level_code").where(
        col("income_level_code") != EMPTY_ATTRIBUTE_PLACEHOLDER
    )
    return with_positions(
        materialize(enriched), [*_INDICATOR_YEAR_KEY, "income_level_code"]
    ).selectExpr(
        *CELL_KEY,
        "income_level_code",
        "value",
        "group_size AS peer_count",
        "q_position AS peer_position",
    )
