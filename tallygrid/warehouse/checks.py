"""Data quality checks. Each returns the offending keys, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tallygrid.conventions import SHEET_YEARS
from tallygrid.operators.joins import lookup_join, large_lookup_join
from tallygrid.operators.reshape import year_columns
from tallygrid.warehouse.dimensions import (
    DIMENSION_KEYS,
    Dimensions,
    union_by_dimension,
    find_unknown_income_rows,
)
from tallygrid.warehouse.masters import Axes
from tallygrid.warehouse.staged import cast_keys_to_string


def count_key_usage(df: DataFrame, years: Sequence[int] = SHEET_YEARS) -> DataFrame:
    """Count the sheet rows that use each area name, indicator code and year in a single pass."""
    stack_expr = "stack(3, 'area', province, 'indicator', indicator_id, 'year', '')"
    counts_df = (
        df.selectExpr("row_id", f"{stack_expr} AS (domain_name, used_key)")
        .groupBy("domain_name", "used_key")
        .agg(expr("count(*) AS row_count"), expr("min(row_id) AS first_row_id"))
    )
    # Every row uses every year column, even where its cell is empty.
    year_keys = when(col("domain_name") == "year", lit([str(year) for year in years]))
    return counts_df.withColumn(
        "used_key", explode(year_keys.otherwise(array("used_key")))
    )


def find_unknown_keys(usage_df: DataFrame, axes: Axes) -> DataFrame:
    """Return the keys from `count_key_usage` that are null or missing from the master tables."""
    master_keys_df = (
        axes.area.selectExpr("'area' AS domain_name", "area_name AS used_key")
        .union(axes.indicator.selectExpr("'indicator'", "indicator_code"))
        .union(axes.year.selectExpr("'year'", "string(year)"))
    )
    unknown_df = large_lookup_join(
        usage_df, master_keys_df, master_keys_df.columns, "anti", balanced=True
    )
    return unknown_df.withColumnRenamed("used_key", "offending_key")


def find_unknown_income_names(
    master_income: DataFrame, master_area: DataFrame
) -> DataFrame:
    """Return the area names in the income master that have no match in the area master."""
    return (
        find_unknown_income_rows(master_income, master_area)
        .groupBy("provinsi")
        .agg(expr("count(*) AS row_count"), expr("min(row_no) AS first_row_no"))
    )


def find_invalid_grid_keys(axes: Axes) -> DataFrame:
    """Return the master entries that would produce duplicate or null grid keys.

    Grid keys are unique if and only if each axis has unique keys, so the grid is never built.
    """

    def find_ambiguous_keys(problem: str, pairs_df: DataFrame, key: str) -> DataFrame:
        counts_df = pairs_df.distinct().groupBy(key).count().where("count > 1")
        return counts_df.select(lit(problem), key, "count")

    def count_null_keys(table_name: str, null_key_df: DataFrame) -> DataFrame:
        counts_df = null_key_df.groupBy().count().where("count > 0")
        return counts_df.select(lit("null_key"), lit(table_name), "count")

    has_id_and_name = "id IS NOT NULL AND area_name IS NOT NULL"
    names_df = axes.area.where(has_id_and_name).select("area_name", "id")
    units_df = axes.indicator.where("indicator_code IS NOT NULL").select(
        "indicator_code", "unit"
    )
    problem_dfs = [
        find_ambiguous_keys("name_with_several_ids", names_df, "area_name"),
        find_ambiguous_keys("code_with_several_units", units_df, "indicator_code"),
        count_null_keys("master_area", axes.area.where(f"NOT ({has_id_and_name})")),
        count_null_keys(
            "master_indicator", axes.indicator.where("indicator_code IS NULL")
        ),
        count_null_keys("master_year", axes.year.where("year IS NULL")),
    ]
    return reduce(DataFrame.union, problem_dfs).toDF(
        "problem", "member_key", "occurrences"
    )


def find_duplicate_deliveries(
    df: DataFrame, years: Sequence[int] = SHEET_YEARS
) -> DataFrame:
    """Return duplicated (area, indicator) keys. A `version_count` of 1 means identical cells."""
    key_cols = ["province", "indicator_id"]
    keyed_df = df.where("province IS NOT NULL AND indicator_id IS NOT NULL")
    duplicate_keys_df = (
        keyed_df.groupBy(*key_cols).count().where("count > 1").drop("count")
    )
    return (
        lookup_join(keyed_df, duplicate_keys_df, key_cols, "semi")
        .groupBy(*key_cols)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT sheet_name) AS sheet_count"),
            count_distinct(struct(*year_columns(years))).alias("version_count"),
            expr("min(row_id) AS first_row_id"),
            expr("max(row_id) AS last_row_id"),
        )
    )


def find_invalid_dimension_keys(dimensions: Dimensions) -> DataFrame:
    """Return the duplicate or null business keys in the stored dimensions."""
    key_stats = {
        name: cast_keys_to_string(dimensions[name])
        .groupBy(expr(f"{key} AS member_key"))
        .agg(
            expr("count(*) AS row_count"),
            expr("min(id) AS lowest_id"),
            expr("max(id) AS highest_id"),
        )
        for name, key in DIMENSION_KEYS.items()
    }
    return union_by_dimension(key_stats).where("row_count > 1 OR member_key IS NULL")


def find_conflicting_area_rows(master_area: DataFrame) -> DataFrame:
    """Return the areas whose first and last master rows differ, listing the differing columns."""
    compare_cols = ("area_name", "area_type", "region_group", "id_region")
    diff_sql = ", ".join(
        f"IF(min_by({column}, row_no) <=> max_by({column}, row_no), NULL, '{column}')"
        for column in compare_cols
    )
    return (
        master_area.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(row_no) AS first_row_no"),
            expr("max(row_no) AS last_row_no"),
            expr("min_by(area_name, row_no) AS first_name"),
            expr("max_by(area_name, row_no) AS last_name"),
            expr(f"concat_ws('|', {diff_sql}) AS differing_columns"),
        )
        .where("differing_columns != ''")
    )


def findings(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union check results into one table of `check_name` and `finding` (the row as JSON)."""
    finding_json = expr(
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS finding"
    )
    return _union_all(
        *(
            df.select(lit(name).alias("check_name"), finding_json)
            for name, df in results.items()
        )
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
