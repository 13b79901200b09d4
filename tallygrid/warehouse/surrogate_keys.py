"""Resolve business keys to dimension surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallygrid.conventions import CELL_KEY
from tallygrid.operators.joins import lookup_join, large_lookup_join
from tallygrid.operators.sizing import coalesce_if_tiny
from tallygrid.warehouse.dimensions import DIMENSION_KEYS, Dimensions
from tallygrid.warehouse.staged import select_staged_values

SURROGATE_KEYS = ("dim_year_id", "dim_indicator_id", "dim_area_id")


def with_surrogate_keys(
    df: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add each dimension's surrogate key column, unless it is already present.

    A business key duplicated in a dimension resolves to its lowest id.
    Unmatched rows are dropped unless `how` is `left`.
    """
    for name, dim_df in dimensions.items():
        if f"dim_{name}_id" not in df.columns:
            df = lookup_join(
                df, _build_id_lookup(df, name, dim_df), [DIMENSION_KEYS[name]], how
            )
    return df


def with_area_ids(df: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Add `dim_area_id` like `with_surrogate_keys`, to a table with only a few rows per area.

    Such a table is cheap to shuffle, which avoids broadcasting a large lookup through the driver.
    """
    lookup_df = _build_id_lookup(df, "area", dim_area)
    return large_lookup_join(df, lookup_df, ["area_code"], "inner", balanced=True)


def find_unresolved_rows(staged_panel: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the staged rows a fact load would drop, flagging the keys with no dimension match."""
    joined_df = with_surrogate_keys(
        select_staged_values(staged_panel), dimensions, "left"
    )
    return joined_df.selectExpr(
        "row_no",
        *CELL_KEY,
        *(
            f"dim_{name}_id IS NULL AS {name}_missing"
            for name in ("area", "indicator", "year")
        ),
        "value IS NOT NULL AS has_value",
    ).where("area_missing OR indicator_missing OR year_missing")


def _build_id_lookup(df: DataFrame, name: str, dim_df: DataFrame) -> DataFrame:
    join_key = DIMENSION_KEYS[name]
    cast_key = col(join_key).cast(df.schema[join_key].dataType).alias(join_key)
    members_df = coalesce_if_tiny(dim_df.select("id", cast_key))
    return members_df.groupBy(join_key).agg(F.min("id").alias(f"dim_{name}_id"))
