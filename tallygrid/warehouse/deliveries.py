"""Profile the raw sheets delivered by the offices, before validation or parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from tallygrid.conventions import SHEET_YEARS
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.ranking import add_sequence_numbers
from tallygrid.operators.reshape import year_columns
from tallygrid.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_sheets(df: DataFrame, years: Sequence[int] = SHEET_YEARS) -> DataFrame:
    """Count rows, distinct keys and non-null cells per sheet. The total row has a null name."""
    # Wrap keys in a struct so that null counts as a distinct value.
    agg_exprs = [
        expr("count(*) AS row_count"),
        expr("count(DISTINCT struct(province)) AS province_count"),
        expr("count(DISTINCT struct(indicator_id)) AS indicator_count"),
        *(expr(f"count(y{year}) AS filled_{year}") for year in years),
    ]
    per_sheet_df = df.groupBy("sheet_name").agg(*agg_exprs)
    return per_sheet_df.unionByName(df.agg(*agg_exprs), allowMissingColumns=True)


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct area names and sheets, per indicator and in total.

    Only HyperLogLog sketches of a few kilobytes are shuffled, and the total comes from their union.
    """
    source_cols = {"province_count": "province", "sheet_count": "sheet_name"}
    # Sketches ignore nulls and empty strings, so hash the values first to include them.
    sketches_df = df.groupBy("indicator_id").agg(
        expr("count(*) AS row_count"),
        *(
            hll_sketch_agg(xxhash64(column), _SKETCH_BITS).alias(name)
            for name, column in source_cols.items()
        ),
    )
    total_df = sketches_df.agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *(hll_union_agg(name).alias(name) for name in source_cols),
    )
    combined_df = sketches_df.withColumn("is_total", lit(False)).unionByName(
        total_df.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in source_cols]
    return combined_df.select("is_total", "indicator_id", "row_count", *estimates)


def find_revised_cells(df: DataFrame, years: Sequence[int] = SHEET_YEARS) -> DataFrame:
    """Return cells that changed since the previous delivery for the same area and indicator."""
    key_cols = ["province", "indicator_id"]
    keyed_df = df.where("province IS NOT NULL AND indicator_id IS NOT NULL").select(
        *key_cols, "row_id", "sheet_name", array(*year_columns(years)).alias("cells")
    )
    duplicate_keys_df = (
        keyed_df.groupBy(*key_cols).count().where("count > 1").drop("count")
    )
    deliveries_df = materialize(
        lookup_join(keyed_df, duplicate_keys_df, key_cols, "semi")
    )

    previous_df = deliveries_df.selectExpr(
        "row_id AS previous_row_id", "cells AS previous_cells"
    )
    joined_df = add_sequence_numbers(deliveries_df, key_cols, "row_id").join(
        previous_df, "previous_row_id"
    )
    cells_by_year = arrays_zip(
        lit([str(year) for year in years]), "previous_cells", "cells"
    )
    return (
        joined_df.select(
            "*", inline(cells_by_year).alias("year", "old_cell", "new_cell")
        )
        .where("NOT old_cell <=> new_cell")
        .selectExpr(
            "row_id",
            "year",
            *key_cols,
            "sheet_name",
            "previous_row_id",
            "sequence_no AS delivery_no",
            "old_cell",
            "new_cell",
        )
    )
