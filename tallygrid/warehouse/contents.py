"""Queries over the fact and dimension tables of a published warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, isnull, lit, size

from tallygrid.conventions import (
    CELL_KEY,
    EMPTY_ATTRIBUTE_PLACEHOLDER,
    GRADE_THRESHOLDS,
    LOWEST_GRADE,
)
from tallygrid.functions.keys import quoted
from tallygrid.operators.folding import pack_bitmaps, unpack_bitmaps
from tallygrid.operators.joins import lookup_join, large_lookup_join
from tallygrid.operators.sizing import can_broadcast
from tallygrid.sources.releases import Release
from tallygrid.warehouse.dimensions import DIMENSION_KEYS, union_by_dimension

# The human-readable label column of each dimension.
_LABEL_COLUMNS = {"year": "note", "area": "area_name", "indicator": "indicator_name"}


def read_fact_with_business_keys(release: Release) -> DataFrame:
    """Read the fact table and prepend the business keys for its surrogate keys.

    If the area dimension is too large to broadcast, each series' null cells are packed into one
    row for the shuffle.
    """
    fact_df = release.read("fact")

    def read_key_lookup(name: str) -> tuple[DataFrame, list[str]]:
        foreign_key = _get_foreign_key_column(fact_df, name)
        dimension_df = release.read(f"dim_{name}")
        return dimension_df.selectExpr(f"id AS {foreign_key}", DIMENSION_KEYS[name]), [
            foreign_key
        ]

    areas_df, area_join_keys = read_key_lookup("area")
    if can_broadcast(areas_df):
        joined_df = lookup_join(fact_df, areas_df, area_join_keys)
    else:
        packed_df = pack_bitmaps(fact_df, "dim_year_id", where=isnull("value"))
        joined_df = unpack_bitmaps(
            lookup_join(packed_df, areas_df, area_join_keys), "dim_year_id"
        )
    for name in ("year", "indicator"):
        joined_df = lookup_join(joined_df, *read_key_lookup(name))
    return joined_df.select(*CELL_KEY, *fact_df.columns)


def count_member_usage(
    release: Release, blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER
) -> DataFrame:
    """Count the `blank` attributes, fact rows and graded fact rows for each dimension member."""
    fact_df = release.read("fact")
    usage_by_dimension = {}
    for name, key in DIMENSION_KEYS.items():
        dimension_df = release.read(f"dim_{name}")
        attributes = dimension_df.drop("id", key).columns
        values = array(
            *(col(quoted(attribute)).cast("string") for attribute in attributes)
        )
        label = (
            col(_LABEL_COLUMNS[name])
            if _LABEL_COLUMNS[name] in attributes
            else lit(None)
        )
        counts_df = fact_df.groupBy(
            col(_get_foreign_key_column(fact_df, name)).alias("id")
        ).agg(count("*").alias("facts"), count(fact_df.columns[-1]).alias("grades"))
        usage_by_dimension[name] = large_lookup_join(
            dimension_df, counts_df, ["id"], balanced=True
        ).select(
            "id",
            col(key).alias("member_key"),
            label.cast("string").alias("member_label"),
            size(F.filter(values, lambda value: value == blank)).alias("missing_count"),
            expr("coalesce(facts, 0) AS fact_count"),
            expr("coalesce(grades, 0) AS grade_count"),
        )
    return union_by_dimension(usage_by_dimension)


def with_grade_counts(indicators_df: DataFrame, release: Release) -> DataFrame:
    """Add `a_count` through `d_count`: the fact row count per grade for each `indicator_code`."""
    count_cols = {
        grade: f"{grade.lower()}_count" for grade in (*GRADE_THRESHOLDS, LOWEST_GRADE)
    }
    agg_exprs = [
        count_if(col("relative_value") == grade).alias(name)
        for grade, name in count_cols.items()
    ]
    by_id_df = (
        release.read("fact")
        .groupBy(col("dim_indicator_id").alias("id"))
        .agg(*agg_exprs)
    )
    by_code_df = lookup_join(
        by_id_df, release.read("dim_indicator").select("id", "indicator_code"), ["id"]
    )
    joined_df = lookup_join(indicators_df, by_code_df, ["indicator_code"]).fillna(
        0, list(count_cols.values())
    )
    return joined_df.select(*indicators_df.columns, *count_cols.values())


def _get_foreign_key_column(fact_df: DataFrame, dimension_name: str) -> str:
    """Return a dimension's foreign key column. The graded fact uses `dim_location_id` for areas."""
    default_col = f"dim_{dimension_name}_id"
    return default_col if default_col in fact_df.columns else "dim_location_id"
