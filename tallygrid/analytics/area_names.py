"""Data quality reports for the area master: misspelt names and codes that share a name."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from tallygrid.conventions import EMPTY_ATTRIBUTE_PLACEHOLDER
from tallygrid.operators.components import connected_components
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.near_match import match_within_one_edit
from tallygrid.session import run_concurrently
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.masters import get_distinct_keys


def normalize_name(column: str) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing repeated spaces and trimming it."""

    @pandas_udf("string")
    def nfc_lower(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    # Spark has no built-in Unicode normalization, so pass only non-ASCII names to the UDF.
    name = col(column)
    lowercased = coalesce(
        nfc_lower(when(octet_length(name) > length(name), name)), lower(name)
    )
    return trim(regexp_replace(lowercased, " +", " "))


def name_suggestions(df: DataFrame, master_area_df: DataFrame) -> DataFrame:
    """Suggest a master name for each unmatched `province`, within one edit after normalization."""
    master_names_df = get_distinct_keys(master_area_df, "area_name")
    province_counts_df = df.where("province IS NOT NULL").groupBy("province").count()
    unmatched_df = lookup_join(
        province_counts_df,
        master_names_df.toDF("province"),
        ["province"],
        "anti",
        balanced=True,
    )
    spellings_df = master_names_df.groupBy(
        normalize_name("area_name").alias("target")
    ).agg(expr("count(*) AS spelling_count"), expr("min(area_name) AS suggested_name"))
    probes_df, targets_df = run_concurrently(
        df.sparkSession,
        lambda: materialize(
            unmatched_df.withColumn("probe", normalize_name("province"))
        ),
        lambda: materialize(spellings_df),
    )
    matches_df = match_within_one_edit(probes_df.select("probe").distinct(), targets_df)
    candidates_df = (
        lookup_join(matches_df, targets_df, ["target"])
        .groupBy("probe")
        .agg(
            expr("sum(spelling_count) AS candidate_count"),
            expr("min(struct(edit_count, suggested_name)) AS best"),
        )
    )
    return lookup_join(probes_df, candidates_df, ["probe"]).selectExpr(
        "province",
        "count AS row_count",
        "coalesce(candidate_count, 0) AS candidate_count",
        "best.suggested_name",
        "best.edit_count",
    )


def group_codes_by_shared_name(
    master_area_df: DataFrame, dim_area_df: DataFrame
) -> DataFrame:
    """Return each area code with the minimum code and size of its connected component.

    Codes are connected when they share a name. Each code gets an edge only to the minimum code for
    each of its names, which avoids generating all pairs.
    """
    code_names_df = (
        master_area_df.selectExpr("id AS area_code", "area_name")
        .union(dim_area_df.select("area_code", "area_name"))
        .where("area_code IS NOT NULL")
    )
    named_df = code_names_df.where(col("area_name") != EMPTY_ATTRIBUTE_PLACEHOLDER)
    shared_names_df = (
        named_df.groupBy("area_name")
        .agg(expr("min(area_code) AS lowest"), expr("max(area_code) AS highest"))
        .where("lowest < highest")
    )
    linked_codes_df = lookup_join(named_df, shared_names_df, ["area_name"], "inner")
    edges_df = linked_codes_df.selectExpr("area_code AS a", "lowest AS b")
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "area_code"
    )
    groups_df = components_df.groupBy("leader").agg(
        expr("min(area_code) AS group_code"), expr("count(*) AS group_size")
    )
    codes_df = code_names_df.select("area_code").distinct()
    return codes_df.join(
        lookup_join(components_df, groups_df, ["leader"]), "area_code", "left"
    ).selectExpr(
        "area_code",
        "coalesce(group_code, area_code) AS group_code",
        "coalesce(group_size, 1) AS group_size",
    )
