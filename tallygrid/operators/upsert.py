"""SCD Type 1 upserts: update matched rows and insert new ones, with no deletes and no history.

The *target* dimension has a unique `id`, a business key that may be null or duplicated, and
attributes. The *source* has one row per non-null key, with the attributes and a unique `row_no`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tallygrid.functions.keys import quoted
from tallygrid.operators.joins import large_lookup_join
from tallygrid.operators.ranking import add_sequence_numbers
from tallygrid.operators.sizing import is_small, is_tiny
from tallygrid.sources.scratch import materialize


def upsert_dimension(
    target_df: DataFrame, source_df: DataFrame, key: str, merge_schema: bool = False
) -> DataFrame:
    """Return the upserted dimension. Existing rows keep their IDs, and new keys get the next ones.

    Source columns missing from the target are dropped unless `merge_schema` is set, in which case
    they are added and are null for existing rows.
    """
    latest_values = coalesce("_incoming", "_current")
    target_cols = [quoted(name) for name in target_df.columns]
    attributes = _get_updatable_attributes(target_df, source_df, key)
    incoming_df = (
        source_df
        if merge_schema
        else source_df.select("row_no", key, *map(quoted, attributes))
    )
    if not is_small(incoming_df):
        # Otherwise the update and the insert would each repeat the upstream joins and broadcasts.
        incoming_df = materialize(incoming_df)
    updated_df = _join_incoming_attributes(target_df, incoming_df, key).withColumns(
        {attribute: latest_values[attribute] for attribute in attributes}
    )
    inserted_df = get_new_members(target_df, incoming_df, key).drop("row_no")
    return updated_df.select(*target_cols).unionByName(
        inserted_df, allowMissingColumns=True
    )


def get_new_members(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return source rows with new keys, assigning IDs in `row_no` order after the target's max."""
    new_members_df = large_lookup_join(
        source_df, target_df, [key], "anti", balanced=True
    )
    if not is_tiny(new_members_df):
        # Numbering scans its input three times, which would recompute the upstream joins.
        new_members_df = materialize(new_members_df)
    max_id = target_df.selectExpr("coalesce(max(id), 0)").scalar()
    return add_sequence_numbers(new_members_df, [], "row_no").select(
        (max_id + col("sequence_no")).alias("id"), *map(quoted, source_df.columns)
    )


def count_changes(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return one row with an upsert's inserted, changed, unchanged, retained and total counts."""
    target_outcomes_df = _join_incoming_attributes(
        target_df, source_df, key
    ).selectExpr(
        """CASE WHEN _incoming IS NULL THEN 'retained'
                WHEN _incoming <=> _current THEN 'unchanged'
                ELSE 'changed' END AS outcome"""
    )
    new_members_df = large_lookup_join(
        source_df, target_df, [key], "anti", balanced=True
    )
    outcomes_df = target_outcomes_df.union(new_members_df.select(lit("inserted")))
    outcomes = ("inserted", "changed", "unchanged", "retained")
    return outcomes_df.selectExpr(
        *(f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in outcomes),
        "count(*) AS total",
    )


def get_attribute_changes(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the old and new text for each target row and attribute that an upsert changes."""
    change_structs = [
        struct(
            lit(attribute).alias("attribute_name"),
            col("_current")[attribute].alias("old_text"),
            col("_incoming")[attribute].alias("new_text"),
        )
        for attribute in _get_updatable_attributes(target_df, source_df, key)
    ]
    matched_df = _join_incoming_attributes(target_df, source_df, key).where(
        "_incoming IS NOT NULL"
    )
    return matched_df.select("id", key, inline(array(*change_structs))).where(
        "NOT old_text <=> new_text"
    )


def merge_values(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    scope_filter: Column,
) -> DataFrame:
    """Merge two tables with one `value` per key, and add each key's `outcome`.

    Source values must be non-null and take precedence. `scope_filter` must be true for all source
    keys; target rows for which it is false are retained without being shuffled.
    """
    old_df = target_df.where(scope_filter).selectExpr(
        *keys, "value AS old_value", "true AS was_stored"
    )
    new_df = source_df.selectExpr(*keys, "value AS new_value")
    merged_df = old_df.join(new_df, list(keys), "full").selectExpr(
        *keys,
        "coalesce(new_value, old_value) AS value",
        """CASE WHEN was_stored IS NULL THEN 'inserted'
                WHEN new_value IS NULL THEN 'retained'
                WHEN new_value = old_value THEN 'unchanged'
                ELSE 'changed' END AS outcome""",
    )
    return merged_df.union(
        target_df.where(~scope_filter).selectExpr(*keys, "value", "'retained'")
    )


def _get_updatable_attributes(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> list[str]:
    """Return the target attributes present in the source. The others keep their existing values."""
    source_attributes = set(source_df.columns) - {"id", "row_no", key}
    return [name for name in target_df.columns if name in source_attributes]


def _join_incoming_attributes(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Add `_current` and `_incoming` attribute structs. `_incoming` is null for unmatched rows."""
    attributes_struct = struct(
        key, *map(quoted, _get_updatable_attributes(target_df, source_df, key))
    )
    incoming_df = source_df.select(key, attributes_struct.alias("_incoming"))
    if is_tiny(target_df) and not is_tiny(incoming_df) and target_df.isEmpty():
        # An initial load has no rows to update, so avoid shuffling or broadcasting the source.
        incoming_df = incoming_df.where(lit(False))
    current_struct = attributes_struct.cast(
        incoming_df.schema.toNullable()["_incoming"].dataType
    )
    return large_lookup_join(
        target_df.withColumn("_current", current_struct), incoming_df, [key]
    )
