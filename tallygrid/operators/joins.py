"""Skew-resistant equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallygrid.operators.sizing import can_broadcast, is_small
from tallygrid.session import get_default_task_count
from tallygrid.sources.scratch import materialize

# Salts are hash-partitioned, so several are needed per task to even out collisions.
_SALTS_PER_TASK = 4
_BLOOM_FILTER_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    balanced: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key. Null keys never match.

    `lookup_df` is broadcast if its size allows. Unless `is_small` holds, it is first materialized
    and measured. If it is too large, a shuffle join is used and the hot keys of `df` are salted.
    Detecting hot keys takes a scan of `df`; set `balanced` if the keys cannot be skewed, or pass
    precomputed counts in the `count` column of `key_counts`.

    `how` is `left`, `inner`, `semi` or `anti`. The last two allow any number of duplicate keys in
    `lookup_df`.
    """
    is_semi_or_anti = how in ("semi", "anti")
    if is_semi_or_anti:
        lookup_df = lookup_df.select(*on)
    if not is_small(lookup_df):
        lookup_df = materialize(lookup_df.distinct() if is_semi_or_anti else lookup_df)
        if not can_broadcast(lookup_df):
            return shuffle_lookup_join(df, lookup_df, on, how, balanced, key_counts)
    elif is_semi_or_anti:
        lookup_df = lookup_df.coalesce(1).distinct()
    return df.join(broadcast(lookup_df), list(on), how)


def large_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    balanced: bool = False,
) -> DataFrame:
    """Run `lookup_join` on similarly sized tables, such as a master table and its dimension.

    Broadcasting such a table through the driver costs more than shuffling both sides, so
    `lookup_df` is broadcast only if `is_small` holds.
    """
    is_semi_or_anti = how in ("semi", "anti")
    if is_semi_or_anti:
        lookup_df = lookup_df.select(*on)
    if not is_small(lookup_df):
        lookup_df = materialize(lookup_df.distinct() if is_semi_or_anti else lookup_df)
        if not is_small(lookup_df):
            return shuffle_lookup_join(df, lookup_df, on, how, balanced)
    return lookup_join(df, lookup_df, on, how)


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `may_match`, which is true for every key in `lookup_df` and for some false positives.

    The keys are broadcast as a Bloom filter of bounded size, so `df` is not shuffled. The false
    positive rate grows with the number of keys, so an exact join must follow.
    """

    def with_probe_bits(keyed_df: DataFrame) -> DataFrame:
        bit_masks = (
            f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))" for shift in (32, 40)
        )
        return keyed_df.withColumn("_key", _key_hash(on)).selectExpr(
            "*",
            f"pmod(_key, {_BLOOM_FILTER_WORDS}) AS _word",
            f"{' | '.join(bit_masks)} AS _probe",
        )

    bloom_df = (
        with_probe_bits(lookup_df.select(*on))
        .groupBy("_word")
        .agg(expr("bit_or(_probe) AS _set"))
    )
    return (
        with_probe_bits(df)
        .join(broadcast(bloom_df), "_word", "left")
        .withColumn("may_match", expr("(coalesce(_set, 0) & _probe) = _probe"))
        .drop("_key", "_word", "_probe", "_set")
    )


def skewed_left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join two materialized tables that may have hot keys on either or both sides."""
    if can_broadcast(right):
        return left.join(broadcast(right), list(on), "left")
    salt_cols = ["_left_salt", "_right_salt"]
    salted_left, salted_right = _salt_hot_keys(
        left, right, on, _find_hot_keys(left, on), salt_cols[0]
    )
    salted_right, salted_left = _salt_hot_keys(
        salted_right, salted_left, on, _find_hot_keys(right, on), salt_cols[1]
    )
    matched_df = salted_left.join(salted_right.hint("merge"), [*on, *salt_cols]).drop(
        *salt_cols
    )
    unmatched_df = lookup_join(left, right, on, "anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    balanced: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, but always use a sort-merge join. `lookup_df` should be materialized."""
    if balanced or (hot_keys_df := _find_hot_keys(df, on, key_counts)).isEmpty():
        return df.join(lookup_df.hint("merge"), list(on), how)
    salted_df, replicated_df = _salt_hot_keys(
        df, lookup_df, on, hot_keys_df, "_left_salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_left_salt"], how).drop(
        "_left_salt"
    )


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the hash and salt count of each key with more than one task's share of the rows.

    The shares sum to one, so there are fewer hot keys than tasks regardless of data size.
    """
    source_df, weight = (
        (df, lit(1)) if key_counts is None else (key_counts, col("count"))
    )
    counts_df = source_df.groupBy(_key_hash(on).alias("_key")).agg(
        F.sum(weight).alias("count")
    )
    tasks_per_key = (
        col("count")
        / counts_df.agg(F.sum("count")).scalar()
        * get_default_task_count(df.sparkSession)
    )
    hot_keys_df = counts_df.withColumn("_tasks", tasks_per_key).where("_tasks > 1")
    return materialize(
        hot_keys_df.selectExpr("_key", f"int(_tasks * {_SALTS_PER_TASK}) AS _ways")
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df` and replicate the matching `other_df` rows for each salt.

    The salt depends on the partition ID rather than row order, so it is stable across task retries.
    """
    salt_count = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.withColumn("_key", _key_hash(on)).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop("_key", "_ways")

    return (
        add_salt(skewed_df, spark_partition_id() % salt_count),
        add_salt(other_df, explode(sequence(lit(0), salt_count - 1))),
    )


def _key_hash(on: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint keys have the same hash.
    return xxhash64(*(col(key).cast("string") for key in on))
