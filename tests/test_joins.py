"""Tests for joins and grids: broadcast and shuffle equivalence, and skew handling."""

from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tallygrid.operators.dedupe import keep_first, keep_last
from tallygrid.operators.grid import cross_join_axis
from tallygrid.operators.joins import skewed_left_join, lookup_join
from tallygrid.operators.sizing import MAX_BROADCAST_ROWS, can_broadcast
from tests.tables import make_df, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of the rows have key 1 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 10 != 1 THEN int(id) END AS key"
    return spark.range(0, 6_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(4_000).selectExpr("id AS key", "-id AS attribute")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, table, as_if_large, how):
    assert collect_sorted_rows(
        lookup_join(skewed, table, ["key"], how)
    ) == collect_sorted_rows(skewed.join(table, "key", how))


def test_hot_key_is_spread_across_partitions(skewed, table, as_if_large):
    joined = lookup_join(skewed, table, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined.collect() if row.key == 1}) > 1


def test_left_join_handles_skew_on_both_sides(spark, as_if_large):
    left = spark.range(90, numPartitions=4).selectExpr(
        "id AS a", "IF(id < 80, id % 2, NULL) key"
    )
    right = spark.range(60, numPartitions=4).selectExpr(
        "id AS b", "IF(id > 9, 1, NULL) key"
    )
    assert collect_sorted_rows(
        skewed_left_join(left, right, ["key"])
    ) == collect_sorted_rows(left.join(right, "key", "left"))


def test_can_broadcast_only_tables_known_to_be_small(spark):
    assert can_broadcast(spark.range(1_000))
    assert can_broadcast(spark.range(MAX_BROADCAST_ROWS))
    assert not can_broadcast(spark.range(MAX_BROADCAST_ROWS + 1))
    assert not can_broadcast(spark.range(10**9))
    assert not can_broadcast(
        spark.range(10**9).where("id < 5").selectExpr("id % 3").distinct()
    )


def test_highly_compressed_keys_are_deduplicated_before_broadcast(spark, tmp_path):
    spark.range(5_000_000).selectExpr("7L AS id").write.parquet(str(tmp_path / "t"))
    duplicate_keys = spark.read.parquet(str(tmp_path / "t"))
    assert not can_broadcast(duplicate_keys)
    matched = lookup_join(spark.range(10), duplicate_keys, ["id"], "semi")
    assert collect_sorted_rows(matched) == [(7,)]
    assert spark.read.parquet(*matched.inputFiles()).count() == 1


@pytest.mark.parametrize("members", [0, 25])
@pytest.mark.parametrize("is_large", [False, True])
def test_cross_join_axis_returns_cartesian_product(request, spark, members, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    grid = cross_join_axis(
        spark.range(4), spark.range(members).toDF("member"), members_per_block=4
    )
    assert collect_sorted_rows(grid) == list(product(range(4), range(members)))


def test_deduplication_preserves_entire_row_including_nulls(spark):
    rows = [(3, "k", None, "late"), (1, "k", "early", None), (2, None, "x", "y")]
    df = make_df(spark, "row_no long, key string, a string, b string", rows)
    assert collect_sorted_rows(keep_last(df, ["key"])) == [rows[2], rows[0]]
    assert collect_sorted_rows(keep_first(df, ["key"])) == [rows[1], rows[2]]
