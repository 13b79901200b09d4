"""Tests for ranks, quantiles and row numbers: brute-force comparisons and balance under skew."""

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallygrid.operators.numbering import add_global_row_number
from tallygrid.operators.quantiles import compute_group_quantiles
from tallygrid.operators.ranking import (
    rank_within_groups,
    add_sequence_numbers,
    range_partition_groups,
)
from tallygrid.warehouse.scoring import compute_grade, compute_thresholds
from tests.tables import make_df, collect_sorted_rows

rng = random.Random(7)
GROUPS = {
    "constant": [5.0] * 2_000,
    "zeros": [rng.choice([0.0, -0.0, 5e-324, -1.0]) for _ in range(1_000)],
    "spread": [rng.lognormvariate(0, 5) for _ in range(2_000)],
    "close": [1e9 + rng.randrange(300) * 1e-6 for _ in range(1_000)],
    "single": [5.0],
    "pair": [-3.0, 3.0],
}
QUANTILES = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.55, "most": 1.0}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (group, value)
        for group, group_values in GROUPS.items()
        for value in group_values
    ]
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    return make_df(spark, "row_no long, name string, value double", numbered_rows)


def test_ranks_match_brute_force(values, as_if_large):
    ranked_rows = rank_within_groups(values, ["name"]).collect()
    for name, group_values in GROUPS.items():
        ordered = sorted(group_values)
        group = sorted(
            (r for r in ranked_rows if r.name == name), key=lambda r: r.value_position
        )
        assert [row.value_position for row in group] == list(
            range(1, len(group_values) + 1)
        )
        assert [row.value for row in group] == ordered
        assert [row.value_rank for row in group] == [
            bisect_left(ordered, v) + 1 for v in ordered
        ]
        assert {row.group_size for row in group} == {len(group_values)}


def test_range_partitions_stay_balanced_with_many_ties(values):
    max_size = (
        range_partition_groups(values, ["name"])
        .parts.agg(F.max("part_size"))
        .first()[0]
    )
    assert max_size < values.count() / 30


def test_quantiles_interpolate_linearly(values):
    for row in compute_group_quantiles(values, ["name"], QUANTILES).collect():
        expected = np.quantile(GROUPS[row.name], list(QUANTILES.values()))
        assert [row[name] for name in QUANTILES] == pytest.approx(expected, rel=1e-14)


def test_weighted_quantiles_exclude_retracted_values(spark):
    net_counts = Counter(rng.randrange(500) / 4 for _ in range(900))
    retracted = [value / 8 for value in range(-50, 1_100)]
    rows = [("kept", value, weight) for value, weight in net_counts.items()]
    rows += [
        (name, v, weight)
        for name in ("kept", "gone")
        for v in retracted
        for weight in (-9, 9)
    ]
    counts_df = make_df(spark, "name string, value double, times long", rows)
    (row,) = compute_group_quantiles(
        counts_df, ["name"], QUANTILES, weight="times"
    ).collect()
    expected = np.quantile(list(net_counts.elements()), list(QUANTILES.values()))
    assert (row.name, row.group_size) == ("kept", 900)
    assert [row[name] for name in QUANTILES] == pytest.approx(expected)


def test_median_of_extreme_doubles_does_not_overflow(spark):
    extremes_df = make_df(
        spark, "name string, value double", [("a", -1.7e308), ("a", 1.7e308)]
    )
    assert (
        compute_group_quantiles(extremes_df, ["name"], {"middle": 0.5}).first().middle
        == 0
    )


def test_value_equal_to_computed_threshold_gets_lower_grade(spark):
    df = spark.range(91).selectExpr(
        "1 AS area_code", "'X' AS indicator_code", "double(id) value"
    )
    graded_df = df.join(compute_thresholds(df), "indicator_code").where(
        "value IN (63, 64)"
    )
    assert collect_sorted_rows(
        graded_df.select("value", "threshold_grade_a", compute_grade())
    ) == [
        (63.0, 63.0, "B"),
        (64.0, 63.0, "A"),
    ]


def test_sequence_numbers_are_exact_beyond_double_precision(spark):
    numbers = rng.sample(range(-(10**6), 10**6), 1_500) + [
        2**62 + step for step in range(1_500)
    ]
    rows = [(rng.choice("aaab"), number) for number in numbers]
    numbered_df = add_sequence_numbers(
        make_df(spark, "name string, row_no long", rows), ["name"], "row_no"
    )
    expected = []
    for name in "ab":
        ordered = sorted(number for group, number in rows if group == name)
        expected += zip(
            [name] * len(ordered), ordered, range(1, 3_001), [None, *ordered]
        )
    assert collect_sorted_rows(numbered_df) == expected


def test_global_row_numbers_are_contiguous_across_files(values, as_if_large):
    numbered_df = add_global_row_number(values, [desc("name"), "row_no"], "place")
    assert len(numbered_df.inputFiles()) > 1
    rows = collect_sorted_rows(numbered_df, "place", "name", "row_no")
    assert [row[0] for row in rows] == list(range(1, values.count() + 1))
    assert rows == sorted(
        sorted(rows, key=lambda row: row[2]), key=lambda r: r[1], reverse=True
    )
