"""Test fuzzy matching, connected components and correlations against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest

from tallygrid.operators.components import connected_components
from tallygrid.operators.correlation import correlation_matrix
from tallygrid.operators.near_match import match_within_one_edit
from tests.conftest import settings_changed
from tests.tables import make_df, collect_sorted_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_finds_all_matches_within_one_edit(spark):
    alphabet = "ab\N{DECIDUOUS TREE}"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(text,) for text in texts]
    matches = match_within_one_edit(
        make_df(spark, "probe string", rows), make_df(spark, "target string", rows)
    )
    distances = [(a, b, edit_distance(a, b)) for a, b in product(texts, repeat=2)]
    assert collect_sorted_rows(matches) == sorted(
        pair for pair in distances if pair[2] <= 1
    )


def test_connected_components_of_long_chain_and_empty_graph(spark):
    chain = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted_rows(
        connected_components(chain).groupBy("leader").count().select("count")
    ) == [(20_001,)]
    assert connected_components(chain.where("a = b")).isEmpty()


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(-(2**62), 2**62, 2**50), 200)
    chain = nodes[:100]
    star = nodes[100:180]
    cycle = nodes[180:197]
    pair = nodes[197:199]
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), (nodes[199], nodes[199])]

    components = connected_components(make_df(spark, "a long, b long", edges))
    nodes_by_component = defaultdict(list)
    for row in components.collect():
        nodes_by_component[row.leader].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )


def test_correlations_merged_across_batches_match_pandas(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 50, 200).astype(float)
    wide_df = pd.DataFrame(
        {"a": base, "b": rng.integers(0, 30, 200) - base, "flat": 7.0, "z": base}
    )
    wide_df = wide_df.mask(rng.random(wide_df.shape) < 0.3)
    # The offset would cause catastrophic cancellation with uncentred sums of squares.
    rows = [
        (case, name, value + 1e9)
        for (case, name), value in wide_df.stack().dropna().items()
    ]
    long_df = make_df(
        spark, "case_no long, name string, value double", [*rows, (-1, "alone", 1.0)]
    )

    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = correlation_matrix(long_df, ["case_no"], "name", "value").collect()
    assert sorted(row[:2] for row in actual) == list(combinations(wide_df.columns, 2))
    for first, second, count, correlation in actual:
        complete_cases = wide_df[[first, second]].dropna()
        assert count == len(complete_cases)
        expected = (
            None
            if "flat" in complete_cases
            else pytest.approx(complete_cases.corr().iloc[0, 1], abs=1e-8)
        )
        assert correlation == expected
