"""Test that both row-level and bitmap comparisons treat tables as multisets."""

from collections import Counter

import pytest

from tallygrid.operators import differences
from tests.tables import make_df

GRID = [(area, kind) for area in range(-40, 70) for kind in ("a", None)]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (GRID, GRID[1:] + [(70, "a")]),
        (GRID + GRID[:1], GRID + GRID[2:3]),
        (GRID + GRID[:3], GRID + GRID[:3]),
        (GRID, GRID + [(None, "a")]),
    ],
)
def test_counts_differences_with_changed_duplicate_and_null_key_rows(
    spark, first, second
):
    count_deltas = Counter(first)
    count_deltas.subtract(second)
    dfs = [make_df(spark, "area long, kind string", rows) for rows in (first, second)]
    assert differences.count_grid_differences(*dfs, "area") == sum(
        map(abs, count_deltas.values())
    )


def test_equal_grids_skip_row_level_comparison(spark, monkeypatch):
    monkeypatch.setattr(differences, "count_differences", None)
    dfs = [
        make_df(spark, "area long, kind string", rows) for rows in (GRID, GRID[::-1])
    ]
    assert differences.count_grid_differences(*dfs, "area") == 0
