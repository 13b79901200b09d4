"""Test that ranking uses the requested number of partitions, with or without many ties."""

import pytest

from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.scoring import with_positions
from tests.tables import collect_sorted_rows, get_shuffled_columns


@pytest.mark.parametrize("highest", [3000, 1000])
def test_ranking_shuffles_once_into_requested_partitions(spark, capsys, highest):
    cells = spark.range(3000).selectExpr(
        "id AS area_code",
        "'NET' AS indicator_code",
        f"double(least(id, {highest})) AS value",
    )
    ranked = with_positions(materialize(cells), tasks=40)
    assert (
        sum("area_code" in columns for columns in get_shuffled_columns(ranked, capsys))
        == 1
    )
    assert ranked.rdd.getNumPartitions() == 40
    expected = [(code, min(code, highest) + 1) for code in range(3000)]
    assert collect_sorted_rows(ranked, "area_code", "value_rank") == expected
