"""Test that similarly sized tables are joined without a broadcast through the driver."""

from tallygrid.operators.sizing import can_broadcast
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.dimensions import find_unknown_income_rows
from tests.tables import collect_sorted_rows


def test_join_of_large_master_tables_avoids_broadcast(spark, capsys):
    name_expr = "sha2(string(id), 512)"
    areas = materialize(spark.range(30_000).selectExpr(f"{name_expr} AS area_name"))
    income = materialize(
        spark.range(2, 30_002).selectExpr("id AS row_no", f"{name_expr} AS provinsi")
    )
    assert can_broadcast(areas)
    unmatched = find_unknown_income_rows(income, areas)
    unmatched.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(unmatched, "row_no") == [(30_000,), (30_001,)]
