"""Test that dense panels are exploded from area rows, so missing cells are never shuffled."""

import pytest

from tallygrid.warehouse import panel
from tallygrid.warehouse.masters import Axes
from tests.conftest import settings_changed
from tests.tables import make_df, collect_sorted_rows, get_shuffled_columns


@pytest.fixture
def axes(spark):
    indicator_schema = (
        "row_no long, indicator_code string, indicator_name string, unit string"
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Axes(
            make_df(
                spark,
                "row_no long, id long, area_name string",
                [(1, 1, "Alpha"), (2, 2, None)],
            ),
            make_df(
                spark,
                indicator_schema,
                [(1, "NET", "Links", "%"), (2, "PAY", "Wages", "Rupiah")],
            ),
            make_df(spark, "row_no long, year int", [(1, 2018)]),
        )


def has_grid_shuffle(df, capsys) -> bool:
    shuffled_columns = get_shuffled_columns(df, capsys)
    return any(
        {"area_code", "indicator_name"} <= columns for columns in shuffled_columns
    )


def test_dense_panel_includes_all_series_without_shuffling_grid(spark, axes, capsys):
    rows = [
        ("01", "NET", 1.0),
        ("01", "OLD", 2.0),
        ("01", "NET", 3.0),
        ("09", "PAY", 4.0),
    ]
    series = make_df(
        spark, "area_code string, indicator_code string, v double", rows
    ).selectExpr("area_code", "indicator_code", "map('2018', v) AS value_by_year")
    dense_panel = panel.build_dense_panel(series, axes)
    assert not has_grid_shuffle(dense_panel, capsys)
    assert collect_sorted_rows(dense_panel, "area_code", "indicator_code", "value") == [
        ("01", "NET", 1.0),
        ("01", "NET", 3.0),
        ("01", "PAY", None),
        ("02", "NET", None),
        ("02", "PAY", None),
    ]


def test_raw_panel_does_not_shuffle_missing_cells_on_large_input(spark, axes, capsys):
    source_df = spark.range(2_100_000).selectExpr(
        "id AS row_id",
        "IF(id < 2, 'Alpha', string(id)) AS province",
        "IF(id < 9, 'NET', 'OLD') AS indicator_id",
        "'5' AS y2018",
    )
    raw_panel = panel.build_raw_panel(source_df, axes, [2018])
    assert not has_grid_shuffle(raw_panel, capsys)
    assert collect_sorted_rows(raw_panel, "area_code", "indicator_code", "row_id") == [
        ("01", "NET", 0),
        ("01", "NET", 1),
        ("01", "PAY", None),
        ("02", "NET", None),
        ("02", "PAY", None),
    ]
