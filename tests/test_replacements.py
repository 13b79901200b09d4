"""Tests that an incoming cell replaces a stored cell only if its row number is higher."""

from tallygrid.streaming.panel import get_cell_updates
from tests.tables import make_df, collect_sorted_rows, get_shuffled_columns


def test_cell_updates_use_single_shuffle(spark, as_if_large, capsys):
    def make_cells(*rows):
        df = make_df(spark, "area_code long, value double, row_no long", rows)
        return df.selectExpr("*", "'NET' AS indicator_code", "2018 AS year")

    stored_df = make_cells(
        (1, 9.0, 1), (1, 2.0, 2), (2, 3.0, 30), (3, 4.0, 4), (4, 5.0, 5), (6, 1.0, 6)
    )
    stored_df = stored_df.union(make_cells((6, None, 7), (7, 1.0, 8)))
    incoming_df = make_cells(
        (1, 6.0, 10), (2, 7.0, 11), (3, None, 12), (5, 8.0, 13), (6, 2.0, 14)
    )
    updates_df = get_cell_updates(stored_df, incoming_df.union(make_cells((7, 1.0, 8))))
    assert (
        sum("value" in columns for columns in get_shuffled_columns(updates_df, capsys))
        == 1
    )
    assert collect_sorted_rows(updates_df, "area_code", "value", "old_value") == [
        (1, 6.0, 2.0),
        (3, None, 4.0),
        (5, 8.0, None),
        (6, 2.0, None),
    ]
