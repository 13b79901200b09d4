"""Test that the graded fact is complete and ordered even though null cells are sorted as series."""

from tallygrid.conventions import DEFAULT_CONVENTIONS
from tallygrid.functions.grades import THRESHOLD_COLUMNS
from tallygrid.warehouse.facts import build_graded_fact
from tests.tables import make_df, get_shuffled_columns


def test_sorts_null_cells_before_exploding_and_preserves_duplicates(spark, capsys):
    cells = [
        (year, code, area, float(area % 3) if (year + area) % 4 == 0 else None)
        for year in (33, 1, 2, 31)
        for code in (2, 1)
        for area in range(1, 9)
    ]
    cells += cells[:5]
    panel = make_df(
        spark, "year long, indicator_code long, area_code long, value double", cells
    )
    keys = {"year": "year", "indicator": "indicator_code", "area": "area_code"}
    members = spark.range(40)
    dimensions = {
        name: members.selectExpr("id", f"id AS {key}") for name, key in keys.items()
    }
    thresholds = [f"1D AS {name}" for name in THRESHOLD_COLUMNS]
    master = members.selectExpr("id AS row_no", "id AS indicator_code", *thresholds)

    fact = build_graded_fact(panel, master, dimensions, DEFAULT_CONVENTIONS)
    assert not any(
        {"dim_year_id", "value"} <= columns
        for columns in get_shuffled_columns(fact, capsys)
    )
    expected = sorted(
        cells, key=lambda cell: (cell[3] is None, cell[3], *cell[1:3], cell[0])
    )
    assert [row[:4] for row in fact.collect()] == expected
