"""Test that merging late-arriving rows does not rewrite unaffected rows."""

from tallygrid.sources.tables import Tables
from tallygrid.warehouse.masters import Axes
from tallygrid.warehouse.observations import screen_sheets
from tests.tables import make_records, collect_sorted_rows, write_tables


def test_rewrites_only_series_with_late_arriving_rows(spark, tmp_path):
    source_data = [("Alder", "1"), ("Birch", "2"), ("Cedar", "3"), ("Birch", "4")]
    folder = write_tables(
        tmp_path,
        source_rows=make_records(
            "indicator_id province y2018", *(("NET", *row) for row in source_data)
        ),
        master_area=make_records(
            "id area_name", (1, "Alder"), (2, "Birch"), (3, "Cedar")
        ),
        master_indicator=make_records("indicator_code unit", ("NET", "%")),
        master_year=make_records("year", (2018,)),
    )
    tables = Tables(spark, folder)
    source_df = tables.source_rows
    axes = Axes.read(tables)
    initial, late = (
        screen_sheets(source_df.where(predicate), axes)
        for predicate in ("row_id < 4", "row_id = 4")
    )
    merged = initial.followed_by(late)
    new_files = set(merged.rows.inputFiles()) - {
        *initial.rows.inputFiles(),
        *late.rows.inputFiles(),
    }
    rewritten = collect_sorted_rows(
        spark.read.parquet(*new_files), "row_id", "reason", "winning_row_id"
    )
    assert rewritten == [(2, "superseded", 4)]
    assert collect_sorted_rows(merged.observations, "row_id", "value") == [
        (1, 1.0),
        (3, 3.0),
        (4, 4.0),
    ]
