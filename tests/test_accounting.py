"""Reconcile every input row and cell with the published tables, using a hand-computed example."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrid.conventions import Conventions
from tallygrid.plans import consolidation, loads, quality, scoring
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.warehouse.load import run_staged_load
from tests.tables import read_csv_rows, make_records, collect_sorted_rows, write_tables

SHEET_ROWS = [
    ("Alder", "NET", "1", "junk", "3"),
    ("Birch", "NET", "4", "-", None),
    ("Birch", "NET", "5", "6", None),
    ("Nowhere", "NET", "7", None, None),
    ("Alder", "ODD", "8", None, None),
]
LATE_SHEET = (
    "Province,Indicator ID,2018,2019,2020,2021,2022,2023\nBirch,NET,9,x\n,NET,10\n"
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write inputs where 2020 has a sheet column but is missing from the year master."""
    rows = make_records("province indicator_id y2018 y2019 y2020", *SHEET_ROWS)
    files = make_records(
        "file_name content", ("late_cleaned", LATE_SHEET), ("bad_cleaned", "Province")
    )
    return write_tables(
        tmp_path_factory.mktemp("accounting"),
        source_rows=[row | {"sheet_name": "a_cleaned"} for row in rows],
        inbox_files=[
            file | {"folder": "inbox", "kind": "spreadsheet"} for file in files
        ],
        staged_panel=make_records(
            "area_code indicator_code year value",
            *[(1, "NET", 2018, 0.0), (2, "NET", 2018, 10.0), (2, "NET", 2017, 30.0)],
        ),
        master_area=make_records("id area_name", (1, "Alder"), (2, "Birch")),
        master_income=make_records(
            "provinsi id_pendapatan", ("Alder", "L"), ("Elm", "H")
        ),
        master_indicator=make_records(
            "indicator_code unit threshold_grade_a",
            *[("NET", "%", 5), ("ODD", "?", 1), (None, "%", None)],
        ),
        master_year=make_records(
            "year notes", (2018, None), (2019, None), (None, "keyless")
        ),
    )


def latest(spark, location: Path):
    return ReleaseFolder(spark, str(location)).latest()


def test_every_non_empty_cell_is_loaded_or_quarantined_after_reload(
    spark, folder, tmp_path
):
    cells_df = consolidation.account_source_cells(spark, folder, str(tmp_path))
    assert collect_sorted_rows(
        cells_df, "origin", "source_id", "record_no", "raw_cell", "outcome", "value"
    ) == [
        ("file", 1, 1, "9", "loaded", 9.0),
        ("file", 1, 1, "x", "bad_number", None),
        ("file", 1, 2, "10", "null_key", None),
        ("sheet", 1, 0, "1", "loaded", 1.0),
        ("sheet", 1, 0, "3", "unknown_year", None),
        ("sheet", 1, 0, "junk", "bad_number", None),
        ("sheet", 2, 0, "4", "superseded", None),
        ("sheet", 3, 0, "5", "superseded", None),
        ("sheet", 3, 0, "6", "superseded", None),
        ("sheet", 4, 0, "7", "unknown_area", None),
        ("sheet", 5, 0, "8", "bad_unit", None),
    ]
    first_release, second_release = ReleaseFolder(spark, str(tmp_path)).published()
    assert collect_sorted_rows(first_release.read("observations"), "value") == [
        (1.0,),
        (5.0,),
        (6.0,),
    ]
    for table_name in ("observations", "quarantined_rows", "quarantined_cells"):
        assert (
            first_release.read(table_name).schema
            == second_release.read(table_name).schema
        )
    superseded_df = second_release.read("quarantined_rows").where(
        "reason = 'superseded'"
    )
    assert collect_sorted_rows(superseded_df, "winning_row_id.*") == [(True, 1, 1)] * 2
    assert collect_sorted_rows(second_release.read("refused_files"), "sheet_name") == [
        ("bad_cleaned",)
    ]


def test_error_rates_match_published_observations(spark, folder):
    assert collect_sorted_rows(quality.sheet_error_rates(spark, folder)) == [
        ("a_cleaned", 3, 1, 1, 7, 3, pytest.approx(4 / 7))
    ]
    assert consolidation.clean_observations(spark, folder).count() == 3


def test_revision_from_zero_is_counted_but_has_no_percent_change(spark, folder):
    revisions = collect_sorted_rows(quality.provisional_revisions(spark, folder))
    assert revisions == [("NET", "2018", 2, 1, 1, 50.0, 50.0)]


def test_publishes_rejects_accepted_rows_and_merge_counts(spark, folder, tmp_path):
    consolidation.convert_values(spark, folder, str(tmp_path / "a"))
    rejects = collect_sorted_rows(
        latest(spark, tmp_path / "a").read("rejects"), "raw_cell", "reason"
    )
    assert rejects == [("8", "bad_unit"), ("junk", "bad_number")]

    consolidation.quarantine_source_rows(spark, folder, str(tmp_path / "b"))
    accepted_df = latest(spark, tmp_path / "b").read("accepted_rows")
    assert collect_sorted_rows(accepted_df, "row_id") == [(1,), (3,), (5,)]

    consolidation.upsert_panel_values(spark, folder, str(tmp_path / "c"))
    summary = collect_sorted_rows(latest(spark, tmp_path / "c").read("merge_summary"))
    assert summary == [("changed", 2), ("inserted", 1), ("retained", 1)]


def test_writes_scores_sorted_by_indicator_area_and_year(spark, folder, tmp_path):
    scoring.score_consolidated_panel(spark, folder, str(tmp_path))
    files = sorted(tmp_path.glob("*/scores/*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [
        (row["area_code"], row["year"], row["q_position"]) for row in written_rows
    ] == [
        ("01", "2018", 0),
        ("02", "2018", 50),
        ("02", "2019", 100),
    ]


def test_downstream_jobs_read_published_staging_table(spark, folder, tmp_path):
    staging_dir = str(tmp_path / "staging")
    consolidation.consolidate_panel(spark, folder, staging_dir)
    quarantined_cells = collect_sorted_rows(
        latest(spark, staging_dir).read("quarantined_cells"), "raw_cell", "reason"
    )
    assert quarantined_cells == [
        ("3", "unknown_year"),
        ("8", "bad_unit"),
        ("junk", "bad_number"),
    ]

    conventions = Conventions(
        empty_attribute="n/a", aggregate_area=1, quantiles=(1, 0.5, 0)
    )
    scores_df = scoring.score_panel(spark, staging_dir, conventions).where(
        "value IS NOT NULL"
    )
    assert collect_sorted_rows(
        scores_df, "area_code", "year", "q_position", "threshold_grade_b"
    ) == [
        (1, 2018, None, None),
        (2, 2018, 0, 5.5),
        (2, 2019, 100, 5.5),
    ]
    release = run_staged_load(
        spark, staging_dir, folder, str(tmp_path / "out"), conventions=conventions
    )
    graded_rows = collect_sorted_rows(release.read("fact"), "value", "relative_value")
    assert graded_rows == [(1.0, None), (5.0, "D"), (6.0, "A")] + [(None, None)] * 5
    assert collect_sorted_rows(release.read("fact_counts")) == [(8, 3, 2)]
    assert collect_sorted_rows(release.read("dim_area"), "income_level_code") == [
        ("L",),
        ("n/a",),
    ]
    for master, row_no in {"income": 2, "indicator": 3, "year": 3}.items():
        assert collect_sorted_rows(
            release.read(f"quarantined_master_{master}"), "row_no"
        ) == [(row_no,)]


def test_exports_master_with_adopted_thresholds_and_all_original_columns(
    spark, folder, tmp_path
):
    for path in Path(folder).iterdir():
        table = pq.read_table(path)
        if path.stem == "master_indicator":
            table = table.append_column("Kept by", [[' "A", é ', None, "x"]])
        pq.write_table(table, tmp_path / path.name)
    masters_dir = tmp_path / "masters"
    conventions = Conventions(quantiles=(0.75, 0.5, 0.25))
    adopted_df = loads.adopt_computed_thresholds(
        spark, str(tmp_path), None, str(masters_dir), conventions
    )
    assert collect_sorted_rows(adopted_df) == [
        (1, "NET", None, "%", 20.0, 10.0, 5.0, 0, 0, 1, 1),
        (2, "ODD", None, "?", 1.0, None, None, 0, 0, 0, 0),
        (3, None, None, "%", None, None, None, 0, 0, 0, 0),
    ]
    first_row = read_csv_rows(latest(spark, masters_dir).path("master_indicator.csv"))[
        0
    ]
    assert (first_row["Threshold Grade A"], first_row["Kept by"]) == (
        "20.0",
        ' "A", é ',
    )
