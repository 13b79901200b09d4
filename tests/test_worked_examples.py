"""Tests for report and validation jobs against hand-computed results on two small datasets.

Each case is a filter condition on the job's output, followed by the expected rows in sorted order.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from tallygrid.conventions import EMPTY_ATTRIBUTE_PLACEHOLDER
from tallygrid.plans.catalog import JOBS
from tests.tables import make_records, collect_sorted_rows, write_tables

ALL, OF_X = "true", "indicator_code = 'X'"

# Indicator X has percentile ranks 0, 25, 50, 75, 100, grades D, D, C, B, A and quantiles 38, 32, 26.
PANEL_TABLES = {
    "staged_panel": make_records(
        "area_code indicator_code year value",
        *[(1, "X", 2016, 10), (1, "X", 2017, 20), (1, "X", 2018, 30)],
        *[(2, "X", 2016, 40), (2, "X", 2018, 50)],
        *[(1, "Y", 2016, 90), (1, "Y", 2017, 2), (1, "Y", 2018, 1)],
        *[(0, "X", 2016, 20), (1, "Z", 2016, 7), (3, "Z", 2016, 5)],
    ),
    "master_indicator": make_records(
        "indicator_code threshold_grade_a threshold_grade_b threshold_grade_c",
        *[("X", 45, 35, 25), ("Y", None, None, None)],
    ),
    "dim_area": make_records(
        "area_code area_type region_code income_level_code",
        *[(1, "Town", "R", "L"), (2, "Town", "R", "H"), (3, "Town", "S", "L")],
    ),
    "dim_indicator": make_records("indicator_code category_id", ("X", "C"), ("Y", "C")),
    "dim_year": make_records("year", (2016,), (2017,)),
}
PANEL_CASES = {
    "area_scorecard": (
        "year < 2018",
        (1, 2016, "C", 2, 50, 0, 100),
        (1, 2017, "C", 2, 37.5, 25, 50),
        (2, 2016, "C", 1, 75, 75, 75),
    ),
    "distance_to_next_grade": (
        "year = 2018",
        (1, "X", 2018, 30, "C", "B", 35, 5),
        (1, "Y", 2018, 1, "D", None, None, None),
    ),
    "fill_panel_gaps": ("is_filled", (2, "X", 2017, 45, True)),
    "forecast_next_year": (ALL, (1, "X", 3, 2019, 40), (1, "Y", 3, 2019, -58)),
    "gap_to_aggregate": (
        "area_code = 2",
        (2, "X", 2016, 40, 20, 20, 2),
        (2, "X", 2018, 50, None, None, None),
    ),
    "grade_agreement": (
        OF_X,
        *[
            ("X", "A", "A", 1),
            ("X", "B", "A", 1),
            ("X", "C", "C", 1),
            ("X", "D", "D", 2),
        ],
    ),
    "grade_distribution": (
        OF_X,
        ("R", "X", 2016, 2, 0, 1, 0, 1),
        ("R", "X", 2017, 1, 0, 0, 0, 1),
        ("R", "X", 2018, 2, 1, 0, 1, 0),
    ),
    "grade_transitions": (
        ALL,
        *[("X", "D", "C", 1, 0.5), ("X", "D", "D", 1, 0.5), ("Y", "D", "D", 2, 1)],
    ),
    "income_gap": (
        "year = 2016",
        ("X", 2016, 1, 1, 10, 40, 4),
        ("Y", 2016, 1, 0, 90, None, None),
        ("Z", 2016, 2, 0, 6, None, None),
    ),
    "indicator_correlations": (ALL, ("X", "Y", 3, -1)),
    "indicator_inequality": (
        OF_X,
        *[
            ("X", 2016, 2, 0.3, 37 / 13),
            ("X", 2017, 1, 0, 1),
            ("X", 2018, 2, 0.125, 1.5),
        ],
    ),
    "latest_known_values": (
        "area_code = 2",
        *[(2, "X", 2016, 40, 2016, 0), (2, "X", 2017, 40, 2016, 1)],
    ),
    "panel_coverage": (
        OF_X,
        *[("R", "X", 2016, 2, 2, 1), ("R", "X", 2017, 2, 1, 0.5)],
        *[("S", "X", 2016, 1, 0, 0), ("S", "X", 2017, 1, 0, 0)],
    ),
    "peer_percentiles": (
        "peer_position IS NOT NULL",
        *[(1, "Z", 2016, "L", 7, 2, 100), (3, "Z", 2016, "L", 5, 2, 0)],
    ),
    "persistent_low_grades": (ALL, (1, "Y", 2016, 2018, 3, 90)),
    "reconcile_aggregate_values": (ALL, ("X", 2016, None, 20, 2, 25, 1.25)),
    "region_rollup": (
        "indicator_code = 'Z' AND region_code IS DISTINCT FROM 'R'",
        ("Z", 2016, "all", None, None, 2, 6, 6, 5, 7),
        ("Z", 2016, "area_type", "S", "Town", 1, 5, 5, 5, 5),
        ("Z", 2016, "region", "S", None, 1, 5, 5, 5, 5),
    ),
    "rescore_after_new_year": (
        OF_X,
        *[
            (1, 1, "X", 2016, 0, 0),
            (2, 1, "X", 2017, 50, 25),
            (4, 2, "X", 2016, 100, 75),
        ],
    ),
    "score_panel": (
        "row_no IN (3, 9)",
        (3, 1, "X", 2018, 30, 5, 3, 50, 38, 32, 26),
        (9, 0, "X", 2016, 20, *[None] * 6),
    ),
    "sorted_fact_export": (
        "row_no > 2",
        *[(4, 4, 1, 1, 2, 40), (6, 5, 1, 2, 1, 90), (7, 1, 2, 2, 1, 2)],
    ),
    "stream_grade_cells": (
        "area_code != 1",
        *[
            (4, 2, "X", 2016, 40, "B"),
            (5, 2, "X", 2018, 50, "A"),
            (9, 0, "X", 2016, 20, None),
        ],
    ),
    "threshold_drift": (
        OF_X,
        ("X", 2016, 2, 31, 26.5, 22, 0),
        ("X", 2017, 1, 20, 20, 20, 0),
        ("X", 2018, 2, 44, 41, 38, 1),
    ),
    "top_bottom_areas": (
        "indicator_code = 'Z' AND place = 1",
        *[("Z", 2016, "bottom", 1, 3, None, 5), ("Z", 2016, "top", 1, 1, None, 7)],
    ),
    "unresolved_fact_keys": (
        "area_code != 1",
        (5, 2, "X", 2018, False, False, True, True),
        (9, 0, "X", 2016, True, False, False, True),
        (11, 3, "Z", 2016, False, True, False, True),
    ),
    "value_outliers": (ALL, (1, "Y", 2016, 90, 2, "too_large")),
    "year_over_year_change": (
        "year = 2018",
        (1, "X", 2018, 30, 20, 10, 50),
        (1, "Y", 2018, 1, 2, -1, -50),
        (2, "X", 2018, 50, None, None, None),
    ),
}

ENTERED_AT = datetime(2024, 1, 2, 23, 59, tzinfo=UTC)
SHEET_TABLES = {
    "source_rows": make_records(
        "sheet_name province indicator_id y2018 entered_at",
        ("a_cleaned", "Alder", "PAY", "1.500", ENTERED_AT),
        ("b_cleaned", "Alder", "PAY", "7", ENTERED_AT),
        ("b_cleaned", " birc", None, None, ENTERED_AT),
        ("draft", "Alder", "PAY", "9", ENTERED_AT),
    ),
    "inbox_files": make_records(
        "folder kind file_name content",
        ("inbox", "spreadsheet", "a_cleaned", "No,Province,2018,2019,2020,2021,2022"),
        ("inbox/old", "spreadsheet", "b_cleaned", None),
    ),
    "master_area": make_records(
        "id area_name",
        (1, "Alder"),
        (2, "Birch"),
        (3, "Birch"),
        (1, "Ash"),
        (None, "Lost"),
    ),
    "master_income": make_records(
        "provinsi id_pendapatan", ("Birch", "L"), ("Elm", "H")
    ),
    "master_indicator": make_records(
        "indicator_code unit", ("PAY", "Count"), ("PAY", "Rupiah")
    ),
    "master_year": [{"year": year} for year in range(2018, 2023)],
    "dim_area": make_records(
        "id area_code area_name", (1, 1, "Alder"), (5, 9, "Birch"), (6, 9, None)
    ),
    "dim_year": make_records("year note", (2018, EMPTY_ATTRIBUTE_PLACEHOLDER)),
}
SHEET_CASES = {
    "audit_source_folder": (
        ALL,
        (1, "a_cleaned", "missing_columns", "Indicator ID|2023", 1),
        (2, "b_cleaned", "other_folder", None, None),
    ),
    "bootstrap_warehouse": (
        "dimension = 'area'",
        *[("area", "01", 3, 1), ("area", "02", 1, 0), ("area", "03", 2, 0)],
    ),
    "check_domains": (
        ALL,
        *[("area", " birc", 1, 3), ("indicator", None, 1, 3), ("year", "2023", 3, 1)],
    ),
    "check_grid_keys": (
        ALL,
        ("code_with_several_units", "PAY", 2),
        ("name_with_several_ids", "Birch", 2),
        ("null_key", "master_area", 1),
    ),
    "check_income_provinces": (ALL, ("Elm", 1, 2)),
    "check_repeated_observations": (ALL, ("Alder", "PAY", 2, 2, 2, 1, 2)),
    "check_stored_dimensions": (ALL, ("area", "09", 2, 5, 6)),
    "densify_raw_panel": (
        "area_code = '01' AND unit = 'Count' AND year = '2018'",
        ("01", "Alder", "PAY", None, "Count", "2018", 1, "1.500"),
        ("01", "Alder", "PAY", None, "Count", "2018", 2, "7"),
        ("01", "Ash", "PAY", None, "Count", "2018", None, None),
    ),
    "detect_new_members": (
        "dimension != 'year'",
        *[("area", "02", 2, 7), ("area", "03", 3, 8), ("indicator", "PAY", 2, 1)],
    ),
    "dimension_change_summary": (
        ALL,
        *[
            ("area", 2, 1, 0, 2, 5),
            ("indicator", 1, 0, 0, 0, 1),
            ("year", 4, 0, 1, 0, 5),
        ],
    ),
    "enrich_area_income": (
        "area_row_no IN (3, 5)",
        *[(3, 1, "03", "Birch", "L", None), (5, None, None, "Lost", None, None)],
    ),
    "grid_keys": (
        "area_code = '02' AND year = '2022'",
        ("02", "Birch", "PAY", None, "Count", "2022"),
        ("02", "Birch", "PAY", None, "Rupiah", "2022"),
    ),
    "link_area_conflicts": (ALL, (1, 1, 1), (2, 2, 3), (3, 2, 3), (9, 2, 3)),
    "load_run_report": (
        "stage NOT LIKE 'master%'",
        *[("dim_area", 5), ("dim_indicator", 1), ("dim_year", 5)],
        *[("fact", 15), ("fact_grades", 1), ("fact_values", 1)],
        *[("long_rows", 18), ("panel", 15), ("sheets", 2), ("wide_rows", 3)],
    ),
    "master_area_conflicts": (ALL, (1, 2, 1, 4, "Alder", "Ash", "area_name")),
    "overwritten_area_attributes": (
        "attribute_name LIKE 'area%'",
        *[
            (1, "area_name", 1, "Alder", "Ash"),
            (1, "area_type", 1, None, EMPTY_ATTRIBUTE_PLACEHOLDER),
        ],
    ),
    "profile_sources": (
        ALL,
        ("a_cleaned", 1, 1, 1, 1, 0, 0, 0, 0, 0),
        ("b_cleaned", 2, 2, 2, 1, 0, 0, 0, 0, 0),
        (None, 3, 2, 2, 2, 0, 0, 0, 0, 0),
    ),
    "reparse_with_unit_rules": (
        ALL,
        (1, "2018", "Rupiah", "1.500", "ok", 1.5, "ok", 1500),
    ),
    "revision_history": (
        ALL,
        (2, "2018", "Alder", "PAY", "b_cleaned", 1, 2, "1.500", "7"),
    ),
    "stream_daily_intake": (
        ALL,
        *[(date(2024, 1, 2), "PAY", 2, 2, 0), (date(2024, 1, 2), None, 1, 0, 1)],
    ),
    "suggest_area_names": (ALL, (" birc", 1, 1, "Birch", 1)),
    "unpivot_years": (
        "year = '2018'",
        (1, "2018", "Alder", "PAY", "1.500", 7),
        (2, "2018", "Alder", "PAY", "7", 8),
        (3, "2018", " birc", None, None, 1),
    ),
}


@pytest.fixture(scope="module")
def picked_rows(spark, tmp_path_factory):
    """Run the jobs in a thread pool, since query planning dominates runtime on small inputs."""

    def run_job(job: str, folder: str, condition: str) -> list[tuple]:
        return collect_sorted_rows(JOBS[job](spark, folder).where(condition))

    pool, futures = ThreadPoolExecutor(3), {}
    for tables, cases in ((PANEL_TABLES, PANEL_CASES), (SHEET_TABLES, SHEET_CASES)):
        folder = write_tables(tmp_path_factory.mktemp("worked"), **tables)
        futures |= {
            job: pool.submit(run_job, job, folder, case[0])
            for job, case in cases.items()
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", PANEL_CASES | SHEET_CASES)
def test_job_output_matches_hand_computed_rows(picked_rows, job):
    _, *expected = (PANEL_CASES | SHEET_CASES)[job]
    assert picked_rows[job].result() == [pytest.approx(row) for row in expected]
