"""Compare each job that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallygrid.plans.catalog import JOBS
from tallygrid.plans.sql import SQL_FOLDER, load_job_statements
from tests.comparison import assert_same_table, run_sql
from tests.conftest import LARGE_DATA_SETTINGS
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables

STATEMENTS = load_job_statements(JOBS)

# These jobs only repeat full loads covered by other jobs, so one dataset is enough by default.
MULTI_LOAD_JOBS = {
    "bootstrap_warehouse",
    "load_in_two_halves",
    "load_run_report",
    "rerun_load_unchanged",
    "resume_interrupted_load",
}
DEFAULT_JOBS_BY_DATASET = {
    "sample": list(STATEMENTS),
    "odd": [job for job in STATEMENTS if job not in MULTI_LOAD_JOBS],
    "odd_as_if_large": [
        "clean_observations",
        "densify_raw_panel",
        "enrich_area_income",
        "load_dim_area",
        "load_graded_warehouse",
        "score_panel",
        "stream_daily_intake",
    ],
    "empty": [
        "dimension_change_summary",
        "indicator_correlations",
        "profile_sources",
        "rescore_after_new_year",
        "stream_thresholds",
        "strict_load_gate",
    ],
}


def pytest_generate_tests(metafunc):
    if "job" in metafunc.fixturenames:
        is_exhaustive = metafunc.config.getoption("--exhaustive", default=False)
        cases = [
            (dataset, job)
            for dataset, jobs in DEFAULT_JOBS_BY_DATASET.items()
            for job in (STATEMENTS if is_exhaustive else jobs)
        ]
        metafunc.parametrize(("dataset", "job"), cases)


@pytest.fixture(scope="session")
def folders(data_root, odd_dir, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "odd_as_if_large": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates small jobs' runtime."""
    default_session = spark.newSession()
    large_data_session = spark.newSession()
    for name, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }.items():
        large_data_session.conf.set(name, value)

    def run_job(dataset, job):
        session = (
            large_data_session if dataset == "odd_as_if_large" else default_session
        )
        return JOBS[job](session, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["dataset"], item.callspec.params["job"])
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_job_matches_its_sql(results, folders, dataset, job):
    assert_same_table(
        results[dataset, job].result(), run_sql(STATEMENTS[job], folders[dataset])
    )


def test_every_sql_file_maps_to_a_job():
    assert {path.stem for path in SQL_FOLDER.glob("*.sql")} == set(STATEMENTS)
