"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from tallygrid.operators.ranking import rank_within_groups
from tallygrid.plans.catalog import JOBS
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.staged import scorable_rows


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job) -> str:
        job(spark, str(data_root / "sf0.01")).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle exchange in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job", ["grid_with_attributes", "densify_raw_panel", "panel_coverage"]
)
def test_grid_jobs_avoid_cross_joins(plan_of, job):
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_of(JOBS[job]))


def test_expanded_grid_is_not_shuffled(plan_of):
    shuffles = parse_shuffle_columns(plan_of(JOBS["grid_with_attributes"]))
    assert shuffles and not any(
        "area_code" in columns and "indicator_code" in columns for columns in shuffles
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "StringEndsWith(sheet_name,cleaned)" in plan_of(JOBS["profile_sources"])
    plan = plan_of(JOBS["approx_thresholds"])
    assert "Not(EqualTo(area_code,0))" in plan
    assert (
        "struct<area_code:bigint,indicator_code:string,year:int,value:double>" in plan
    )


@pytest.mark.parametrize("value", ["value", "IF(year > 2015, 1D, value) AS value"])
def test_ranking_shuffles_rows_once_by_group_and_range(plan_of, value):
    def rank_rows(spark, folder):
        df = scorable_rows(Tables(spark, folder).staged_panel)
        return rank_within_groups(
            df.selectExpr("row_no", "indicator_code", value), ["indicator_code"]
        )

    plan = plan_of(rank_rows)
    assert sum("row_no" in columns for columns in parse_shuffle_columns(plan)) == 1
    assert re.search(
        r"row_no.*\nArguments: hashpartitioning\(indicator_code#\d+, _range", plan
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(JOBS["top_bottom_areas"])


def test_approx_percentiles_avoid_shuffle_and_parsing_avoids_python_udfs(plan_of):
    assert parse_shuffle_columns(plan_of(JOBS["approx_percentile_positions"])) == []
    assert "Python" not in plan_of(JOBS["convert_values"])
