"""Test that loads avoid broadcasting large area tables when shuffling a few columns suffices."""

import re

import pytest
from pyspark.sql.functions import broadcast, col, udf

from tallygrid.conventions import CELL_KEY, DEFAULT_CONVENTIONS
from tallygrid.operators import sizing
from tallygrid.operators.upsert import upsert_dimension
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.contents import count_member_usage
from tallygrid.warehouse.facts import FactSources
from tallygrid.warehouse.masters import Masters
from tallygrid.warehouse.observations import screen_sheets
from tallygrid.warehouse.panel import build_dense_panel
from tests.tables import make_df, make_records, collect_sorted_rows, write_tables

AREAS = range(1, 20_001)


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """Create inputs whose area tables could be broadcast but exceed the small-table threshold."""
    monkeypatch.setattr(sizing, "_SMALL_BYTES", 2**15)
    folder = write_tables(
        tmp_path / "inputs",
        source_rows=make_records(
            "sheet_name province indicator_id y2018 y2019 y2020",
            ("net_cleaned", "Area 17", "NET", "1,5", "-", "3"),
        ),
        master_area=make_records(
            "id area_name", *((code, f"Area {code}") for code in AREAS)
        ),
        master_income=make_records("provinsi id_pendapatan", ("Area 17", "H")),
        master_indicator=make_records("indicator_code unit", ("NET", "%")),
        master_year=make_records("year", (2018,), (2019,)),
        dim_area=make_records(
            "id area_code", *((code + 100, code) for code in AREAS), (5, 17)
        ),
    )
    return Tables(spark, folder)


def get_broadcast_columns(df, capsys) -> set[str]:
    df.explain("formatted")
    inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_dense_panel_uses_shuffle_join_for_area_ids(tables, capsys):
    masters = Masters.read(tables)
    panel_df = build_dense_panel(
        screen_sheets(tables.source_rows, masters).series, masters, tables.dim_area
    )
    assert "dim_area_id" not in get_broadcast_columns(panel_df, capsys)
    cells = collect_sorted_rows(
        panel_df.where("area_code = '17'"), "dim_area_id", "year", "value"
    )
    assert cells == [(5, "2018", 1.5), (5, "2019", None)]


def test_observations_use_shuffle_join_for_area_ids(tables, capsys):
    masters = Masters.read(tables)
    screening = screen_sheets(tables.source_rows, masters)
    observations_df = FactSources(
        screening, masters, {"area": tables.dim_area}, DEFAULT_CONVENTIONS
    ).observations()
    assert get_broadcast_columns(observations_df, capsys) == {"year"}
    assert collect_sorted_rows(observations_df, *CELL_KEY, "value", "dim_area_id") == [
        ("17", "NET", "2018", 1.5, 5)
    ]


def test_upsert_evaluates_broadcast_lookup_only_once(spark, tables):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(level):
        read_count.add(1)
        return level

    level_col = udf(count_read, "string")("id_pendapatan").alias("level")
    levels_df = tables.master_income.select(
        col("provinsi").alias("area_name"), level_col
    )
    members_df = tables.master_area.drop("id").join(
        broadcast(levels_df), "area_name", "left"
    )
    existing_df = make_df(
        spark, "id bigint, area_name string, level string", [(9, "Area 17", "L")]
    )
    upserted_df = upsert_dimension(existing_df, members_df, "area_name")
    assert collect_sorted_rows(upserted_df.where("id < 11")) == [
        (9, "Area 17", "H"),
        (10, "Area 1", None),
    ]
    assert read_count.value == 1


def test_per_area_fact_counts_are_not_broadcast(
    spark, tables, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(sizing, "_SMALL_BYTES", 2**10)
    schema = (
        "dim_year_id bigint, dim_indicator_id bigint, dim_area_id bigint, grade string"
    )
    fact_df = make_df(
        spark, schema, [(1, 1, 117, "A"), *((2, 1, code + 100, None) for code in AREAS)]
    )
    dimensions = {
        name: getattr(tables, name)
        for name in ("dim_area", "dim_indicator", "dim_year")
    }
    with ReleaseFolder(spark, str(tmp_path / "warehouse")).publishing() as release:
        release.write_all({"fact": fact_df, **dimensions})
    area_usage_df = count_member_usage(release).where("dimension = 'area'")
    assert "facts" not in get_broadcast_columns(area_usage_df, capsys)
    counts = collect_sorted_rows(
        area_usage_df.where("id IN (5, 117)"), "id", "fact_count", "grade_count"
    )
    assert counts == [(5, 0, 0), (117, 2, 1)]


def test_upsert_into_empty_dimension_does_not_broadcast_members(
    spark, tmp_path, capsys
):
    areas = make_records("id area_name", *((code, f"Area {code}") for code in AREAS))
    tables = Tables(spark, write_tables(tmp_path, master_area=areas))
    members_df = tables.master_area.withColumnRenamed("id", "area_code")
    upserted_df = upsert_dimension(tables.dim_area, members_df, "area_code")
    assert "_incoming" not in get_broadcast_columns(upserted_df, capsys)
    assert collect_sorted_rows(upserted_df, "id", "area_code") == [
        (code, code) for code in AREAS
    ]
