"""Tests for sheet ingestion, table schemas, releases and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygrid.plans.consolidation import unpivot_years
from tallygrid.plans.dimensions import widen_dim_year
from tallygrid.plans.exports import (
    export_threshold_report,
    export_wide_sheets,
    sorted_fact_export,
)
from tallygrid.session import run_concurrently
from tallygrid.sources.csv_tables import CsvTable, read_sheets
from tallygrid.sources.releases import ConcurrentPublishError, ReleaseFolder
from tallygrid.sources.schemas import (
    MASTER_AREA,
    MASTER_YEAR,
    LayoutError,
    build_source_layout,
)
from tallygrid.sources.scratch import materialize, scratch_scope, get_shared_folder
from tallygrid.sources.sheets import parse_sheet_records
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.inbox import ingest_folder
from tallygrid.warehouse.masters import read_area_sheets
from tests.conftest import settings_changed
from tests.tables import (
    AREA_HEADER,
    read_csv_rows,
    make_df,
    make_records,
    collect_sorted_rows,
    write_files,
    write_tables,
)


def test_ingest_folder_unions_by_header_name_and_reports_rejected_files(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "inbox",
        {
            "north 1+1_cleaned.csv": 'Province,Indicator ID,2030\n"A, ""b""",X,"1,5"\n\nC\n',
            "uncleaned.csv": "\N{BYTE ORDER MARK}2030,No,Indicator ID,Province\r\n7,1,Y, D\r\n",
            "short_cleaned.csv": "Province,2029\nE,1\n",
            "void_cleaned.csv": "",
            "_x y_cleaned.csv": "Province,Indicator ID,2030\nI,X,1\n",
            "draft.csv": "Province,Indicator ID,2030\nF,X,1\n",
            "loud_Cleaned.csv": "Province,Indicator ID,2030\nG,X,1\n",
            "old/past_cleaned.csv": "Province,Indicator ID,2030\nH,X,1\n",
        },
    )
    output = ReleaseFolder(spark, str(tmp_path / "out"))
    release = ingest_folder(spark, folder, output, build_source_layout([2030]).headers)
    assert collect_sorted_rows(release.read("stacked_rows")) == [
        ("north 1+1_cleaned", 1, 'A, "b"', "X", "1,5"),
        ("north 1+1_cleaned", 2, "C", None, None),
        ("uncleaned", 1, " D", "Y", "7"),
    ]
    assert collect_sorted_rows(release.read("refused_files")) == [
        ("_x y_cleaned", "Province|Indicator ID|2030", "hidden_name"),
        ("short_cleaned", "Indicator ID|2030", "missing_columns"),
        ("void_cleaned", "Province|Indicator ID|2030", "missing_columns"),
    ]


def test_large_sheet_is_split_across_tasks_and_preserves_record_numbers(
    spark, as_if_large
):
    content = "N\n" + "\n".join(map(str, range(1, 20_001)))
    files_df = make_df(spark, "sheet_name string, content string", [("long", content)])
    rows = (
        parse_sheet_records(files_df, {"N": "n"})
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    assert sorted(row.record_no for row in rows) == list(range(1, 20_001))
    assert all(row.n == str(row.record_no) for row in rows)
    assert len({row.task for row in rows}) > 4


def test_master_sheets_preserve_row_order_and_text(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "b.csv": AREA_HEADER + "123.0, Far ,,,\n",
            "a.csv": AREA_HEADER + "5.0,Z,T,G,R\n,,,,\n0,A,,,",
        },
    )
    assert collect_sorted_rows(read_area_sheets(spark, folder)) == [
        (1, "05", "Z", "T", "G", "R"),
        (2, None, None, None, None, None),
        (3, "00", "A", None, None, None),
        (4, "123", " Far ", None, None, None),
    ]


def test_missing_column_error_includes_sheet_name(spark, tmp_path):
    folder = write_files(
        tmp_path, {"good.csv": AREA_HEADER, "bad.csv": "ID,AREA_NAME,ID_REGION\n"}
    )
    with pytest.raises(LayoutError, match="sheet bad lacks AREA_TYPE, REGION_GROUP"):
        read_sheets(spark, folder, MASTER_AREA)


def test_all_rejected_sheets_are_counted_and_reported(spark, tmp_path):
    sheets = {f"bad {n}.csv": "ID\n" for n in range(11)} | {
        "void.csv": "",
        ".x.csv": AREA_HEADER,
    }
    with pytest.raises(LayoutError, match="all 13 problems") as exc_info:
        read_area_sheets(spark, write_files(tmp_path, sheets))
    report_rows = collect_sorted_rows(
        spark.read.parquet(exc_info.value.report), "sheet_name"
    )
    assert [f"{name}.csv" for (name,) in report_rows] == sorted(
        sheets, key=lambda name: name[:-4]
    )


def test_csv_table_supports_per_file_headers_and_multiline_fields(spark, tmp_path):
    sheets = {
        "a.csv": '\N{BYTE ORDER MARK}Year,Notes\r\n\r\n2018,"two\nlines, ""quoted"""\r\n',
        "b.csv": "\nNotes,Other,Year\n#1,x,2019.0,surplus\n",
    }
    years_df = CsvTable(spark, write_files(tmp_path, sheets)).read(MASTER_YEAR)
    assert collect_sorted_rows(years_df) == [
        (1, 2018, 'two\nlines, "quoted"', None),
        (2, 2019, "#1", None),
    ]


def test_large_staged_file_is_split_across_tasks_and_preserves_row_order(
    spark, tmp_path
):
    header = "Value,Area Code,Area,Indicator Code,Indicator Name,Unit,Year\n"
    lines = "".join(f'{n},1,"a,",X,,%,2018\n' for n in range(1, 5001))
    folder = write_files(tmp_path, {"staged_panel.csv": header + lines})
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        panel_df = Tables(spark, folder).staged_panel
    assert collect_sorted_rows(panel_df, "row_no", "value") == [
        (n, n) for n in range(1, 5001)
    ]

    write_files(tmp_path, {"staged_panel.csv": header + '1,1,"a\nb",X,,%,2018\n'})
    with pytest.raises(LayoutError, match="has a line break inside"):
        Tables(spark, folder).staged_panel.count()


def test_unpivot_years_rejects_missing_year_column(spark, tmp_path):
    with pytest.raises(LayoutError, match="lacks the columns y2031"):
        unpivot_years(spark, write_tables(tmp_path), years=[2018, 2031])


def test_extra_master_sheet_columns_are_added_to_dimension(spark, tmp_path):
    sheets = {
        "master_year.csv": "Year,Source,Notes,survey_wave\n2019,census,b,W9\n",
        "dim_year.csv": "id,year,note\n",
    }
    widened_df = widen_dim_year(spark, write_files(tmp_path, sheets))
    assert collect_sorted_rows(widened_df, "id", "note", "survey_wave", "Source") == [
        (1, "b", "W9", "census")
    ]


def test_malformed_number_in_master_raises_instead_of_parsing_as_null(spark, tmp_path):
    folder = write_files(
        tmp_path, {"areas.csv": AREA_HEADER + "-,Blank\n1O,Mistyped\n"}
    )
    with pytest.raises(LayoutError, match="'1O' in record 2 of areas is not a number"):
        read_sheets(spark, folder, MASTER_AREA)


def test_folder_without_sheets_is_rejected(spark, tmp_path):
    with pytest.raises(LayoutError, match="holds no sheet"):
        read_sheets(spark, write_files(tmp_path, {"notes.txt": "x"}), MASTER_AREA)
    with pytest.raises(LayoutError, match="does not exist"):
        read_sheets(spark, str(tmp_path / "mistyped"), MASTER_AREA)


def test_missing_column_or_table_raises_layout_error(spark, tmp_path):
    pq.write_table(
        pa.table({"row_no": [1], "notes": ["x"]}), tmp_path / "master_year.parquet"
    )
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(LayoutError, match="lacks the columns year"):
        tables.read(MASTER_YEAR)
    with pytest.raises(
        LayoutError, match="neither master_area.parquet nor master_area.csv"
    ):
        tables.read(MASTER_AREA)


def test_undeclared_master_column_is_added_to_dimension(spark, tmp_path):
    folder = write_tables(
        tmp_path, dim_year=make_records("id year note", (4, 2018, "old"))
    )
    master = {
        "row_no": [1, 2],
        "year": pa.array([2018, 2019], pa.int32()),
        "notes": ["a", "b"],
    }
    master |= {"survey_wave": ["W1", "W2"], "sample size": [10, None]}
    pq.write_table(pa.table(master), tmp_path / "master_year.parquet")
    assert collect_sorted_rows(
        widen_dim_year(spark, folder), "id", "note", "sample size"
    ) == [
        (4, "a", None),
        (5, "b", "--EMPTY VALUE DATA--"),
    ]


def test_releases_are_published_atomically(spark, tmp_path):
    output = ReleaseFolder(spark, str(tmp_path))
    with output.publishing() as release:
        release.write_all({"a": spark.range(1), "b": spark.range(1)})

    with pytest.raises(Exception, match="disk on fire"), output.publishing() as release:
        release.write("a", spark.range(5))
        release.write("b", spark.range(5).where("raise_error('disk on fire') IS NULL"))
    assert output.read("a").count() == 1

    with output.publishing() as release:
        release.write("a", output.read("a").selectExpr("id + 7 AS id"))
    assert collect_sorted_rows(output.read("a")) == [(7,)]
    assert [release.number for release in output.published()] == [1, 2]


def test_publish_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    output = ReleaseFolder(spark, str(tmp_path))
    with pytest.raises(
        ConcurrentPublishError
    ), output.publishing(), output.publishing() as concurrent_release:
        concurrent_release.write("a", spark.range(1))
    assert [release.name for release in output.published()] == [concurrent_release.name]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_threshold_report_preserves_special_characters_in_names(
    spark, odd_dir, tmp_path
):
    exported_df = export_threshold_report(spark, odd_dir, str(tmp_path))
    report_rows = collect_sorted_rows(exported_df, "row_no", "indicator_name")
    csv_rows = read_csv_rows(
        ReleaseFolder(spark, str(tmp_path)).latest().path("threshold_report")
    )
    assert [
        (int(row["row_no"]), row["indicator_name"] or None) for row in csv_rows
    ] == report_rows


def test_wide_sheets_are_partitioned_by_indicator_and_replace_previous_export(
    spark, tmp_path
):
    cells = make_records(
        "area_code indicator_code year value", (1, "A", 2013, 1.5), (0, "B", 2014, 2.0)
    )
    folder = write_tables(tmp_path / "in", staged_panel=cells)
    output = str(tmp_path / "out")
    export_wide_sheets(spark, folder, output, years=[2013])
    export_wide_sheets(spark, folder, output, years=[2013, 2014])
    csv_rows = read_csv_rows(ReleaseFolder(spark, output).latest().path("sheets"))
    assert [tuple(row.values()) for row in csv_rows] == [
        ("01", "A", "1.5", "", "indicator=A"),
        ("00", "B", "", "2.0", "indicator=B"),
    ]
    index_df = spark.read.csv(
        ReleaseFolder(spark, output).latest().path("folders"), header=True
    )
    assert collect_sorted_rows(index_df) == [("A", "indicator=A"), ("B", "indicator=B")]


def test_fact_export_is_globally_sorted_across_files(
    spark, odd_dir, tmp_path, as_if_large
):
    numbered_rows = collect_sorted_rows(
        sorted_fact_export(spark, odd_dir, str(tmp_path)), "sort_position", "row_no"
    )
    files = sorted(tmp_path.glob("*/fact/*.parquet"))
    assert len(files) > 1
    stored_order = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert stored_order == [row_no for _, row_no in numbered_rows]
