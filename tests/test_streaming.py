"""Tests for streaming jobs with late-arriving data, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.operators.dedupe import keep_last
from tallygrid.plans.streams import stream_area_upserts
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.sources.schemas import AREA_ATTRIBUTES
from tallygrid.sources.tables import Tables
from tallygrid.streaming.backfill import backfill, read_landing_stream
from tallygrid.streaming.job import StreamJob
from tallygrid.streaming.panel import CellGradingJob, ThresholdUpdateJob
from tallygrid.streaming.sheets import (
    InboxIngestionJob,
    ObservationUpsertJob,
    VersionArchiveJob,
    read_inbox_stream,
)
from tallygrid.streaming.tables import MergedTable, read_append_only_table
from tallygrid.warehouse.masters import Axes
from tests.comparison import assert_same_table, load_expected_table
from tests.tables import (
    LAYOUTS,
    make_df,
    make_records,
    collect_sorted_rows,
    write_files,
    write_table,
    write_tables,
)


class LandingZone:
    """A landing directory where tests write input files for a streaming job."""

    def __init__(self, spark, folder: Path, table_name: str) -> None:
        self.folder = folder / "landing"
        self.table = table_name
        self.folder.mkdir()
        self.output = ReleaseFolder(spark, str(folder / "out"))
        self.stream = read_landing_stream(
            spark, str(self.folder), LAYOUTS[table_name].schema
        )

    def deliver(self, job: StreamJob, rows: list[dict]) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )
        job.start(self.stream).awaitTermination()


def test_upsert_retracts_value_on_correction_and_ignores_stale_rows(spark, tmp_path):
    masters_dir = write_tables(
        tmp_path / "masters",
        master_area=make_records("id area_name", (1, "Alder"), (1, "Old Alder")),
        master_indicator=make_records("indicator_code unit", ("NET", "%")),
        master_year=make_records("year", (2018,), (2019,)),
    )
    landing = LandingZone(spark, tmp_path, "source_rows")
    job = ObservationUpsertJob(landing.output, Axes.read(Tables(spark, masters_dir)))

    def run_batch(*rows: tuple) -> list[tuple]:
        defaults = {"sheet_name": "a_cleaned", "indicator_id": "NET"}
        landing.deliver(
            job,
            [
                defaults | row
                for row in make_records("row_id province y2018 y2019", *rows)
            ],
        )
        return collect_sorted_rows(job.result(), "year", "value")

    assert run_batch((5, "Alder", "1", "2")) == [("2018", 1.0), ("2019", 2.0)]
    assert run_batch((9, "Old Alder", "junk", "3"), (8, "Nowhere", "4", "4")) == [
        ("2019", 3.0)
    ]
    assert run_batch((7, "Alder", "6", "6")) == [("2019", 3.0)]
    assert collect_sorted_rows(
        read_append_only_table(landing.output, "quarantined_rows"), "row_id"
    ) == [(8,)]
    assert collect_sorted_rows(
        read_append_only_table(landing.output, "quarantined_cells"), "raw_cell"
    ) == [("junk",)]


def test_inbox_sheets_are_ingested_exactly_once(spark, tmp_path):
    header = "Province,Indicator ID,2018,2019,2020,2021,2022,2023\n"
    job = InboxIngestionJob(ReleaseFolder(spark, str(tmp_path / "out")))
    for files in [
        {
            "a b_cleaned.csv": header + "Alder,NET,1,2\nBirch,NET,-\n",
            "draft.csv": header,
        },
        {"c_cleaned.csv": "Province\nCedar\n"},
    ]:
        job.start(
            read_inbox_stream(spark, write_files(tmp_path / "inbox", files))
        ).awaitTermination()
    ingestion_log = collect_sorted_rows(job.result().drop("file_id"))
    assert ingestion_log == [
        ("a b_cleaned", "loaded", 2, 3),
        ("c_cleaned", "refused", 0, 0),
    ]
    assert collect_sorted_rows(
        read_append_only_table(job.output, "sheet_rows"), "province"
    ) == [("Alder",), ("Birch",)]


def test_inbox_files_are_deduplicated_across_batches(spark, tmp_path):
    content = "Province,Indicator ID,2018,2019,2020,2021,2022,2023\nAlder,NET,1\n"
    file = {
        "folder": "inbox",
        "kind": "spreadsheet",
        "file_name": "a_cleaned",
        "content": content,
    }
    landing = LandingZone(spark, tmp_path, "inbox_files")
    job = InboxIngestionJob(landing.output)
    landing.deliver(job, [file | {"file_id": 7}, file | {"file_id": 7}])
    landing.deliver(job, [file | {"file_id": 7}, file | {"file_id": 8}])
    assert collect_sorted_rows(job.result(), "file_id", "record_count") == [
        (7, 1),
        (8, 1),
    ]
    assert collect_sorted_rows(
        read_append_only_table(landing.output, "sheet_rows"), "file_id"
    ) == [(7,), (8,)]


def test_thresholds_update_on_corrections_and_retractions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "staged_panel")
    job = ThresholdUpdateJob(landing.output)

    def run_batch(*rows: tuple) -> list[tuple]:
        cells = make_records("row_no area_code indicator_code value", *rows)
        landing.deliver(job, [{"year": 2018} | cell for cell in cells])
        return collect_sorted_rows(
            job.result(), "indicator_code", "cell_count", "threshold_grade_c"
        )

    initial_thresholds = run_batch(
        (1, 1, "A", 0.0), (5, 2, "A", 10.0), (6, 1, "B", 3.0)
    )
    assert initial_thresholds == [("A", 2, 4.0), ("B", 1, 3.0)]
    assert run_batch((7, 1, "A", 20.0), (2, 2, "A", 99.0), (8, 1, "B", None)) == [
        ("A", 2, 14.0)
    ]


def test_published_batch_is_not_duplicated_when_checkpoint_commit_is_missing(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "source_rows")
    job = VersionArchiveJob(landing.output)

    def make_rows(*provinces: str) -> list[dict]:
        return [
            {"sheet_name": "a_cleaned", "province": province} for province in provinces
        ]

    landing.deliver(job, make_rows("Alder", "Alder", "Birch"))
    for commit_file in (tmp_path / "out" / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    landing.deliver(job, make_rows("Birch", "Cedar"))
    assert collect_sorted_rows(job.result(), "province") == [
        ("Alder",),
        ("Birch",),
        ("Cedar",),
    ]
    assert "RocksDB" in (tmp_path / "out" / "_checkpoint" / "offsets" / "0").read_text()


def test_stream_rejects_output_with_releases_from_another_writer(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "source_rows")
    with landing.output.publishing() as release:
        release.write("other", spark.range(1))
    with pytest.raises(ValueError, match="no checkpoint accounts for"):
        VersionArchiveJob(landing.output).start(landing.stream)


def test_backfill_resumes_without_data_loss_after_mid_batch_failure(
    spark, odd_dir, tmp_path
):
    class FailingGradingJob(CellGradingJob):
        def write_batch(self, batch_df, release):
            super().write_batch(batch_df, release)
            if release.number == 2:
                raise OSError("power cut")

    tables = Tables(spark, odd_dir)
    output = ReleaseFolder(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="power cut"):
        backfill(
            FailingGradingJob(output, tables.master_indicator), tables.staged_panel
        )
    assert len(output.published()) == 1

    graded_df = backfill(
        CellGradingJob(output, tables.master_indicator), tables.staged_panel
    )
    assert_same_table(
        graded_df.toArrow(), load_expected_table("stream_grade_cells", odd_dir)
    )
    quarantined_count = read_append_only_table(output, "quarantined_rows").count()
    assert graded_df.count() + quarantined_count == tables.staged_panel.count()


def test_streamed_area_upserts_match_batch_dimension_with_stable_ids(
    spark, odd_dir, tmp_path
):
    stream_rows = stream_area_upserts(spark, odd_dir, str(tmp_path)).collect()
    batch_rows = load_expected_table("load_dim_area", odd_dir).to_pylist()
    stored_ids = {row.id for row in Tables(spark, odd_dir).dim_area.collect()}

    def normalize_members(rows) -> list:
        columns = ("area_code", *AREA_ATTRIBUTES)
        members = [
            (row["id"] in stored_ids and row["id"], *(row[c] for c in columns))
            for row in rows
        ]
        return sorted(members, key=repr)

    assert len(stream_rows) > len(stored_ids)
    assert normalize_members(stream_rows) == normalize_members(batch_rows)
    assert sorted(row.id for row in stream_rows) == sorted(
        row["id"] for row in batch_rows
    )
    assert all(
        row.stored_id == (row.id if row.id in stored_ids else None)
        for row in stream_rows
    )
    all_versions_df = spark.read.parquet(*map(str, tmp_path.glob("0*/dim_area*")))
    assert all_versions_df.select("id", "area_code").distinct().count() == len(
        stream_rows
    )


def test_merged_table_uses_tiered_compaction_and_prunes_buckets_on_key_lookup(
    spark, tmp_path, capsys
):
    output = ReleaseFolder(spark, str(tmp_path))
    table = MergedTable(output, "latest", lambda df: keep_last(df, ["key"]), ["key"])
    for batch_id in range(21):
        keys_df = spark.range(batch_id * 1000, batch_id * 1000 + 1001, numPartitions=1)
        with output.publishing() as release:
            table.merge(
                release, keys_df.selectExpr("id AS key", f"{batch_id} AS row_no")
            )
    assert collect_sorted_rows(table.read()) == [
        (key, min(key // 1000, 20)) for key in range(21_001)
    ]
    run_sizes = [
        release.read("latest").count() // 1000 for release in output.published()
    ]
    assert run_sizes == [1, 1, 1, 4] * 3 + [1, 1, 1, 16, 1, 1, 1, 4, 1]
    assert len({Path(file).parent for file in table.unmerged().inputFiles()}) == 3

    pruned_df = table.near(make_df(spark, "key long", [(5,), (20_000,)]))
    assert {(5, 0), (20_000, 19), (20_000, 20)} <= set(
        collect_sorted_rows(pruned_df)
    ) and pruned_df.count() < 50
    pruned_df.explain("formatted")
    assert "PushedFilters: [In(_bucket" in capsys.readouterr().out
