"""Jobs that backfill a streaming job from a stored table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.tables import Tables
from tallygrid.streaming.areas import AreaUpsertJob
from tallygrid.streaming.backfill import backfill
from tallygrid.streaming.panel import CellGradingJob, ThresholdUpdateJob
from tallygrid.streaming.sheets import (
    DailyIngestionStatsJob,
    InboxIngestionJob,
    ObservationUpsertJob,
    VersionArchiveJob,
)
from tallygrid.warehouse.masters import Axes


def stream_inbox_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `InboxIngestionJob` from the inbox listing, and return its ingestion log.

    A file that is listed more than once is ingested only once.
    """
    job = InboxIngestionJob(resolve_output_folder(spark, output_dir, "inbox"))
    return backfill(job, Tables(spark, data_dir).inbox_files)


def stream_clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `ObservationUpsertJob` from the sheet rows, and return the observations.

    The result matches `clean_observations` regardless of arrival order.
    """
    tables = Tables(spark, data_dir)
    job = ObservationUpsertJob(
        resolve_output_folder(spark, output_dir, "observations"), Axes.read(tables)
    )
    return backfill(job, tables.source_rows)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `DailyIngestionStatsJob` from the sheet rows, and return counts per day and indicator.

    The counts help detect stalled or faulty data collection while it is still in progress.
    """
    tables = Tables(spark, data_dir)
    job = DailyIngestionStatsJob(
        resolve_output_folder(spark, output_dir, "intake"), tables.master_area
    )
    return backfill(job, tables.source_rows)


def stream_distinct_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `VersionArchiveJob` from the sheet rows, and return every distinct row version.

    Rows are deduplicated no matter how late a duplicate arrives.
    """
    job = VersionArchiveJob(resolve_output_folder(spark, output_dir, "versions"))
    return backfill(job, Tables(spark, data_dir).source_rows)


def stream_grade_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `CellGradingJob` from the staged panel, and return the graded rows.

    Manual thresholds do not depend on other rows, so a grade is final as soon as its row arrives.
    """
    tables = Tables(spark, data_dir)
    job = CellGradingJob(
        resolve_output_folder(spark, output_dir, "grades"), tables.master_indicator
    )
    return backfill(job, tables.staged_panel)


def stream_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `ThresholdUpdateJob` from the staged panel, and return the exact thresholds.

    Corrections overwrite earlier values, so cells are not double-counted.
    """
    job = ThresholdUpdateJob(resolve_output_folder(spark, output_dir, "thresholds"))
    return backfill(job, Tables(spark, data_dir).staged_panel)


def stream_area_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `AreaUpsertJob` from the area master, and return the resulting dimension.

    The result differs from `load_dim_area` only in the order in which new areas are assigned ids.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "dim_area")
    return backfill(
        AreaUpsertJob(output, tables.dim_area, tables.master_income), tables.master_area
    )
