"""Streaming jobs that process incoming files and sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    size,
    when,
    xxhash64,
)

from tallygrid.conventions import CELL_KEY, SHEET_YEARS
from tallygrid.operators.dedupe import keep_last
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.reshape import year_columns
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.scratch import materialize
from tallygrid.sources.sheets import (
    find_missing_headers,
    sheet_name,
    parse_sheet_records,
)
from tallygrid.streaming.backfill import MAX_BATCH_BYTES
from tallygrid.streaming.job import StreamJob
from tallygrid.streaming.tables import MergedTable, read_append_only_table
from tallygrid.warehouse.cells import count_filled_cells, finished_rows
from tallygrid.warehouse.inbox import (
    INBOX_FOLDER,
    SHEET_HEADERS,
    SHEET_KIND,
    get_finished_files,
)
from tallygrid.warehouse.masters import Axes, build_area_id_lookup, get_distinct_keys
from tallygrid.warehouse.observations import Screening, resolve_keys


def read_inbox_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's CSV files in the file listing schema that `InboxIngestionJob` expects."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter="*.csv", maxBytesPerTrigger=MAX_BATCH_BYTES)
        .load(folder)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        lit(INBOX_FOLDER).alias("folder"),
        sheet_name("_metadata.file_name").alias("file_name"),
        lit(SHEET_KIND).alias("kind"),
        col("content").cast("string"),
    )


class InboxIngestionJob(StreamJob):
    """Load each listed sheet once into `sheet_rows` and record its load status in `ledger`."""

    def __init__(self, output: ReleaseFolder) -> None:
        super().__init__(output)
        # The ledger is append-only, but every batch reads it, so it is worth compacting.
        self.ledger = MergedTable(output, "ledger", lambda df: df, ["file_id"])

    def write_batch(self, batch_df: DataFrame, release: Release) -> None:
        files_df = get_finished_files(batch_df)
        if release.number > 1:
            processed_df = lookup_join(
                self.ledger.near(files_df), files_df, ["file_id"], "semi", balanced=True
            )
            files_df = lookup_join(
                files_df, processed_df, ["file_id"], "anti", balanced=True
            )
        files_df = materialize(files_df)

        counts_df = (
            release.write("sheet_rows", parse_sheet_records(files_df, SHEET_HEADERS))
            .groupBy("file_id")
            .agg(
                count("*").alias("records"), F.sum(count_filled_cells()).alias("filled")
            )
        )
        has_all_headers = size(find_missing_headers(SHEET_HEADERS)) == 0
        status_df = files_df.select(
            "file_id",
            expr("sheet_name AS file_name"),
            when(has_all_headers, "loaded").otherwise("refused").alias("status"),
        )
        ledger_df = status_df.join(counts_df, "file_id", "left").selectExpr(
            *status_df.columns,
            "coalesce(records, 0) AS record_count",
            "coalesce(filled, 0) AS filled_count",
        )
        self.ledger.merge(release, ledger_df)

    def result(self) -> DataFrame:
        return self.ledger.read()


class ObservationUpsertJob(StreamJob):
    """Upsert observations, keeping each series' highest `row_id` regardless of arrival order.

    Blank and unparseable cells are stored as tombstones with a null value. This lets a correction
    delete a value and prevents a late-arriving older row from restoring it.
    """

    def __init__(self, output: ReleaseFolder, axes: Axes) -> None:
        super().__init__(output)
        self.axes = axes
        self.names = materialize(build_area_id_lookup(axes.area))
        self.cells = MergedTable(
            output,
            "observations",
            lambda df: keep_last(df, CELL_KEY, "row_id"),
            ["area_code"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return finished_rows(stream_df)

    def write_batch(self, batch_df: DataFrame, release: Release) -> None:
        resolved_df = resolve_keys(batch_df, self.names, self.axes.indicator)
        screening = Screening.of(resolved_df, self.axes.year)
        run_concurrently(
            release.spark,
            lambda: self.cells.merge(release, screening.cells),
            lambda: release.write_all(screening.quarantine),
        )

    def result(self) -> DataFrame:
        return self.cells.read().where("value IS NOT NULL")


class DailyIngestionStatsJob(StreamJob):
    """Count rows, non-null cells and unknown area names per indicator and UTC entry date.

    No watermark is used: the state is small, and late-arriving rows must always be counted.
    """

    _GROUP = ("entry_day", "indicator_id")
    _COUNTS = ("row_count", "filled_count", "unknown_area_count")

    def __init__(self, output: ReleaseFolder, master_area: DataFrame) -> None:
        super().__init__(output)
        self.names = materialize(
            get_distinct_keys(master_area, "area_name", "province")
        )
        self.counts = MergedTable(output, "daily_counts", self._add_up, ["entry_day"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Derive the date from epoch seconds so it does not depend on the session time zone.
        utc_day_expr = "date_from_unix_date(int(floor(unix_seconds(entered_at) / 86400))) AS entry_day"
        timestamped_df = finished_rows(stream_df).where("entered_at IS NOT NULL")
        filled_count = count_filled_cells().alias("filled_count")
        return timestamped_df.select(
            expr(utc_day_expr), "indicator_id", "province", filled_count
        )

    def write_batch(self, batch_df: DataFrame, release: Release) -> None:
        joined_df = lookup_join(
            batch_df, self.names.withColumn("is_known", lit(True)), ["province"]
        )
        counts_df = joined_df.selectExpr(
            "*", "1 AS row_count", "int(is_known IS NULL) AS unknown_area_count"
        )
        self.counts.merge(release, self._add_up(counts_df))

    def result(self) -> DataFrame:
        return self.counts.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._GROUP).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )


class VersionArchiveJob(StreamJob):
    """Append each distinct version of a sheet row to `versions` when it is first seen.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A version is new if its earliest and latest batch times are equal.
    """

    output_mode = "update"
    _CONTENT = ("province", "indicator_id", "numeric_cells", *year_columns(SHEET_YEARS))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            finished_rows(stream_df)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self._CONTENT)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )

    def write_batch(self, batch_df: DataFrame, release: Release) -> None:
        release.write("versions", batch_df.where("is_new").drop("is_new"))

    def result(self) -> DataFrame:
        return read_append_only_table(self.output, "versions")
