"""Ingest sheets from a folder, or from a file listing table that includes the file contents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from tallygrid.conventions import CLEANED_SUFFIX
from tallygrid.functions.csv_text import parse_csv_header
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.schemas import SOURCE_ROWS
from tallygrid.sources.scratch import materialize, scratch_scope
from tallygrid.sources.sheets import (
    is_hidden,
    find_missing_headers,
    read_files,
    parse_sheet_records,
)

# The `folder` and `kind` values that identify the sheets to ingest in a file listing.
INBOX_FOLDER = "inbox"
SHEET_KIND = "spreadsheet"

SHEET_HEADERS: Mapping[str, str] = SOURCE_ROWS.headers


def get_finished_files(listing: DataFrame) -> DataFrame:
    """Return (`file_id`, `sheet_name`, `content`) of finished inbox sheets, deduplicated by id."""
    finished = listing.where(
        (col("folder") == INBOX_FOLDER)
        & (col("kind") == SHEET_KIND)
        & col("file_name").endswith(CLEANED_SUFFIX)
    )
    files = finished.selectExpr("file_id", "file_name AS sheet_name", "content")
    return files.dropDuplicates(["file_id"])


def refused_files(
    files: DataFrame, headers: Mapping[str, str] = SHEET_HEADERS
) -> DataFrame:
    """Return the files that fail validation, with their `missing_columns` and `reason`."""
    return _filter_rejected_files(_validate_files(files, headers))


def audit_listing(
    listing: DataFrame, headers: Mapping[str, str] = SHEET_HEADERS
) -> DataFrame:
    """Report whether each listed file is accepted, skipped or rejected. Only headers are parsed."""
    skip_reason = (
        when(col("folder") != INBOX_FOLDER, "other_folder")
        .when(col("kind") != SHEET_KIND, "not_spreadsheet")
        .when(~col("file_name").endswith(CLEANED_SUFFIX), "not_cleaned")
    )
    validated = listing.select(
        "file_id",
        "file_name",
        skip_reason.alias("skipped_as"),
        when(skip_reason.isNull(), parse_csv_header(col("content"))).alias("header"),
    ).withColumn("missing", array_except(lit(list(headers)), "header"))
    return validated.select(
        "file_id",
        "file_name",
        expr(
            "coalesce(skipped_as, IF(size(missing) > 0, 'missing_columns', 'ok')) AS status"
        ),
        _join_names(col("missing")).alias("missing_columns"),
        (array_size("header") + array_size("missing") - len(headers)).alias(
            "extra_columns"
        ),
    ).distinct()


def build_delivery_id(is_late: bool, source_id: Column, record_no: Column) -> Column:
    """Build a row id that sorts late-arriving records after all rows of the stacked sheets.

    The id is null when `source_id` is null.
    """
    fields = lit(is_late).alias("is_late"), source_id.alias("source_id")
    return when(
        source_id.isNotNull(),
        struct(*fields, record_no.cast("bigint").alias("record_no")),
    )


def to_source_rows(records: DataFrame) -> DataFrame:
    """Convert listed files' records to source rows whose `row_id` sorts by file, then record."""
    row_id = build_delivery_id(True, col("file_id"), col("record_no"))
    source_rows = records.withColumns({"row_id": row_id, "numeric_cells": lit(False)})
    return source_rows.drop("file_id", "record_no")


def ingest_folder(
    spark: SparkSession,
    folder: str,
    output: ReleaseFolder,
    headers: Mapping[str, str] = SHEET_HEADERS,
) -> Release:
    """Publish a folder's finished sheets as `stacked_rows` and its rejects as `refused_files`."""
    files = read_files(spark, folder, CLEANED_SUFFIX)
    with output.publishing() as release, scratch_scope(spark):
        validated = materialize(_validate_files(files, headers))
        release.write_all(
            {
                "stacked_rows": parse_sheet_records(
                    validated.select(*files.columns), headers
                ),
                "refused_files": _filter_rejected_files(validated),
            }
        )
    return release


def _validate_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    was_skipped = is_hidden() & col("content").isNull()
    reason = when(was_skipped, "hidden_name").otherwise("missing_columns")
    return files.withColumns(
        {
            "missing_columns": _join_names(find_missing_headers(headers)),
            "reason": reason,
        }
    )


def _filter_rejected_files(validated: DataFrame) -> DataFrame:
    return validated.where("missing_columns IS NOT NULL").drop("content")


def _join_names(names: Column) -> Column:
    return nullif(array_join(names, "|"), lit(""))
