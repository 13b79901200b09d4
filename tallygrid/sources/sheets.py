"""Read CSV sheets whose columns may be in any order.

A `files` DataFrame has one row per sheet with its text in `content`. Headers are matched on the
executors, so a single scan can read files with different layouts.
"""

from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    size,
)

from tallygrid.functions.csv_text import csv_fields, parse_csv_header, split_csv_records
from tallygrid.session import get_default_task_count
from tallygrid.sources.filesystem import StoragePath, list_input_files
from tallygrid.sources.schemas import LayoutError

_RECORDS_PER_CHUNK = 1_000


def read_files(spark: SparkSession, path: str, name_suffix: str = "") -> DataFrame:
    """Return (`sheet_name`, `content`) for a CSV file or a folder of CSV files (non-recursive).

    Only files matching `*<name_suffix>.csv` are read. The content of an empty or hidden file is
    null.
    """
    scan = scan_files(spark.read.format("binaryFile"), spark, path, name_suffix)
    # Sheets are small files, so coalesce to avoid launching a task for every few of them.
    contents = scan.selectExpr(
        "_metadata.file_name", "string(content) AS content"
    ).coalesce(get_default_task_count(spark))
    return with_unread_files(contents, scan, path, name_suffix).select(
        "sheet_name", "content"
    )


def scan_files(
    reader: DataFrameReader, spark: SparkSession, path: str, name_suffix: str = ""
) -> DataFrame:
    """Load the CSV files at `path` with the given reader."""
    if not StoragePath(spark, path).exists():
        raise LayoutError(f"{path} does not exist")
    return reader.load(path, pathGlobFilter=f"*{name_suffix}.csv")


def with_unread_files(
    files: DataFrame, scan: DataFrame, path: str, name_suffix: str = ""
) -> DataFrame:
    """Add a null-filled row for each file not in `files`, and derive `sheet_name` from `file_name`.

    Spark skips empty files and those named `_*` or `.*`, which would silently drop those sheets.
    """
    spark = files.sparkSession
    listed_files = list_input_files(scan).selectExpr(
        "substring_index(value, '/', -1) AS file_name"
    )
    if hidden_names := StoragePath(spark, path).matching_names(
        f"[_.]*{name_suffix}.csv"
    ):
        listed_files = listed_files.union(
            spark.createDataFrame(map(quote, hidden_names), "string")
        )
    skipped_files = listed_files.subtract(files.select("file_name"))
    all_files = files.unionByName(skipped_files, allowMissingColumns=True)
    return all_files.withColumn("sheet_name", sheet_name("file_name"))


def is_hidden() -> Column:
    """Return whether `sheet_name` starts with `_` or `.`, which Spark treats as a hidden file."""
    return col("sheet_name").rlike(r"\A[_.]")


def sheet_name(file_name_col: str) -> Column:
    """Extract the sheet name from the URL-encoded file name that Spark reports."""
    return expr(
        rf"regexp_replace(url_decode(replace({file_name_col}, '+', '%2B')), r'\.csv\z', '')"
    )


def find_missing_headers(required: Iterable[str]) -> Column:
    """Return the required headers missing from a file, in the given order."""
    return array_except(lit(list(required)), parse_csv_header(col("content")))


def parse_sheet_records(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse each file that has all `headers` (header to column name) into one row per record.

    Each row has the file's other columns, a 1-based `record_no` and the fields as untrimmed
    strings. Empty and missing fields are null. For a duplicate header the first occurrence is used,
    and unmapped fields are dropped.

    Only record splitting is limited to one task per file. Records are then repartitioned in chunks,
    so field parsing and downstream processing run in parallel even for a very long sheet.
    """
    passthrough_cols = [column for column in files.columns if column != "content"]
    positions = array(
        *(array_position("_header", name).cast("int") for name in headers)
    )
    records = (
        files.where(size(find_missing_headers(headers)) == 0)
        .withColumn("_header", parse_csv_header(col("content")))
        .withColumn("_places", positions)
        .select(
            *passthrough_cols, "_places", posexplode(split_csv_records(col("content")))
        )
        .where("pos > 0")
        .repartition(*passthrough_cols, expr(f"pos DIV {_RECORDS_PER_CHUNK}"))
        .withColumn("_fields", csv_fields(col("col")))
    )
    field_exprs = [
        f"nullif(try_element_at(_fields, _places[{index}]), '') AS {column}"
        for index, column in enumerate(headers.values())
    ]
    return records.selectExpr(
        *passthrough_cols, "CAST(pos AS BIGINT) AS record_no", *field_exprs
    )
