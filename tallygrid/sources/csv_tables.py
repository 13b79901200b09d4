"""Read input tables from CSV and reject files that do not match their layout.

Master tables, dimensions and staged panels can be arbitrarily large, so they are streamed through
Spark's CSV reader. It binds fields by position, so each file's header is read separately and used
to map that file's fields to columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tallygrid.functions.csv_text import parse_csv_header, ends_inside_quotes
from tallygrid.functions.numbers import is_missing
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import add_global_row_number
from tallygrid.sources.schemas import Layout, LayoutError, cast_to_declared_type
from tallygrid.sources.scratch import materialize, create_unique_folder
from tallygrid.sources.sheets import (
    is_hidden,
    find_missing_headers,
    read_files,
    scan_files,
    sheet_name,
    parse_sheet_records,
    with_unread_files,
)


def read_sheets(
    spark: SparkSession, path: str, layout: Layout, name_suffix: str = ""
) -> DataFrame:
    """Read a folder of small, manually maintained sheets into one table matching `layout`.

    Rows are numbered by file name and line. Raises `LayoutError` if there are no sheets, or if a
    sheet is unreadable or is missing a required column.
    """
    files = materialize(read_files(spark, path, name_suffix))
    _validate_headers(
        files.withColumn("missing", find_missing_headers(layout.headers)), layout, path
    )
    return _cast_to_layout(parse_sheet_records(files, layout.headers), layout, path)


class CsvTable:
    """Reader for a CSV file or a folder of CSV files (non-recursive), each with its own header."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        lines = scan_files(spark.read.format("text"), spark, path)
        file_headers = (
            lines.where(
                r"_metadata.file_block_start = 0 AND value RLIKE '[^\\x{FEFF}]'"
            )
            .selectExpr(
                "_metadata.file_name", "value", "monotonically_increasing_id() AS line"
            )
            .groupBy("file_name")
            .agg(parse_csv_header(min_by("value", "line")).alias("header"))
        )
        self._files = materialize(with_unread_files(file_headers, lines, path))

    def column_types(self) -> Mapping[str, DataType]:
        """Map every header found in the files to `StringType`, ordered by column position."""
        headers = self._files.select(posexplode("header")).where("col != ''")
        positions = (
            headers.groupBy("col").agg(F.min("pos").alias("pos")).select("pos", "col")
        )
        return {name: StringType() for _, name in sorted(positions.collect())}

    def read(self, layout: Layout) -> DataFrame:
        """Read the layout's columns, numbering rows by file name and line.

        Raises `LayoutError` if there are no files, or if a file is unreadable, is missing a
        required column or has a non-numeric value in a numeric column.
        """
        return self._read(self._files, layout)

    def read_by_position(self, layout: Layout) -> DataFrame:
        """Like `read`, but map columns by position. The column count must match the layout."""
        expected_count = len(layout.headers)
        column_counts = self._files.selectExpr(
            "sheet_name", "coalesce(array_size(header), 0) AS count"
        )
        _raise_on_violations(
            column_counts.where(f"count != {expected_count}"),
            f"format_string('sheet %s has %d columns instead of {expected_count}', sheet_name, count)",
            self.path,
        )
        return self._read(
            self._files.withColumn("header", lit(list(layout.headers))), layout
        )

    def _read(self, files: DataFrame, layout: Layout) -> DataFrame:
        headers = {name: name for name in layout.optional} | layout.headers
        required = [
            header for header, name in headers.items() if name not in layout.optional
        ]
        missing = array_except(lit(required), coalesce("header", array()))
        _validate_headers(files.withColumn("missing", missing), layout, self.path)
        if layout.one_line_records:
            self._require_closed_quotes()
        records = self._records(files, headers, multi_line=not layout.one_line_records)
        return _cast_to_layout(records, layout, self.path)

    def _records(
        self, files: DataFrame, headers: Mapping[str, str], multi_line: bool
    ) -> DataFrame:
        max_columns = files.agg(F.max(size("header"))).first()[0]
        string_schema = ", ".join(
            f"c{position} string" for position in range(max_columns)
        )
        reader = self.spark.read.format("csv").schema(string_schema)
        reader = reader.options(header=True, escape='"', multiLine=multi_line)
        records = scan_files(reader, self.spark, self.path).selectExpr(
            "_metadata.file_name",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS record_no",
            "array(*) AS fields",
        )
        positions = array(
            *(array_position("header", name).cast("int") for name in headers)
        )
        positions_by_file = files.select(
            "file_name", "sheet_name", positions.alias("places")
        )
        field_exprs = [
            expr(f"nullif(get(fields, places[{index}] - 1), '')").alias(column)
            for index, column in enumerate(headers.values())
        ]
        return lookup_join(records, positions_by_file, ["file_name"]).select(
            "sheet_name", "record_no", *field_exprs
        )

    def _require_closed_quotes(self) -> None:
        lines = scan_files(self.spark.read.format("text"), self.spark, self.path)
        malformed_lines = lines.where(ends_inside_quotes(col("value")))
        _raise_on_violations(
            malformed_lines.select(
                sheet_name("_metadata.file_name").alias("sheet_name"), "value"
            ),
            "format_string('sheet %s has a line break inside the record %s', sheet_name, value)",
            self.path,
        )


def _cast_to_layout(df: DataFrame, layout: Layout, path: str) -> DataFrame:
    """Cast to the layout's schema. If its first column is absent, use the row number in read order."""
    row_key = next(iter(layout.columns))
    df = add_global_row_number(
        df, [concat("sheet_name", lit(".csv")), "record_no"], "_line"
    )
    _validate_numeric_columns(df, layout, path)
    keyed_df = df if row_key in df.columns else df.withColumnRenamed("_line", row_key)
    return keyed_df.select(
        *(cast_to_declared_type(keyed_df, field) for field in layout.schema)
    )


def _validate_headers(files: DataFrame, layout: Layout, path: str) -> None:
    if files.isEmpty():
        raise LayoutError(f"{path} holds no sheet for {layout.name}")
    _raise_on_violations(
        files.where("size(missing) > 0").withColumn("is_hidden", is_hidden()),
        """concat('sheet ', sheet_name, IF(is_hidden, ' has a name that Spark treats as hidden',
                                           concat(' lacks ', array_join(missing, ', '))))""",
        path,
    )


def _validate_numeric_columns(df: DataFrame, layout: Layout, path: str) -> None:
    """Reject unparseable numbers, so a mistyped threshold or id does not silently become null."""
    invalid_exprs = [
        when(
            cast_to_declared_type(df, field).isNull() & ~is_missing(df[field.name]),
            df[field.name],
        )
        for field in layout.schema
        if isinstance(field.dataType, NumericType)
        and field.name in layout.headers.values()
    ]
    invalid_values = df.select(
        "sheet_name", "_line", explode(array(*invalid_exprs)).alias("text")
    )
    invalid_values = invalid_values.where("text IS NOT NULL")
    if invalid_exprs and not invalid_values.isEmpty():
        first_lines = df.groupBy("sheet_name").agg(F.min("_line").alias("first"))
        _raise_on_violations(
            lookup_join(invalid_values, first_lines, ["sheet_name"]),
            """format_string("'%s' in record %d of %s is not a number",
                             text, _line - first + 1, sheet_name)""",
            path,
        )


def _raise_on_violations(violations: DataFrame, message_expr: str, path: str) -> None:
    """If there are violations, write them to a report table and raise `LayoutError` with its path."""
    if not violations.isEmpty():
        spark = violations.sparkSession
        report_path = str(create_unique_folder(spark, "refusal") / "problems")
        violations.selectExpr("sheet_name", f"{message_expr} AS problem").write.parquet(
            report_path
        )
        first_message, count = (
            spark.read.parquet(report_path)
            .selectExpr("min(problem)", "count(*)")
            .first()
        )
        raise LayoutError(
            f"{path}: {first_message} (all {count} problems are listed in {report_path})",
            report_path,
        )
