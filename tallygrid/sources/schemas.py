"""Table schemas and sheet header mappings for every input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallygrid.conventions import SHEET_YEARS
from tallygrid.functions.keys import quoted, parse_integer
from tallygrid.functions.numbers import parse_decimal

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


class LayoutError(ValueError):
    """An input is missing or does not match its layout. `report` is the violations table's path."""

    def __init__(self, message: str, report: str | None = None) -> None:
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Layout:
    """An input's schema: each column's data type and, if it appears in sheets, its header.

    The first column is the row key. If sheets lack it, it is the row number in read order.
    A table may omit the `optional` columns and may be stored under one of its `other_names`. CSV
    files with `one_line_records` are splittable; others may have line breaks inside quotes.
    """

    name: str
    columns: Mapping[str, tuple[DataType, str | None]]
    optional: Sequence[str] = ()
    other_names: Sequence[str] = ()
    one_line_records: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, (dtype, _) in self.columns.items()]
        )

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from each expected sheet header to its column name."""
        return {header: name for name, (_, header) in self.columns.items() if header}

    def with_added(self, column_types: Mapping[str, DataType]) -> "Layout":
        """Return a layout of the required columns, then any others in `column_types` as optional."""
        required = {
            name: self.columns[name]
            for name in self.columns
            if name not in self.optional
        }
        reserved = {name.lower() for name in (*required, *self.headers)}
        extra_names = {
            name.lower(): name for name in column_types if name.lower() not in reserved
        }.values()
        columns = required | {name: (column_types[name], name) for name in extra_names}
        return replace(self, columns=columns, optional=list(extra_names))

    def reshaped(self, column_types: Mapping[str, DataType]) -> "Layout":
        """Return a layout with exactly the given columns. Declared columns keep their types."""
        columns = {
            name: self.columns.get(name, (dtype, name))
            for name, dtype in column_types.items()
        }
        return replace(self, columns=columns)

    def conform(self, df: DataFrame, source: str) -> DataFrame:
        """Select and cast the declared columns. Raises `LayoutError` if a required one is missing."""
        missing = [
            name for name in self.columns if name not in (*df.columns, *self.optional)
        ]
        if missing:
            raise LayoutError(f"{source} lacks the columns {', '.join(missing)}")
        if df.schema == self.schema:
            return df
        return df.select(*(cast_to_declared_type(df, field) for field in self.schema))


def cast_to_declared_type(rows: DataFrame, field: StructField) -> Column:
    """Cast a column to its declared type, parsing strings such as `11.0`; null if it is absent."""
    column = col(quoted(field.name))
    if field.name not in rows.columns:
        column = lit(None)
    elif rows.schema[field.name].dataType == _TEXT and isinstance(
        field.dataType, NumericType
    ):
        is_integral = isinstance(field.dataType, IntegralType)
        number = parse_integer(field.name) if is_integral else parse_decimal(column)
        column = number.try_cast(field.dataType)
    return column.cast(field.dataType).alias(field.name)


def build_source_layout(years: Sequence[int] = SHEET_YEARS) -> Layout:
    """Build the unioned wide sheets' layout: a row per area and indicator, a raw column per year."""
    return Layout(
        "source_rows",
        {
            "row_id": (_LONG, None),
            "sheet_name": (_TEXT, None),
            "entered_at": (TimestampType(), None),
            "numeric_cells": (BooleanType(), None),
            "province": (_TEXT, "Province"),
            "indicator_id": (_TEXT, "Indicator ID"),
            **{f"y{year}": (_TEXT, str(year)) for year in years},
            "remarks": (_TEXT, None),
        },
    )


SOURCE_ROWS = build_source_layout()

INBOX_FILES = Layout(
    "inbox_files",
    {
        "file_id": (_LONG, None),
        "folder": (_TEXT, None),
        "file_name": (_TEXT, None),
        "kind": (_TEXT, None),
        "modified_at": (TimestampType(), None),
        "content": (_TEXT, None),
    },
)

STAGED_PANEL = Layout(
    "staged_panel",
    {
        "row_no": (_LONG, None),
        "area_code": (_LONG, "Area Code"),
        "area_name": (_TEXT, "Area"),
        "indicator_code": (_TEXT, "Indicator Code"),
        "indicator_name": (_TEXT, "Indicator Name"),
        "unit": (_TEXT, "Unit"),
        "year": (_INT, "Year"),
        "value": (_DOUBLE, "Value"),
    },
    one_line_records=True,
)

MASTER_AREA = Layout(
    "master_area",
    {
        "row_no": (_LONG, None),
        "id": (_LONG, "ID"),
        "area_name": (_TEXT, "AREA_NAME"),
        "area_type": (_TEXT, "AREA_TYPE"),
        "region_group": (_TEXT, "REGION_GROUP"),
        "id_region": (_TEXT, "ID_REGION"),
    },
)

MASTER_INCOME = Layout(
    "master_income",
    {
        "row_no": (_LONG, None),
        "provinsi": (_TEXT, "Provinsi"),
        "tingkat_pendapatan": (_TEXT, "Tingkat_Pendapatan"),
        "id_pendapatan": (_TEXT, "ID_Pendapatan"),
    },
)

MASTER_INDICATOR = Layout(
    "master_indicator",
    {
        "row_no": (_LONG, None),
        "indicator_code": (_TEXT, "Indicator_Code"),
        "indicator_name": (_TEXT, "Indicator_Name"),
        "category_id": (_TEXT, "Category_ID"),
        "category": (_TEXT, "Category"),
        "sub_category_id": (_TEXT, "Sub_Category_ID"),
        "sub_category": (_TEXT, "Sub_Category"),
        "area_id": (_TEXT, "Area_ID"),
        "area_type": (_TEXT, "Area_Type"),
        "unit": (_TEXT, "Unit"),
        "threshold_grade_a": (_DOUBLE, "Threshold Grade A"),
        "threshold_grade_b": (_DOUBLE, "Threshold Grade B"),
        "threshold_grade_c": (_DOUBLE, "Threshold Grade C"),
    },
)

MASTER_YEAR = Layout(
    "master_year",
    {
        "row_no": (_LONG, None),
        "year": (_INT, "Year"),
        "notes": (_TEXT, "Notes"),
        "survey_wave": (_TEXT, None),
    },
    optional=["survey_wave"],
)


def _build_dimension_layout(
    name: str, key: str, key_type: DataType, attributes: Sequence[str]
) -> Layout:
    column_types = {"id": _LONG, key: key_type, **dict.fromkeys(attributes, _TEXT)}
    return Layout(
        name, {column: (dtype, column) for column, dtype in column_types.items()}
    )


AREA_ATTRIBUTES = (
    "area_name",
    "area_type",
    "region_code",
    "region_name",
    "income_level_code",
    "income_level_name",
)
INDICATOR_ATTRIBUTES = (
    "indicator_name",
    "category_id",
    "category_name",
    "sub_category_id",
    "sub_category_name",
    "area_type_id",
    "area_type_name",
    "unit",
)

# Column names that a percentile warehouse uses for two of the indicator attributes.
COLUMN_ALIASES = {
    "area_type_id": "indicator_area_id",
    "area_type_name": "indicator_area_name",
}

DIM_AREA = replace(
    _build_dimension_layout("dim_area", "area_code", _LONG, AREA_ATTRIBUTES),
    other_names=["dim_location"],
)
DIM_INDICATOR = _build_dimension_layout(
    "dim_indicator", "indicator_code", _TEXT, INDICATOR_ATTRIBUTES
)
DIM_YEAR = _build_dimension_layout("dim_year", "year", _INT, ["note"])
