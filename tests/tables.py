"""Helpers for writing small test inputs and reading results."""

import csv
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.sources import schemas

AREA_HEADER = "ID,AREA_NAME,AREA_TYPE,REGION_GROUP,ID_REGION\n"

LAYOUTS = {
    layout.name: layout
    for layout in vars(schemas).values()
    if isinstance(layout, schemas.Layout)
}


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty.

    Missing columns default to null, except the first, which defaults to the 1-based row number.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in LAYOUTS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    schema = to_arrow_schema(LAYOUTS[name].schema)
    numbered_rows = [
        {schema.names[0]: row_no, **row} for row_no, row in enumerate(rows, 1)
    ]
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_csv_rows(folder: str) -> list[dict]:
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += [
                {**row, "folder": path.parent.name} for row in csv.DictReader(csv_file)
            ]
    return rows


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so it has size statistics, unlike one created from a list."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(make_records(" ".join(schema.names), *rows), schema)
    return spark.createDataFrame(table)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_shuffled_columns(df: DataFrame, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    df.explain("formatted")
    inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
