"""Read input tables from a folder using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tallygrid.operators.sizing import coalesce_if_tiny
from tallygrid.sources import schemas
from tallygrid.sources.csv_tables import CsvTable
from tallygrid.sources.filesystem import StoragePath
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.sources.schemas import COLUMN_ALIASES, Layout, LayoutError


class Tables:
    """Reader for a folder of inputs, each a `<name>.parquet` or `<name>.csv` file or folder.

    If a job has published to the folder, tables in the latest release take precedence. A missing
    required column raises an error instead of being read as nulls.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self._release = ReleaseFolder(spark, folder).latest()

    def has(self, layout: Layout) -> bool:
        return self._find(layout) is not None

    def read(self, layout: Layout) -> DataFrame:
        """Read an input with exactly the columns in its layout."""
        return self._open(layout).read(layout)

    def read_with_added_columns(self, layout: Layout) -> DataFrame:
        """Like `read`, but append any input columns that the layout does not declare."""
        table = self._open(layout)
        return table.read(layout.with_added(table.column_types()))

    def read_dimension(self, layout: Layout) -> DataFrame:
        """Read a dimension with its stored columns, which may differ from the layout.

        If the id or key column does not have its declared name, all columns are mapped by position.
        """
        table = self._open(layout)
        column_types = table.column_types()
        if not column_types.keys() >= set(list(layout.columns)[:2]):
            return table.read_by_position(layout)
        canonical_names = {
            alias: name
            for name, alias in COLUMN_ALIASES.items()
            if name not in column_types
        }
        return table.read(layout.reshaped(column_types)).withColumnsRenamed(
            canonical_names
        )

    @property
    def source_rows(self) -> DataFrame:
        return self.read(schemas.SOURCE_ROWS)

    @property
    def inbox_files(self) -> DataFrame:
        return self.read(schemas.INBOX_FILES)

    @property
    def staged_panel(self) -> DataFrame:
        return self.read(schemas.STAGED_PANEL)

    @property
    def master_area(self) -> DataFrame:
        return self.read(schemas.MASTER_AREA)

    @property
    def master_income(self) -> DataFrame:
        return self.read(schemas.MASTER_INCOME)

    @property
    def master_indicator(self) -> DataFrame:
        return self.read(schemas.MASTER_INDICATOR)

    @property
    def master_year(self) -> DataFrame:
        return self.read(schemas.MASTER_YEAR)

    @property
    def dim_area(self) -> DataFrame:
        return self._declared_dimension(schemas.DIM_AREA)

    @property
    def dim_indicator(self) -> DataFrame:
        return self._declared_dimension(schemas.DIM_INDICATOR)

    @property
    def dim_year(self) -> DataFrame:
        return self._declared_dimension(schemas.DIM_YEAR)

    def _declared_dimension(self, layout: Layout) -> DataFrame:
        return layout.conform(self.read_dimension(layout), str(self._find(layout)))

    def _find(self, layout: Layout) -> StoragePath | None:
        release_locations = (
            [(self._release.folder, ("", ".csv"))] if self._release else []
        )
        candidates = (
            folder / f"{name}{extension}"
            for folder, extensions in (
                *release_locations,
                (self.folder, (".parquet", ".csv")),
            )
            for name in (layout.name, *layout.other_names)
            for extension in extensions
        )
        return next(filter(StoragePath.exists, candidates), None)

    def _open(self, layout: Layout) -> "CsvTable | _ParquetTable":
        if (path := self._find(layout)) is None:
            name = layout.name
            raise LayoutError(
                f"{self.folder} has neither {name}.parquet nor {name}.csv"
            )
        return (CsvTable if str(path).endswith(".csv") else _ParquetTable)(
            self.spark, str(path)
        )


class _ParquetTable:
    """Parquet reader with the same interface as `CsvTable`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._rows = coalesce_if_tiny(spark.read.parquet(path))

    def column_types(self) -> Mapping[str, DataType]:
        return {field.name: field.dataType for field in self._rows.schema}

    def read(self, layout: Layout) -> DataFrame:
        return layout.conform(self._rows, self.path)

    def read_by_position(self, layout: Layout) -> DataFrame:
        actual_count = len(self._rows.columns)
        expected_count = len(layout.columns)
        if actual_count != expected_count:
            raise LayoutError(
                f"{self.path} lacks one of the columns {', '.join(list(layout.columns)[:2])}, "
                f"and has {actual_count} columns instead of {expected_count}"
            )
        return layout.conform(self._rows.toDF(*layout.columns), self.path)
