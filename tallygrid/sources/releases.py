"""Atomically replace a set of tables stored as plain files.

Each run writes to its own folder, then commits by creating a marker file::

    <root>/00000002-5be1c0de/dim_area/...
    <root>/00000002-5be1c0de/fact/...
    <root>/_published/00000002-5be1c0de

Readers use the latest marker. A failed run leaves no marker, so its output is never visible. A
table can be rebuilt from its own previous version, and nothing is ever overwritten or deleted.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrid.session import get_compression_codec, run_concurrently
from tallygrid.sources.filesystem import StoragePath
from tallygrid.sources.scratch import create_unique_folder

# Spreadsheet-compatible CSV: a header row, quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ConcurrentPublishError(RuntimeError):
    """Another run published while this one was writing, so this output is based on stale tables."""


class Release:
    """The set of tables written by a single run."""

    def __init__(self, root: StoragePath, name: str) -> None:
        self.spark = root.spark
        self.name = name
        self.number = int(name.partition("-")[0])
        self.folder = root / name

    def path(self, table: str) -> str:
        return str(self.folder / table)

    def has(self, table: str) -> bool:
        return (self.folder / table).exists()

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(
            self.path(table), compression=get_compression_codec(self.spark)
        )
        return self.read(table, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently and return DataFrames that read them back."""
        steps = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *steps)))

    def write_csv(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write CSV files with a header, partitioned by the `partition_by` columns."""
        df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(
            self.path(table)
        )


class ReleaseFolder:
    """A versioned location that serves its latest release. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location)
        self._markers = self.root / "_published"

    def published(self) -> list[Release]:
        """Return all published releases, oldest first."""
        return [Release(self.root, name) for name in self._markers.list_names()]

    def latest(self) -> Release | None:
        """Return the latest published release, or None if nothing has been published."""
        releases = self.published()
        return releases[-1] if releases else None

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table from the latest release."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published to {self.root}")
        return latest.read(table, schema)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 1

    @contextmanager
    def publishing(self) -> Iterator[Release]:
        """Yield a new release to write to, and publish it only if the block succeeds."""
        release = Release(self.root, f"{self.next_number():08d}-{uuid.uuid4().hex[:8]}")
        yield release
        if self.next_number() != release.number:
            raise ConcurrentPublishError(
                f"{self.root} changed while {release.name} was written"
            )
        (self._markers / release.name).create_marker()


def resolve_output_folder(
    spark: SparkSession, location: str | None, prefix: str
) -> ReleaseFolder:
    """Return a job's output folder: `location` if given, or a new one under the shared folder."""
    return ReleaseFolder(spark, location or str(create_unique_folder(spark, prefix)))
