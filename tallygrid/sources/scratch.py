"""Store intermediate tables in the cluster's shared folder, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallygrid.session import get_local_folder
from tallygrid.sources.filesystem import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[StoragePath | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """Return the folder shared by all executors. It must be configured, except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not (location := checkpoint_dir or get_local_folder(spark)):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return StoragePath(spark, location)


def create_unique_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Create a uniquely named folder inside the shared folder."""
    folder = get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    folder.make_folder()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a new folder, and delete it on exit."""
    folder = create_unique_folder(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = folder.hadoop()
        fs.delete(path, True)


def new_scratch_path(spark: SparkSession) -> StoragePath:
    """Return a unique path, deleted when the scratch scope exits (or the application, if unscoped)."""
    folder = _scope_folder.get()
    if folder is None:
        folder = create_unique_folder(spark, "scratch")
        fs, path = folder.hadoop()
        fs.deleteOnExit(path)
    return folder / uuid.uuid4().hex


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, snapshots the result, and gives the optimizer the table's real size.
    """
    path = str(new_scratch_path(df.sparkSession))
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
