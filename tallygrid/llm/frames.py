"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tallygrid.operators.components import connected_components
from tallygrid.operators.joins import lookup_join
from tallygrid.session import changed_setting
from tallygrid.sources.scratch import materialize, new_scratch_path, scratch_scope

_STAGING_SETTINGS = {
    # Upstream shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process text in 1 MiB chunks, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _use_staging_settings(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in _STAGING_SETTINGS.items():
            stack.enter_context(changed_setting(spark, name, value))
        yield


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` to shared storage, which survives executor loss, and read them back."""
    with _use_staging_settings(rows.sparkSession):
        return materialize(rows, compression)


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and drop its staging tables."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = str(new_scratch_path(spark))
        with scratch_scope(spark), _use_staging_settings(spark):
            result = build(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def document_key() -> Column:
    """Return the `document` join key. Its text hash separates rows with duplicate or null ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("variant")).alias("document")


def pack_and_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join to `lookup_df` on `key`, nesting the input in a `row` struct to avoid name clashes."""
    packed_df = rows.select(key, struct("*").alias("row"))
    return lookup_join(packed_df, lookup_df, packed_df.columns[:1], how)


def unpack_row(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct. `new_columns` replace fields of the same name or are appended."""
    field_names = packed_df.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    return packed_df.select(
        *row_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return each linked `node` and its `component_id`, the smallest node in its component."""
    leaders = connected_components(edges)
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component_id"))
    return materialize(
        lookup_join(leaders, component_ids, ["leader"]).select("node", "component_id")
    )
