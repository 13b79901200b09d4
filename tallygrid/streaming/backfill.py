"""Read a landing folder as a stream, and backfill a streaming job from a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallygrid.operators.sizing import repartition_small_input
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.streaming.job import StreamJob

MAX_BATCH_BYTES = 64 * 2**30
DEFAULT_DELIVERY_COUNT = 3


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `folder` in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True)
        .parquet(folder)
    )


def backfill(
    job: StreamJob, history: DataFrame, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay `history` through a job in several deliveries, and return the job's result.

    Rows are hash-partitioned into deliveries, since no job depends on their order. The job stops
    after each delivery and resumes from its checkpoint for the next. An interrupted backfill
    resumes when called again with the same output.
    """
    spark, root = job.output.spark, job.output.root
    backlog = ReleaseFolder(spark, str(root / "_backlog"))
    if backlog.latest() is None:
        delivery_id = pmod(xxhash64(*history.columns), lit(delivery_count))
        with backlog.publishing() as release:
            deliveries = repartition_small_input(
                history, history.columns[0]
            ).withColumn("delivery", delivery_id)
            deliveries.write.partitionBy("delivery").parquet(str(release.folder))
            if not _filter_delivery_folders(release.folder.list_names()):
                release.write("delivery=0", history)

    pending_folder = backlog.latest().folder
    landing_folder = root / "_landing"
    landing_folder.make_folder()
    stream = read_landing_stream(spark, str(landing_folder), history.schema)
    if landing_folder.list_names():
        job.start(stream).awaitTermination()
    for name in _filter_delivery_folders(pending_folder.list_names()):
        (pending_folder / name).move_to(landing_folder / name.replace("=", "-"))
        job.start(stream).awaitTermination()
    return job.result()


def _filter_delivery_folders(names: list[str]) -> list[str]:
    return [name for name in names if name.startswith("delivery=")]
