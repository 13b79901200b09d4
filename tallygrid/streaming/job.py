"""Base class for streaming jobs that publish each micro-batch as one release, exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygrid.session import changed_setting
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.scratch import scratch_scope

# State never expires, so default to off-heap RocksDB unless the session configures a state store.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that publishes micro-batch `n` as release `n + 1` of `output`.

    On restart, Spark replays any uncommitted batch. If that batch was already published it is
    skipped; otherwise none of its tables were ever visible. The checkpoint is stored inside
    `output` so the two stay in sync.
    """

    output_mode = "append"

    def __init__(self, output: ReleaseFolder) -> None:
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, release: Release) -> None:
        """Write one micro-batch's changes to `release`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last published batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        Triggers every `interval` (such as `1 minute`) if given; otherwise processes all available
        data and stops.
        """
        checkpoint = self.output.root / "_checkpoint"
        if self.output.latest() and not checkpoint.exists():
            raise ValueError(
                f"{self.output.root} holds releases that no checkpoint accounts for"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._publish_batch)
            .option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        state_store_provider = spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        with changed_setting(spark, _STATE_STORE_SETTING, state_store_provider):
            return writer.start()

    def _publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 < self.output.next_number():
            # Spark's state store only advances if the replayed batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.output.spark), self.output.publishing() as release:
            self.write_batch(batch, release)
