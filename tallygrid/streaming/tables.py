"""Tables that are updated incrementally, without a full rewrite for each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallygrid.sources.releases import Release, ReleaseFolder

RUNS_PER_MERGE = 4
NUM_BUCKETS = 2048


def read_append_only_table(output: ReleaseFolder, table_name: str) -> DataFrame:
    """Read an append-only table across all published releases."""
    paths = [release.path(table_name) for release in output.published()]
    if not paths:
        raise FileNotFoundError(f"no batch has been published to {output.root}")
    return output.spark.read.parquet(*paths)


class MergedTable:
    """A keyed merge-on-read table with LSM-style compaction.

    `merge_rows` reduces rows to one per key regardless of order, e.g. by keeping the latest or
    summing counts. Each release writes one *run* of rows. Every fourth release compacts the last
    four batches into its run, every sixteenth the last sixteen, and so on. After n batches, both
    the rewrites per row and the runs opened per read are O(log n).

    A run's files are sorted by a hash bucket of the `bucket_by` columns, so `near` can use Parquet
    statistics to skip pages that contain none of the requested buckets.
    """

    def __init__(
        self,
        output: ReleaseFolder,
        name: str,
        merge_rows: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[str],
    ) -> None:
        self.output, self.name = output, name
        self.merge_rows = merge_rows
        self.bucket_by = bucket_by

    def merge(self, release: Release, changes_df: DataFrame) -> None:
        """Merge a batch into the table. It takes effect when `release` is published."""
        if (num_batches := _count_batches_in_run(release.number)) > 1:
            previous_df = self._runs(None, after=release.number - num_batches).drop(
                "_bucket"
            )
            changes_df = self.merge_rows(previous_df.unionByName(changes_df))
        run_df = changes_df.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
        release.write(self.name, run_df)

    def read(self) -> DataFrame:
        """Read the table as of the latest published release, with one row per key."""
        return self.merge_rows(self.unmerged())

    def unmerged(self, pending_release: Release | None = None) -> DataFrame:
        """Read the current runs without merging them, including `pending_release` if given."""
        return self._runs(pending_release).drop("_bucket")

    def near(
        self, keys_df: DataFrame, pending_release: Release | None = None
    ) -> DataFrame:
        """Read `unmerged` pruned to the buckets of `keys_df`, a superset of the matching rows."""
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        runs_df = self._runs(pending_release)
        return runs_df.where(f"_bucket IN ({', '.join(buckets) or 'NULL'})").drop(
            "_bucket"
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.bucket_by), lit(NUM_BUCKETS))

    def _runs(self, pending_release: Release | None, after: int = 0) -> DataFrame:
        releases = [*self.output.published(), *filter(None, [pending_release])]
        if not releases:
            raise FileNotFoundError(
                f"no batch has been published to {self.output.root}"
            )
        paths, release_number = [], len(releases)
        while release_number > after:
            paths.append(releases[release_number - 1].path(self.name))
            release_number -= _count_batches_in_run(release_number)
        return self.output.spark.read.parquet(*paths)


def _count_batches_in_run(release_number: int) -> int:
    """Return the number of batches covered by a release's run."""
    return (
        RUNS_PER_MERGE * _count_batches_in_run(release_number // RUNS_PER_MERGE)
        if release_number % RUNS_PER_MERGE == 0
        else 1
    )
