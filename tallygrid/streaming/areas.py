"""Streaming job that applies area master updates to the area dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallygrid.operators.dedupe import keep_last
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.upsert import get_new_members
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.schemas import AREA_ATTRIBUTES
from tallygrid.sources.scratch import materialize
from tallygrid.streaming.job import StreamJob
from tallygrid.streaming.tables import MergedTable
from tallygrid.warehouse.dimensions import get_latest_income_levels, with_income_levels
from tallygrid.warehouse.staged import cast_keys_to_string


class AreaUpsertJob(StreamJob):
    """Upsert master rows into the area dimension. Surrogate keys never change once assigned.

    Each dimension row stores the master `row_no` that last updated it, so late-arriving older
    updates are ignored. `stored_id` is the row's id in the initial dimension, or null for a new area.
    """

    def __init__(
        self, output: ReleaseFolder, dim_area: DataFrame, master_income: DataFrame
    ) -> None:
        super().__init__(output)
        self.levels = materialize(get_latest_income_levels(master_income))
        self.starting_rows = cast_keys_to_string(dim_area).selectExpr(
            "*", "id AS stored_id", "CAST(NULL AS BIGINT) AS row_no"
        )
        self.dimension = MergedTable(
            output, "dim_area", _get_latest_edits, ["area_code"]
        )

    def write_batch(self, batch: DataFrame, release: Release) -> None:
        members = with_income_levels(batch, self.levels)
        members = materialize(members.select("row_no", "area_code", *AREA_ATTRIBUTES))
        if is_first_batch := release.number == 1:
            existing = self.starting_rows
        else:
            # Include the max id so new ids cannot collide with rows this batch does not read.
            max_id = self.output.read("highest_id")
            existing = self.dimension.near(members).unionByName(
                max_id, allowMissingColumns=True
            )
        existing_ids = existing.select("id", "stored_id", "area_code")
        inserts = materialize(get_new_members(existing_ids, members, "area_code"))
        updates = lookup_join(existing_ids, members, ["area_code"], "inner").distinct()
        changes = updates.unionByName(inserts, allowMissingColumns=True)
        self.dimension.merge(
            release, changes.unionByName(existing) if is_first_batch else changes
        )
        assigned_ids = existing_ids.select("id").union(inserts.select("id"))
        release.write("highest_id", assigned_ids.agg(F.max("id").alias("id")))

    def result(self) -> DataFrame:
        return self.dimension.read().select(
            "area_code", "stored_id", "id", *AREA_ATTRIBUTES
        )


def _get_latest_edits(rows: DataFrame) -> DataFrame:
    # Wrap `row_no` in a struct so an initial row's null value sorts before every update.
    return keep_last(rows.withColumn("edit", struct("row_no")), ["id"], "edit").drop(
        "edit"
    )
