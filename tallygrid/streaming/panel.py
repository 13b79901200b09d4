"""Streaming jobs that process incoming panel rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallygrid.conventions import CELL_KEY, SERIES_KEY, THRESHOLD_QUANTILES
from tallygrid.functions.keys import all_not_null, is_aggregate_area
from tallygrid.operators.dedupe import keep_last
from tallygrid.operators.joins import lookup_join, with_bloom_filter_flag
from tallygrid.operators.quantiles import (
    filter_quantile_partitions,
    compute_quantiles_from_splits,
)
from tallygrid.operators.ranking import SplitGroups, summarize_partitions
from tallygrid.operators.sizing import compute_task_count
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.scratch import materialize
from tallygrid.streaming.job import StreamJob
from tallygrid.streaming.tables import MergedTable, read_append_only_table
from tallygrid.warehouse.scoring import INDICATOR_KEY, with_supplied_grades
from tallygrid.warehouse.staged import get_latest_staged_rows, select_staged_values

# Assigns each value to a log-scale range, with 4,096 ranges between consecutive powers of two.
_VALUE_RANGE_EXPR = "int(signum(value) * floor(4096 * (coalesce(log2(abs(value)), 0) + 1100))) AS _range"
_RANGE_KEY = (*INDICATOR_KEY, "_range")


class CellGradingJob(StreamJob):
    """Append graded panel rows to `graded_cells` and invalid rows to `quarantined_rows`."""

    def __init__(self, output: ReleaseFolder, master_indicator: DataFrame) -> None:
        super().__init__(output)
        self.master_indicator = master_indicator

    def write_batch(self, batch_df: DataFrame, release: Release) -> None:
        has_key = all_not_null(*CELL_KEY)
        keyed_df = batch_df.where(has_key)
        null_key_df = batch_df.where(~has_key)
        graded_df = with_supplied_grades(
            select_staged_values(keyed_df), self.master_indicator
        )
        unmatched_df = lookup_join(
            keyed_df, self.master_indicator, INDICATOR_KEY, "anti"
        )
        quarantined_df = null_key_df.withColumn("reason", lit("null_key")).unionByName(
            unmatched_df.withColumn("reason", lit("unknown_indicator"))
        )
        release.write_all(
            {
                "graded_cells": graded_df.select("row_no", *CELL_KEY, "value", "grade"),
                "quarantined_rows": quarantined_df,
            }
        )

    def result(self) -> DataFrame:
        return read_append_only_table(self.output, "graded_cells")


class ThresholdUpdateJob(StreamJob):
    """Maintain each indicator's exact `thresholds` as values are inserted, updated and deleted.

    The state consists of the latest row per cell, the count of each value, and a histogram over
    fixed, narrow value ranges. An update decrements the old value's counts and increments the new
    value's. The histogram identifies the ranges that contain the thresholds, so a batch reads only
    the cell buckets for its own areas and the value counts for those few ranges.
    """

    def __init__(self, output: ReleaseFolder) -> None:
        super().__init__(output)
        self.cells = MergedTable(
            output, "cells", partial(keep_last, keys=CELL_KEY), ["area_code"]
        )
        self.value_counts = MergedTable(
            output, "value_counts", _sum_occurrences, _RANGE_KEY
        )
        self.range_counts = MergedTable(
            output, "range_counts", _sum_occurrences, INDICATOR_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(~is_aggregate_area()).select(
            "row_no", *CELL_KEY, "value"
        )

    def write_batch(self, batch_df: DataFrame, release: Release) -> None:
        incoming_df = materialize(get_latest_staged_rows(batch_df))
        if release.number > 1:
            updates_df = get_cell_updates(self.cells.near(incoming_df), incoming_df)
        else:
            updates_df = incoming_df.selectExpr("*", "double(NULL) AS old_value")
        delta_expr = "stack(2, value, 1, old_value, -1) AS (value, occurrences)"
        deltas_df = (
            updates_df.selectExpr(*INDICATOR_KEY, delta_expr)
            .where("value IS NOT NULL")
            .selectExpr("*", _VALUE_RANGE_EXPR)
        )
        deltas_df = materialize(_sum_occurrences(deltas_df))
        run_concurrently(
            release.spark,
            lambda: self.cells.merge(release, incoming_df),
            lambda: self.value_counts.merge(release, deltas_df),
            lambda: self.range_counts.merge(
                release, _sum_occurrences(deltas_df.drop("value"))
            ),
        )
        thresholds_df = self._thresholds(release)
        release.write(
            "thresholds",
            thresholds_df.selectExpr(
                *INDICATOR_KEY, "group_size AS cell_count", *THRESHOLD_QUANTILES
            ),
        )

    def result(self) -> DataFrame:
        return self.output.read("thresholds")

    def _thresholds(self, release: Release) -> DataFrame:
        sizes_df = _sum_occurrences(self.range_counts.unmerged(release)).selectExpr(
            *_RANGE_KEY,
            "0 AS _salt",
            "occurrences AS part_size",
            "double(NULL) AS _last"
        )
        target_ranges_df = materialize(
            filter_quantile_partitions(
                summarize_partitions(sizes_df, INDICATOR_KEY), THRESHOLD_QUANTILES
            )
        )
        values_df = self.value_counts.near(target_ranges_df, release).withColumn(
            "_salt", lit(0)
        )
        splits = SplitGroups(
            values_df, target_ranges_df, INDICATOR_KEY, "value", weight="occurrences"
        )
        return compute_quantiles_from_splits(splits, THRESHOLD_QUANTILES)


def get_cell_updates(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming cells newer than all their stored rows, with the prior value as `old_value`.

    Each input is shuffled once. A Bloom filter drops most unmatched stored rows before the shuffle.
    """
    candidates_df = with_bloom_filter_flag(stored_df, incoming_df, CELL_KEY).where(
        "may_match"
    )
    old_df = candidates_df.selectExpr(*CELL_KEY, "value", "row_no", "false AS is_new")
    combined_df = old_df.union(
        incoming_df.selectExpr(*CELL_KEY, "value", "row_no", "true")
    )
    num_partitions = compute_task_count(
        stored_df.sparkSession, stored_df.count() + incoming_df.count()
    )
    return (
        combined_df.repartition(num_partitions, *SERIES_KEY)
        .groupBy(*CELL_KEY)
        .agg(
            expr("max(IF(is_new, value, NULL)) AS value"),
            expr("max(IF(is_new, row_no, NULL)) AS new_row_no"),
            expr("bool_or(is_new) AS has_arrived"),
            expr("max_by(value, IF(is_new, NULL, row_no)) AS old_value"),
            expr("max(IF(is_new, NULL, row_no)) AS old_row_no"),
        )
        .where("has_arrived AND (old_row_no IS NULL OR new_row_no > old_row_no)")
        .select(*CELL_KEY, "value", "old_value")
    )


def _sum_occurrences(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy(*counts.drop("occurrences").columns)
    return grouped.agg(expr("sum(occurrences) AS occurrences")).where(
        "occurrences != 0"
    )
