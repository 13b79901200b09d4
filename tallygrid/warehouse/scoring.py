"""Percentile positions, grade thresholds and grades, per indicator over all years and areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct

from tallygrid.conventions import DEFAULT_CONVENTIONS, Conventions
from tallygrid.functions.grades import (
    THRESHOLD_COLUMNS,
    assign_grade,
    percentile_position,
)
from tallygrid.functions.keys import quoted
from tallygrid.functions.numbers import finite_or_null
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.quantiles import (
    compute_group_quantiles,
    compute_quantiles_from_splits,
)
from tallygrid.operators.ranking import SplitGroups, range_partition_groups
from tallygrid.warehouse.masters import get_latest_rows
from tallygrid.warehouse.staged import is_scorable

INDICATOR_KEY = ("indicator_code",)


def with_supplied_grades(
    df: DataFrame,
    master_indicator: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Add the master's manual thresholds and the `grade`, dropping rows with unknown indicators."""
    supplied = master_indicator.select("row_no", *INDICATOR_KEY, *THRESHOLD_COLUMNS)
    thresholds = get_latest_rows(supplied, "indicator_code").drop("row_no")
    grade = assign_grade(aggregate_area=conventions.aggregate_area)
    return lookup_join(df, thresholds, INDICATOR_KEY, "inner").withColumn(
        "grade", grade
    )


def compute_thresholds(
    scorable: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute each indicator's `group_size`, three exact thresholds and their grading `floors`."""
    return compute_group_quantiles(
        scorable, INDICATOR_KEY, conventions.threshold_quantiles
    )


def compute_grade(
    floors_col: str = "floors", conventions: Conventions = DEFAULT_CONVENTIONS
) -> Column:
    """Return the grade expression. Valid only for values the thresholds were computed from."""
    return assign_grade(
        [f"{floors_col}.{name}" for name in THRESHOLD_COLUMNS],
        conventions.aggregate_area,
    )


def with_positions(
    scorable: DataFrame,
    group_keys: Sequence[str] = INDICATOR_KEY,
    tasks: int | None = None,
) -> DataFrame:
    """Add `group_size`, `value_rank` and `q_position`. `tasks` optionally sets sort parallelism."""
    split_groups = range_partition_groups(scorable, group_keys, tasks=tasks)
    return _compute_positions(split_groups.dealt(tasks) if tasks else split_groups)


def threshold_report(master_indicator: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return every master row with its indicator's `computed_grade_a`, `_b` and `_c`."""
    aliases = [name.replace("threshold", "computed") for name in THRESHOLD_COLUMNS]
    computed = thresholds.select(*INDICATOR_KEY, *THRESHOLD_COLUMNS).toDF(
        *INDICATOR_KEY, *aliases
    )
    master_columns = map(quoted, master_indicator.columns)
    return lookup_join(master_indicator, computed, INDICATOR_KEY).select(
        *master_columns, *aliases
    )


def with_adopted_thresholds(
    master_indicator: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Update the master with computed thresholds, falling back to existing values if finite."""
    computed = thresholds.select(
        *INDICATOR_KEY, struct(*THRESHOLD_COLUMNS).alias("_computed")
    )
    updates = {
        name: coalesce(f"_computed.{name}", finite_or_null(name))
        for name in THRESHOLD_COLUMNS
    }
    merged = lookup_join(master_indicator, computed, INDICATOR_KEY).withColumns(updates)
    return merged.select(*map(quoted, master_indicator.columns))


class PanelScores:
    """A panel's percentile positions and thresholds, computed from a shared range partitioning."""

    def __init__(
        self, panel: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
    ) -> None:
        scorable = is_scorable(conventions.aggregate_area)
        self._quantiles = conventions.threshold_quantiles
        self._split = range_partition_groups(
            panel.where(scorable), INDICATOR_KEY
        ).stored()
        self._unscorable = panel.where(~scorable).withColumn(
            "value", finite_or_null("value")
        )

    def thresholds(self) -> DataFrame:
        """Return the same table as `compute_thresholds`."""
        return compute_quantiles_from_splits(self._split, self._quantiles)

    def rows(self, with_thresholds: bool = False) -> DataFrame:
        """Return all panel rows, adding positions and optionally thresholds to scorable rows."""
        scored = _compute_positions(self._split)
        if with_thresholds:
            thresholds = self.thresholds().select(*INDICATOR_KEY, *THRESHOLD_COLUMNS)
            columns = [*scored.columns, *THRESHOLD_COLUMNS]
            scored = lookup_join(scored, thresholds, INDICATOR_KEY).select(*columns)
        return scored.unionByName(self._unscorable, allowMissingColumns=True)


def _compute_positions(split_groups: SplitGroups) -> DataFrame:
    return (
        split_groups.ranked()
        .drop("value_position")
        .withColumn("q_position", percentile_position())
    )
