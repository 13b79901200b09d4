"""Approximate thresholds and percentiles using quantile sketches, without shuffling panel rows."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, percentile_approx

from tallygrid.conventions import THRESHOLD_QUANTILES
from tallygrid.operators.joins import lookup_join
from tallygrid.session import get_default_task_count
from tallygrid.sources.scratch import materialize

# A sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# Binary search over 2**9 - 1 cut points, 0.2 percentile points apart. The sketch adds at most 0.02.
_SEARCH_STEPS = 9


def compute_approx_thresholds(scorable_df: DataFrame) -> DataFrame:
    """Compute each indicator's thresholds to within a rank error of 1 / `SKETCH_ACCURACY`."""
    approx_quantiles = percentile_approx(
        "value", list(THRESHOLD_QUANTILES.values()), SKETCH_ACCURACY
    )
    quantiles_df = _group_by_indicator(scorable_df).agg(
        expr("count(*) AS row_count"), approx_quantiles.alias("estimates")
    )
    threshold_exprs = [
        f"estimates[{i}] AS {name}" for i, name in enumerate(THRESHOLD_QUANTILES)
    ]
    return quantiles_df.selectExpr("indicator_code", "row_count", *threshold_exprs)


def add_approx_percentiles(scorable_df: DataFrame) -> DataFrame:
    """Add `q_position`: the percent of its indicator's evenly spaced quantiles a value exceeds."""
    num_cut_points = 2**_SEARCH_STEPS - 1
    probabilities = ", ".join(
        f"{i / (num_cut_points + 1)}D" for i in range(1, num_cut_points + 1)
    )
    cut_points_df = _group_by_indicator(scorable_df).agg(
        expr(
            f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY}) AS markers"
        ),
        expr("count(*) > 1 AS has_peers"),
    )
    # Materialize the cut points so that retried tasks use the same values as all other tasks.
    df = lookup_join(
        scorable_df, materialize(cut_points_df), ["indicator_code"]
    ).withColumn("below", lit(0))
    for stride in (2**step for step in reversed(range(_SEARCH_STEPS))):
        search_step_expr = (
            f"below + IF(markers[below + {stride - 1}] < value, {stride}, 0)"
        )
        df = df.withColumn("below", expr(search_step_expr))
    percentile_expr = (
        f"IF(has_peers, 100 * below / {num_cut_points}, NULL) AS q_position"
    )
    return df.selectExpr(*scorable_df.columns, percentile_expr)


def _group_by_indicator(scorable_df: DataFrame) -> GroupedData:
    """Coalesce, then group by indicator.

    A single task merges all of an indicator's sketches, so their number must not grow with the input.
    """
    return scorable_df.coalesce(
        get_default_task_count(scorable_df.sparkSession)
    ).groupBy("indicator_code")
