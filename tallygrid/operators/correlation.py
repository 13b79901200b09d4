"""Pearson correlations between all variables of a sparse table, over pairwise-complete cases.

Value pairs are never materialised as rows. Each task pivots a batch of cases into a matrix and
emits its central moments, which are then pooled (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct

from tallygrid.operators.joins import lookup_join
from tallygrid.sources.scratch import materialize

_PAIR_KEY = ["first", "second"]
_MOMENTS_SCHEMA = (
    "first string, second string, n bigint, mean_x double, mean_y double, "
    "xx double, yy double, xy double"
)


def correlation_matrix(
    df: DataFrame, case_keys: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Return (`first`, `second`, `pair_count`, `correlation`) for variable pairs sharing a case.

    `df` must have at most one row per case and variable. `first` sorts before `second`. The
    correlation is null if either variable is constant; this check is exact for integer values.
    """
    entry = struct(
        col(variable_col).alias("variable"),
        col(value_col).cast("double").alias("value"),
    )
    cases_df = (
        df.groupBy(*case_keys)
        .agg(collect_list(entry).alias("entries"))
        .select("entries")
    )
    moments_df = materialize(
        cases_df.mapInArrow(_compute_batch_moments, _MOMENTS_SCHEMA)
    )

    means_df = moments_df.groupBy(*_PAIR_KEY).agg(
        expr("sum(n * mean_x) / sum(n) AS centre_x"),
        expr("sum(n * mean_y) / sum(n) AS centre_y"),
        expr("max(xx) > 0 OR min(mean_x) < max(mean_x) AS x_varies"),
        expr("max(yy) > 0 OR min(mean_y) < max(mean_y) AS y_varies"),
    )
    pooled_df = (
        lookup_join(moments_df, means_df, _PAIR_KEY)
        .groupBy(*_PAIR_KEY, "x_varies", "y_varies")
        .agg(
            expr("sum(n) AS pair_count"),
            expr("sum(xx + n * pow(mean_x - centre_x, 2)) AS xx"),
            expr("sum(yy + n * pow(mean_y - centre_y, 2)) AS yy"),
            expr("sum(xy + n * (mean_x - centre_x) * (mean_y - centre_y)) AS xy"),
        )
    )
    return pooled_df.selectExpr(
        *_PAIR_KEY,
        "pair_count",
        """CASE WHEN x_varies AND y_varies
                THEN greatest(-1, least(1, xy / sqrt(xx * yy))) END AS correlation""",
    )


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["entries"].flatten()
        variables = entries.field("variable").unique().sort()
        matrix = np.full((batch.num_rows, len(variables)), np.nan)
        case_indices = pc.list_parent_indices(batch["entries"])
        matrix[case_indices, pc.index_in(entries.field("variable"), variables)] = (
            entries.field("value")
        )
        is_present = ~np.isnan(matrix)

        for x_index in range(len(variables)):
            pair_counts = is_present[is_present[:, x_index], x_index + 1 :].sum(axis=0)
            y_indices = x_index + 1 + np.flatnonzero(pair_counts)
            cases = matrix[is_present[:, x_index]]
            y = cases[:, y_indices]
            x = np.where(np.isnan(y), np.nan, cases[:, [x_index]])
            mean_x = np.nanmean(x, axis=0)
            mean_y = np.nanmean(y, axis=0)
            yield pa.record_batch(
                {
                    "first": pa.repeat(variables[x_index], len(y_indices)),
                    "second": variables.take(y_indices),
                    "n": pair_counts[pair_counts > 0],
                    "mean_x": mean_x,
                    "mean_y": mean_y,
                    "xx": np.nansum((x - mean_x) ** 2, axis=0),
                    "yy": np.nansum((y - mean_y) ** 2, axis=0),
                    "xy": np.nansum((x - mean_x) * (y - mean_y), axis=0),
                }
            )
