"""Yearly means adjusted for changing coverage using a two-way fixed-effects model.

Demeaning each series eliminates the area effects, leaving a linear system with one equation per
year whose coefficients are sums over the areas. Spark computes those sums, so the fit is exact
and takes one pass, and only the years-by-years system is solved inside a task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, collect_list, explode, expr, sort_array

from tallygrid.conventions import SERIES_KEY

_RESULT_SCHEMA = "indicator_code string, year int, cell_count bigint, plain_mean double, adjusted_mean double"


def compute_coverage_adjusted_means(cells: DataFrame) -> DataFrame:
    """Compute the unadjusted and coverage-adjusted means per indicator and year.

    The adjusted mean estimates the mean had every area reported. It is null for an indicator
    whose years are not all connected through shared areas.
    """
    window = Window.partitionBy(*SERIES_KEY)
    pattern_stats = (
        cells.select(
            "*",
            sort_array(collect_list("year").over(window)).alias("pattern"),
            avg("value").over(window).alias("series_mean"),
        )
        .groupBy("indicator_code", "year", "pattern")
        .agg(
            expr("count(*) AS cells"),
            expr("sum(value) AS total"),
            expr("sum(value - series_mean) AS excess"),
        )
    )
    coefficients = (
        pattern_stats.withColumn("other_year", explode("pattern"))
        .groupBy("indicator_code", "year", "other_year")
        .agg(
            expr("sum(cells / size(pattern)) AS overlap"),
            expr("sum(total / size(pattern)) AS share_of_means"),
            expr("sum(cells) AS cell_count"),
            expr("sum(total) / sum(cells) AS plain_mean"),
            expr("sum(excess) AS excess"),
        )
    )
    return coefficients.groupBy("indicator_code").applyInPandas(
        _solve_year_effects, _RESULT_SCHEMA
    )


def _solve_year_effects(coefficients: pd.DataFrame) -> pd.DataFrame:
    year_stats = coefficients[
        coefficients["year"] == coefficients["other_year"]
    ].sort_values("year")
    overlap = coefficients.pivot(index="year", columns="other_year", values="overlap")
    overlap = overlap.fillna(0.0).to_numpy()
    adjusted_means = np.nan
    if _is_connected(overlap > 0):
        # The effects are identified only up to a constant, so set the first year's to zero.
        system_matrix = np.diag(year_stats["cell_count"]) - overlap
        effects = np.append(
            0.0,
            np.linalg.solve(system_matrix[1:, 1:], year_stats["excess"].to_numpy()[1:]),
        )
        weights = overlap.diagonal()
        adjusted_means = (
            effects
            + (year_stats["share_of_means"].sum() - weights @ effects) / weights.sum()
        )
    return year_stats[["indicator_code", "year", "cell_count", "plain_mean"]].assign(
        adjusted_mean=adjusted_means
    )


def _is_connected(adjacency: np.ndarray) -> bool:
    reachable = adjacency[0]
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    return bool(reachable.all())
