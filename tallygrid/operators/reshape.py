"""Pivot and unpivot between wide (one column per year) and long (one row per year) formats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def year_columns(years: Iterable[int]) -> list[str]:
    """Return the year column names of a wide table: `y2018`, `y2019`, ..."""
    return [f"y{year}" for year in years]


def unpivot_years(
    wide_df: DataFrame,
    years: Sequence[int],
    array_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot the year columns into a string `year` and its `raw_cell`, keeping nulls.

    `array_aliases` maps array columns with one element per year to their output column names.
    """
    year_cols, array_aliases = year_columns(years), array_aliases or {}
    id_cols = [
        column
        for column in wide_df.columns
        if column not in (*year_cols, *array_aliases)
    ]
    stack_args = [
        ", ".join(
            [
                f"'{year}'",
                year_col,
                *(f"{array_col}[{index}]" for array_col in array_aliases),
            ]
        )
        for index, (year, year_col) in enumerate(zip(years, year_cols))
    ]
    output_cols = ", ".join(["year", "raw_cell", *array_aliases.values()])
    return wide_df.selectExpr(
        *id_cols, f"stack({len(years)}, {', '.join(stack_args)}) AS ({output_cols})"
    )


def pivot_years(
    long_df: DataFrame, keys: Sequence[str], years: Sequence[int], agg_expr: Column
) -> DataFrame:
    """Pivot to one row per key that occurs in `years`, with `agg_expr` computed for each year."""
    pivoted = (
        long_df.where(col("year").isin(*years))
        .groupBy(*keys)
        .pivot("year", list(years))
    )
    return pivoted.agg(agg_expr).toDF(*keys, *year_columns(years))
