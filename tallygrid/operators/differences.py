"""Compare two stored tables exactly on all columns, counting duplicates, with nulls as equal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallygrid.functions.keys import quoted
from tallygrid.operators.folding import to_bitmap_rows
from tallygrid.operators.sizing import compute_task_count


def count_differences(first: DataFrame, second: DataFrame) -> int:
    """Count the rows in the symmetric difference of two tables, including duplicates.

    Rows are assumed to be mostly distinct, so they are repartitioned before aggregation.
    """
    union_df = _union_with_side_flag(first, second)
    columns = [quoted(name) for name in first.columns]
    repartitioned_df = union_df.repartition(
        compute_task_count(union_df.sparkSession, union_df.count()), *columns
    )
    count_diff_df = repartitioned_df.groupBy(*columns).agg(
        expr("sum(IF(_is_first, 1, -1)) AS _surplus")
    )
    return count_diff_df.selectExpr("coalesce(sum(abs(_surplus)), 0)").first()[0]


def count_grid_differences(first: DataFrame, second: DataFrame, column: str) -> int:
    """Compute `count_differences` for tables where many rows differ only in the integer `column`.

    Compares such rows as bitmaps, and falls back to a row-by-row comparison only if the bitmaps do
    not prove the tables equal.
    """
    bitmap_df = to_bitmap_rows(_union_with_side_flag(first, second), column)
    blocks_df = bitmap_df.groupBy(
        *map(quoted, bitmap_df.drop("_bits", "_is_first").columns)
    ).agg(
        expr("bit_or(IF(_is_first, _bits, 0)) AS _in_first"),
        expr("bit_or(IF(_is_first, 0, _bits)) AS _in_second"),
        expr("count(*) AS _rows"),
    )
    is_equal = "_in_first <=> _in_second AND _rows <=> 2 * bit_count(_in_first)"
    return (
        count_differences(first, second)
        if blocks_df.where(f"NOT ({is_equal})").count()
        else 0
    )


def _union_with_side_flag(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.withColumn("_is_first", lit(True)).unionByName(
        second.withColumn("_is_first", lit(False))
    )
