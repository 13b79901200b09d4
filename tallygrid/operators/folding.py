"""Pack rows that differ only in one integer column into bitmap rows to reduce shuffle size.

A bitmap row replaces that column with `_block`, which identifies a range of 32 consecutive values,
and `_bits`, which has a bit set for each value present. The column must not be null; other columns
may be.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from tallygrid.operators.joins import lookup_join
from tallygrid.sources.scratch import materialize

# Bitmap rows sorted by these columns unpack in order of the packed column.
BITMAP_SORT_COLUMNS = ("_block", "_bits")


def to_bitmap_rows(df: DataFrame, column: str) -> DataFrame:
    """Convert each row to a single-bit bitmap row, without merging."""
    return df.selectExpr(
        "*",
        f"shiftright({column}, 5) AS _block",
        f"shiftleft(1L, int({column} & 31)) AS _bits",
    ).drop(column)


def pack_bitmaps(df: DataFrame, column: str, where: Column) -> DataFrame:
    """Convert all rows to bitmap rows and merge those matching `where`, which must not be null.

    A bitmap cannot represent duplicates, so blocks containing a duplicate value are left unmerged.
    """
    single_bit_df = to_bitmap_rows(df.where(where), column)
    keys = [*df.drop(column).columns, "_block"]
    merged_df = materialize(
        single_bit_df.groupBy(*keys)
        .agg(expr("bit_or(_bits) AS _bits"), expr("count(*) AS _rows"))
        .selectExpr(*keys, "_bits", "_rows > bit_count(_bits) AS _has_repeats")
    )
    packed_df = merged_df.where("NOT _has_repeats").drop("_has_repeats")
    duplicate_blocks_df = merged_df.where("_has_repeats").select(
        struct(*keys).alias("_group")
    )
    if not duplicate_blocks_df.isEmpty():
        unmerged_df = lookup_join(
            single_bit_df.withColumn("_group", struct(*keys)),
            duplicate_blocks_df,
            ["_group"],
            "semi",
        )
        packed_df = packed_df.unionByName(unmerged_df.drop("_group"))
    return to_bitmap_rows(df.where(~where), column).unionByName(packed_df)


def unpack_bitmaps(packed_df: DataFrame, column: str) -> DataFrame:
    """Expand bitmap rows back into the original rows."""
    return (
        packed_df.withColumn("_bit", expr("explode(sequence(0, int(log2(_bits)) + 1))"))
        .where("bit_get(_bits, _bit) = 1")
        .withColumn(column, expr("shiftleft(_block, 5) + _bit"))
        .drop(*BITMAP_SORT_COLUMNS, "_bit")
    )
