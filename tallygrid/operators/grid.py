"""Build a dense grid by cross joining rows with low-cardinality axes, such as indicator or year."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, lit, pmod, struct

from tallygrid.functions.keys import quoted
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.sizing import is_small

MEMBERS_PER_BLOCK = 10_000


def cross_join_axis(
    df: DataFrame,
    axis_df: DataFrame,
    members_per_block: int = MEMBERS_PER_BLOCK,
    where: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Cross join `df` with the members (rows) of `axis_df`.

    A small axis is collected into one array that each task explodes locally, so the grid is never
    shuffled. A larger axis is hashed into blocks of bounded size and joined on the block id.
    `where` filters each row's members before they are exploded.
    """
    members = collect_list(struct("*")).alias("_members")
    if is_small(axis_df):
        packed_df = df.withColumn("_members", axis_df.agg(members).scalar())
    else:
        block_count = max(1, math.ceil(axis_df.count() / members_per_block))
        block_id = pmod(F.hash(*map(quoted, axis_df.columns)), lit(block_count)).alias(
            "_block"
        )
        replicated_df = df.withColumn(
            "_block", expr(f"explode(sequence(0, {block_count - 1}))")
        )
        packed_df = lookup_join(
            replicated_df, axis_df.groupBy(block_id).agg(members), ["_block"], "inner"
        )
    selected_members = F.filter("_members", where) if where else col("_members")
    return packed_df.select(*map(quoted, df.columns), inline(selected_members))
