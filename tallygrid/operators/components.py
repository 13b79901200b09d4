"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass maps every node to the lowest-hash node in its neighbourhood. This shrinks both chains and
stars by a constant factor, so the number of passes is logarithmic regardless of graph diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallygrid.operators.joins import lookup_join
from tallygrid.sources.scratch import materialize

# With a fixed seed, any star contracts in two passes. Reseeding on every pass would only halve it.
_PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `leader`) for each node that has an edge to another node.

    `edges` has bigint columns `a` and `b`. `leader` is the representative node of the component,
    so two nodes are connected exactly when they have the same leader.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(contractions) // _PASSES_PER_HASH)
        )
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
        )
        contractions.append(leaders)

    leaders = contractions.pop()
    for contraction in reversed(contractions):
        leaders = materialize(_replace_with_leaders(contraction, "leader", leaders))
    return leaders


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_candidate("a"), build_candidate("b")).alias("candidate"),
    )
    return candidates_df.groupBy("node").agg(
        min_by("candidate.node", "candidate.draw").alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(
        df, leaders.selectExpr(f"node AS {column}", "leader AS _leader"), [column]
    )
    return joined_df.withColumn(column, coalesce("_leader", column)).select(*df.columns)
