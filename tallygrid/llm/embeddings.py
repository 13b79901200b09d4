"""Group near-duplicate embeddings by exact cosine similarity search with cover trees.

The upper levels of each label's tree are built on Spark. A *cell* with too many points is
partitioned around a set of centres, and candidate cell pairs are expanded to their children unless
their covering radii prune them. One task builds the lower levels of each leaf cell. The cells of a
subtree of bounded size form a *bundle*, and one task traverses the remaining pairs between two
bundles, so that a tree is not shuffled once per partner. The task returns link counts and a
spanning forest rather than the matching pairs.

Pruning requires clustered data. For vectors spread uniformly over many dimensions nothing is
pruned, and the work is quadratic in a label's size, although task size remains bounded.
"""

import io
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallygrid.llm import arrays
from tallygrid.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    split_node,
    find_similar_node_pairs,
)
from tallygrid.llm.frames import keeps_only_result, assign_component_ids, stage
from tallygrid.operators.joins import lookup_join

_MAX_CHILDREN = 16
_CENTRE_CANDIDATES = 64
_FULL_CELLS_PER_BUNDLE = 8


@keeps_only_result
def embedding_groups(
    embeddings: DataFrame, min_cosine: float = 0.98, cell_points: int = 2048
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (its component's smallest id) and `kept` per row.

    Two rows are linked if they have the same `label` and vector length, and the cosine similarity
    of their `embedding`s, in double precision, is at least `min_cosine`. A row has no links and is
    kept if its id, label or vector is null, or if the vector is empty, zero, or has a null or
    non-finite element. Duplicate rows are linked like any others. Other columns are ignored.
    `cell_points` limits the number of distinct vectors per tree and does not affect the result.
    """
    vectors = stage(_normalize_embeddings(embeddings))
    points = stage(
        vectors.where("cell IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            first("cell").alias("cell"),
            first("unit").alias("unit"),
        )
        .withColumn("point", monotonically_increasing_id())
    )
    assigned_points, cell_pairs = _split_cells(
        points.drop("content"), cosine_to_distance(min_cosine), cell_points
    )
    trees = stage(
        assigned_points.groupBy("cell").applyInArrow(
            _build_serialized_tree, "cell string, tree binary"
        )
    )
    links = stage(
        _assign_cells_to_bundles(cell_pairs)
        .join(trees.hint("merge"), "cell")
        .groupBy("bundles")
        .applyInArrow(
            lambda cells: _traverse_cell_pairs(cells, min_cosine),
            "point bigint, links bigint, a bigint, b bigint",
        )
    )

    link_counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    counts_by_content = lookup_join(
        points, link_counts, ["point"], balanced=True
    ).selectExpr(
        "content", "vec_id AS original", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    rows = stage(
        lookup_join(vectors.select("vec_id", "content"), counts_by_content, ["content"])
    )
    edges = links.select("a", "b").union(rows.select("vec_id", "original"))
    components = assign_component_ids(edges).withColumnRenamed("node", "vec_id")
    return lookup_join(rows, components, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each row's L2-normalized `unit` vector, root `cell` and `content` deduplication key.

    `cell` and `content` are null for invalid rows, and `unit` is null for invalid vectors.
    """

    def normalize(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        offsets = arrays.lengths_to_offsets(lengths)
        max_abs = np.zeros(len(column))
        with np.errstate(all="ignore"):
            np.maximum.at(
                max_abs, arrays.offsets_to_row_indices(offsets), np.abs(values)
            )
            # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
            values = np.ldexp(values, -np.frexp(max_abs)[1].repeat(lengths))
            values = (
                values / np.sqrt(arrays.row_sums(values**2, offsets)).repeat(lengths)
                + 0.0
            )
        invalid_mask = pa.array(~np.isfinite(max_abs) | (max_abs == 0))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=invalid_mask
        )

    unit_vector = arrow_udf(normalize, "array<double>")(
        col("embedding").cast("array<double>")
    )
    is_valid = expr("vec_id IS NOT NULL AND label IS NOT NULL AND unit IS NOT NULL")
    cell = to_json(struct("label", size("unit").alias("length")))
    content_key = struct(
        *(xxhash64(lit(salt), cell, "unit").alias(salt) for salt in "ab")
    )
    return embeddings.select(
        col("vec_id").cast("bigint"), "label", unit_vector.alias("unit")
    ).select(
        "vec_id",
        "unit",
        when(is_valid, cell).alias("cell"),
        when(is_valid, content_key).alias("content"),
    )


def _split_cells(
    points: DataFrame, max_distance: float, cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points in cells of bounded size, and the candidate pairs (`a`, `b`, `bundles`)."""
    own_bundle = when(col("count") <= _FULL_CELLS_PER_BUNDLE * cell_points, col("cell"))
    cells = stage(points.groupBy("cell").count().withColumn("bundle", own_bundle))
    pairs = cells.selectExpr(
        "cell AS a", "cell AS b", "array(bundle, bundle) AS bundles"
    )
    for level in count():
        if cells.where(col("count") > cell_points).isEmpty():
            return points, pairs
        child_centres = stage(_select_child_centres(points, cells, cell_points, level))
        nearest = array_min(transform("centres", partial(_child_sort_key, level)))
        points = stage(
            lookup_join(points, child_centres, ["cell"])
            .withColumn("nearest", nearest)
            .selectExpr(
                "point",
                "vec_id",
                "copies",
                "unit",
                "concat_ws('/', cell, nearest.child) AS cell",
                "nearest.distance",
            )
        )
        children = (
            child_centres.join(cells.select("cell", "bundle"), "cell")
            .selectExpr(
                "cell AS parent", "bundle", "posexplode(centres) AS (child, centre)"
            )
            .withColumn("cell", concat_ws("/", "parent", "child"))
        )
        cell_stats = points.groupBy("cell").agg(
            expr("count(*) AS count"), expr("max(distance) AS radius")
        )
        cells = cell_stats.join(children, "cell")
        cells = stage(cells.withColumn("bundle", coalesce("bundle", own_bundle)))
        pairs = stage(_build_child_pairs(pairs, cells, max_distance))


def _child_sort_key(level: int, centre: Column, child: Column) -> Column:
    distance = _euclidean_distance(centre, col("unit")).alias("distance")
    return struct(distance, xxhash64("point", child, lit(level)), child.alias("child"))


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _select_child_centres(
    points: DataFrame, cells: DataFrame, cell_points: int, level: int
) -> DataFrame:
    """Select the `centres` of each cell's children from a sample of its points.

    Radii are computed over all points afterwards, so the choice of centres cannot drop a link.
    """

    def select_centres(candidates: pa.Table) -> pa.Table:
        vectors = _to_matrix(candidates.sort_by("draw")["unit"])
        children = split_node(vectors)[1][: candidates["wanted"][0].as_py()]
        centres = [vectors[child[0]].tolist() for child in children]
        return pa.table({"cell": candidates["cell"][:1], "centres": [centres]})

    fanout_sql = f"least(ceil(2 * count / {cell_points}), {_MAX_CHILDREN})"
    child_counts = cells.selectExpr(
        "cell", f"IF(count > {cell_points}, {fanout_sql}, 1) AS wanted"
    )
    sample_bucket = pmod(xxhash64("unit", lit(level)), lit(_CENTRE_CANDIDATES)).alias(
        "draw"
    )
    return (
        points.groupBy("cell", sample_bucket)
        .agg(min_by("unit", xxhash64("unit")).alias("unit"))
        .join(child_counts, "cell")
        .groupBy("cell")
        .applyInArrow(select_centres, "cell string, centres array<array<double>>")
    )


def _build_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    bounding_balls = cells.select(
        "parent", struct("cell", "centre", "radius", "bundle")
    )
    centre_distance = _euclidean_distance(col("left.centre"), col("right.centre"))
    return (
        pairs.join(bounding_balls.toDF("a", "left"), "a")
        .join(bounding_balls.toDF("b", "right"), "b")
        .where("a != b OR left.cell <= right.cell")
        .where(
            centre_distance
            <= col("left.radius")
            + col("right.radius")
            + float(max_distance + DISTANCE_TOLERANCE)
        )
        .selectExpr(
            "left.cell AS a",
            "right.cell AS b",
            "array(left.bundle, right.bundle) AS bundles",
        )
    )


def _assign_cells_to_bundles(pairs: DataFrame) -> DataFrame:
    """Return each `cell` needed by a pair of `bundles`, with the `partners` to compare it to."""
    endpoints = pairs.selectExpr(
        "bundles", "stack(2, a, b, b, NULL) AS (cell, partner)"
    )
    return endpoints.groupBy("bundles", "cell").agg(
        collect_list("partner").alias("partners")
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return arrays.from_list_array(vectors)[0].reshape(len(vectors), -1)


def _build_serialized_tree(cell: pa.Table) -> pa.Table:
    tree, order = CoverTree.build(_to_matrix(cell["unit"]))
    rows = np.stack(
        [cell[name].to_numpy()[order] for name in ("point", "vec_id", "copies")]
    )
    np.savez(buffer := io.BytesIO(), rows=rows, **vars(tree))
    return pa.table({"cell": cell["cell"][:1], "tree": [buffer.getvalue()]})


def _deserialize_tree(serialized: bytes) -> tuple[CoverTree, np.ndarray]:
    fields = dict(np.load(io.BytesIO(serialized)))
    rows = fields.pop("rows")
    return CoverTree(**fields), rows


def _traverse_cell_pairs(cells: pa.Table, min_cosine: float) -> pa.Table:
    """Return a link count and one spanning edge for each linked point in each pair of cells."""
    cell_records, batches = cells.to_pylist(), []
    trees = {cell["cell"]: _deserialize_tree(cell["tree"]) for cell in cell_records}
    for a, b in (
        (cell["cell"], partner) for cell in cell_records for partner in cell["partners"]
    ):
        (left, left_rows), (right, right_rows) = trees[a], trees[b]
        left_nodes, right_nodes = map(
            np.concatenate, zip(*find_similar_node_pairs(left, right, min_cosine))
        )
        left_ranges = np.stack([left.starts[left_nodes], left.stops[left_nodes]])
        right_ranges = np.stack([right.starts[right_nodes], right.stops[right_nodes]])
        if a == b:
            batches.append(_summarize_links(left_rows, left_ranges, right_ranges))
        else:
            right_ranges += len(left.points)
            rows = np.hstack([left_rows, right_rows])
            batches.append(
                _summarize_links(
                    rows,
                    np.hstack([left_ranges, right_ranges]),
                    np.hstack([right_ranges, left_ranges]),
                )
            )
    return pa.Table.from_batches(batches)


def _summarize_links(
    rows: np.ndarray, src_ranges: np.ndarray, dst_ranges: np.ndarray
) -> pa.RecordBatch:
    """Compute link counts and a spanning forest from pairs of point ranges.

    Every point in a source range is linked to every point in the corresponding destination range.
    """
    point, vec_id, copies = rows

    def add_to_ranges(
        starts: np.ndarray, stops: np.ndarray, values: np.ndarray | int
    ) -> np.ndarray:
        deltas = np.zeros(len(point) + 1, np.int64)
        np.add.at(deltas, starts, values)
        np.subtract.at(deltas, stops, values)
        return deltas.cumsum()[:-1]

    row_offsets = arrays.lengths_to_offsets(copies)
    link_counts = add_to_ranges(
        *src_ranges, row_offsets[dst_ranges[1]] - row_offsets[dst_ranges[0]]
    )
    link_counts -= copies * add_to_ranges(
        *src_ranges[:, src_ranges[0] == dst_ranges[0]], 1
    )
    connected_to_next = np.flatnonzero(
        add_to_ranges(src_ranges[0], src_ranges[1] - 1, 1)
    )
    roots = arrays.union_find(
        len(point),
        np.append(src_ranges[0], connected_to_next),
        np.append(dst_ranges[0], connected_to_next + 1),
    )
    summary = pa.record_batch(
        {"point": point, "links": link_counts, "a": vec_id, "b": vec_id[roots]}
    )
    return summary.filter(link_counts > 0)
