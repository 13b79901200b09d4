"""Cluster near-duplicate documents by word shingle similarity, using SuperMinHash (Ertl, 2017).

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH banding
of their signatures. Candidates are verified against the full shingle sets in bounded-size batches,
and union-find reduces each batch to at most one edge per document, so a cluster is never expanded
into all of its pairs:

1. Each document is batched with the first document in each of its buckets. This connects a cluster
   of near duplicates at a cost linear in its size.
2. Buckets that still span multiple components are compared block by block, skipping pairs within
   the largest component and documents that provably cannot match another component.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallygrid.llm import arrays
from tallygrid.llm.frames import (
    pack_and_lookup,
    keeps_only_result,
    assign_component_ids,
    stage,
    unpack_row,
)
from tallygrid.llm.texts import Texts, iter_row_chunks
from tallygrid.operators.components import connected_components
from tallygrid.operators.joins import lookup_join

# Per-document overhead, in shingles, used when sizing blocks. Bounds the documents per block.
_DOCUMENT_WEIGHT = 1024
_MATRIX_CELLS = 2**22
_EMPTY_SLOT = np.iinfo(np.uint64).max

_SHINGLE_SETS_SCHEMA = "doc_id bigint, digest binary, shingles array<bigint>"
_SKETCHES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two sets of `shingle_words`-word shingles match if their Jaccard similarity is at least
    `percent` percent. Signatures have `slots` values. Bands are as long as possible while keeping
    the false negative rate for a pair at the threshold at or below `miss_rate`. `block_shingles`
    sets the size of the blocks a task compares and does not affect which buckets are searched.
    """

    shingle_words: int = 5
    percent: int = 80
    slots: int = 128
    miss_rate: float = 1e-6
    block_shingles: int = 2**19

    @property
    def band_rows(self) -> int:
        def false_negative_rate(rows_per_band: int) -> float:
            return (1 - (self.percent / 100) ** rows_per_band) ** (
                self.slots // rows_per_band
            )

        return max(
            (
                r
                for r in range(1, self.slots + 1)
                if false_negative_rate(r) <= self.miss_rate
            ),
            default=1,
        )

    def blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_shingles)


@keeps_only_result
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component. Text is split on ASCII
    whitespace, and only A-Z are lowercased. Text shorter than one shingle forms a single shingle.
    Rows with no words, null text or a null id match nothing and are kept. Rows that share an id
    are treated as one document with the union of their matches. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = stage(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCHES_SCHEMA)
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("n_shingles").alias("n_shingles"),
        first("buckets").alias("buckets"),
    )
    representatives = stage(representatives)
    duplicate_digests = representatives.where("copies > 1").select(
        "digest", col("doc_id").alias("b")
    )
    exact_edges = lookup_join(
        valid_sketches.selectExpr("digest", "doc_id AS a"),
        duplicate_digests,
        ["digest"],
        "inner",
    )

    edges = _find_duplicate_edges(texts, representatives, similarity).unionByName(
        exact_edges.drop("digest")
    )
    components = assign_component_ids(edges).withColumnRenamed("node", "doc_id")
    return (
        lookup_join(sketches.select("doc_id", "n_shingles"), components, ["doc_id"])
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", expr("component_id <=> doc_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group in `near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by the smallest text. All rows with a
    null id are kept.
    """
    groups = near_duplicate_groups(documents, similarity).where("doc_id IS NOT NULL")
    duplicate_ids = stage(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    unique_rows = pack_and_lookup(documents, col("doc_id"), duplicate_ids, "anti")
    if duplicate_ids.where("kept").isEmpty():
        return unpack_row(unique_rows)
    shared_id_rows = pack_and_lookup(
        documents, col("doc_id"), duplicate_ids.where("kept"), "semi"
    )
    first_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
    return unpack_row(
        unique_rows.union(shared_id_rows.groupBy("doc_id").agg(first_row))
    )


def build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets."""
    words = texts.lowered().words()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.insert(words.hashes(), words.bounds[1:].repeat(shingle_words - 1), 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    shingles = arrays.hash_windows(padded, shingle_words)[
        arrays.concat_ranges(starts, shingle_counts)
    ]

    offsets = arrays.lengths_to_offsets(shingle_counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[arrays.find_run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]


def superminhash(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one SuperMinHash signature per set.

    Each element seeds its own permutation of the slots and generates the value `rank + fraction`
    for the slot at each rank; each slot keeps its minimum. Ranks are processed in order, vectorized
    over all elements. A set stops early once all its slots are filled, since a higher rank cannot
    produce a smaller value.
    """
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT)
    set_indices = arrays.offsets_to_row_indices(offsets)
    seeds = arrays.mix64(elements)
    swaps = np.empty((0, len(elements)), np.uint16)
    for rank in range(num_slots):
        if not len(set_indices):
            break
        random_bits = arrays.mix64(seeds)
        swap = (rank + ((random_bits >> 32) * (num_slots - rank) >> 32)).astype(
            np.uint16
        )
        # Undo the earlier Fisher-Yates swaps to find which slot is now at the swap position.
        slot = swap.copy()
        for prev_rank in reversed(range(rank)):
            slot[slot == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            signatures.ravel(),
            set_indices * num_slots + slot,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        active = np.flatnonzero((signatures.max(axis=1) == _EMPTY_SLOT)[set_indices])
        set_indices = set_indices[active]
        seeds = seeds[active] + arrays.GOLDEN_GAMMA
        swaps = np.vstack([swaps, swap]).take(active, axis=1)
    return signatures


def _find_duplicate_edges(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all verified matches."""
    doc_buckets = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    members = stage(
        lookup_join(doc_buckets, stage(buckets.where("size > 1")), ["bucket"], "inner")
    )
    shingle_sets = stage(
        lookup_join(texts, members, ["doc_id"], "semi")
        .mapInArrow(partial(_shingle_batches, similarity), _SHINGLE_SETS_SCHEMA)
        .dropDuplicates(["doc_id", "digest"])
        .drop("digest")
    )

    initial_edges = _verify_candidates(
        _batch_with_first_member(members, similarity), shingle_sets, similarity
    )
    components = connected_components(initial_edges)
    member_components = lookup_join(
        members.where("size > 2"),
        components.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
    ).select(
        "bucket", "doc_id", "n_shingles", expr("coalesce(leader, doc_id) AS component")
    )
    unresolved = _filter_unresolved_members(
        stage(member_components), shingle_sets, similarity
    )
    remaining_edges = _verify_candidates(
        _build_block_pair_batches(unresolved), shingle_sets, similarity
    )
    return components.selectExpr("node AS a", "leader AS b").union(remaining_edges)


def _batch_with_first_member(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = stage(
        members.where("doc_id != first")
        .select("first", "doc_id", "n_shingles")
        .distinct()
    )
    block_counts = pairs.groupBy("first").agg(
        similarity.blocks(_total_weight()).alias("blocks")
    )
    return (
        lookup_join(pairs, block_counts, ["first"])
        .groupBy("first", expr("pmod(xxhash64(doc_id), blocks)"))
        .agg(array_append(collect_set("doc_id"), col("first")).alias("batch"))
    )


def _find_multi_component_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket block counts."""
    component_weights = members.groupBy("bucket", "component").agg(
        _total_weight().alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        similarity.blocks(F.sum("weight")).alias("blocks"),
        similarity.blocks(F.max("weight")).alias("largest_blocks"),
        similarity.blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    return stage(
        lookup_join(members, buckets.where("other_blocks > 0"), ["bucket"], "inner")
    )


def _filter_unresolved_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another component in their bucket.

    A widely quoted passage creates large buckets of unrelated documents. These can be pruned,
    because a match requires `percent` of a document's shingles to occur in other components.
    """
    candidates = _find_multi_component_buckets(members, similarity)
    large_buckets = candidates.where("blocks > 1")
    if large_buckets.isEmpty():
        return candidates
    components = large_buckets.select("doc_id", "component").distinct()
    shingles = stage(
        lookup_join(shingle_sets, components, ["doc_id"], "inner")
    ).selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    eligible_docs = (
        lookup_join(shingles, shingle_flags.where("crosses"), ["shingle"], "semi")
        .groupBy("doc_id", "size")
        .count()
        .where(f"100 * count >= {similarity.percent}L * size")
    )
    eligible_members = lookup_join(
        large_buckets, stage(eligible_docs), ["doc_id"], "semi"
    )
    return _find_multi_component_buckets(
        candidates.where("blocks = 1").unionByName(eligible_members)[members.columns],
        similarity,
    )


def _build_block_pair_batches(members: DataFrame) -> DataFrame:
    """Build batches covering every pair in a bucket, except pairs within its largest component."""
    block_pairs = members.selectExpr(
        "bucket",
        "doc_id",
        """IF(component = largest, other_blocks + pmod(xxhash64(doc_id), largest_blocks),
              pmod(xxhash64(doc_id), other_blocks)) AS block""",
        "explode(sequence(0, other_blocks + IF(component = largest, 0, largest_blocks) - 1))",
    )
    return (
        block_pairs.where("block != col")
        .groupBy("bucket", least("block", "col"), greatest("block", "col"))
        .agg(collect_set("doc_id").alias("batch"))
    )


def _verify_candidates(
    batches: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect the exact Jaccard matches within each distinct batch."""
    return stage(
        batches.select(sort_array("batch").alias("batch"))
        .distinct()
        .select(xxhash64("batch").alias("batch_id"), explode("batch").alias("doc_id"))
        .join(shingle_sets.hint("merge"), "doc_id")
        .groupBy("batch_id")
        .applyInArrow(
            lambda batch: _find_spanning_edges(batch, similarity.percent),
            "a bigint, b bigint",
        )
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_slots = similarity.slots
    rows_per_band = similarity.band_rows
    num_bands = num_slots // rows_per_band
    slot_salts = arrays.mix64(np.arange(num_slots, dtype=np.uint64))
    for batch in _shingle_batches(similarity, batches):
        shingles, offsets = arrays.from_list_array(batch["shingles"])
        slot_hashes = arrays.mix64(
            superminhash(shingles.view(np.uint64), offsets, num_slots) ^ slot_salts
        )
        buckets = (
            slot_hashes[:, : num_bands * rows_per_band]
            .reshape(-1, rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": batch["digest"],
                "buckets": arrays.to_list_array(
                    buckets, np.arange(len(offsets)) * num_bands
                ),
            }
        )


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        shingles, offsets = build_shingle_sets(
            Texts.of(batch["text"]), similarity.shingle_words
        )
        digests = [
            hashlib.sha256(doc_shingles).digest()[:16]
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        shingle_sets = arrays.to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": digests, "shingles": shingle_sets}
        )


def _find_spanning_edges(batch: pa.Table, threshold_percent: int) -> pa.Table:
    shingles, offsets = arrays.from_list_array(batch["shingles"])
    sizes = np.diff(offsets)
    intersections = _compute_intersection_sizes(shingles, offsets)
    is_match = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    ids = batch["doc_id"].to_numpy()
    roots = ids[arrays.union_find(len(ids), *np.triu(is_match, 1).nonzero())]
    return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their incidence matrix."""
    num_sets = len(offsets) - 1
    order = shingles.argsort()
    doc_freqs = np.diff(arrays.find_run_offsets(shingles[order]))
    set_indices = arrays.offsets_to_row_indices(offsets)[order][
        (doc_freqs > 1).repeat(doc_freqs)
    ]
    column_offsets = arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((num_sets, num_sets), np.int64)
    chunk_width = _MATRIX_CELLS // num_sets + 1
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk = column_offsets[start : start + chunk_width + 1]
        incidence = np.zeros((num_sets, len(chunk) - 1), np.float32)
        incidence[
            set_indices[chunk[0] : chunk[-1]], arrays.offsets_to_row_indices(chunk)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
