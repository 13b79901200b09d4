"""Remove passages that duplicate earlier text (exact substring deduplication with suffix arrays).

A *window* is a substring of `window_bytes` bytes within one document. A suffix array of the whole
corpus would not fit on one machine, so windows are first partitioned into small buckets called
*lanes*, with identical windows routed to the same lane:

1. Each window selects an *anchor* (a minimizer): a shorter substring chosen by content alone
   (Schleimer, Wilkerson and Aiken, 2003). A window whose anchor is unique in the corpus cannot be
   a duplicate.
2. All occurrences of an anchor are routed to a lane derived from the position of its first
   occurrence. Adjacent anchors usually map to the same lane, so a copied passage stays contiguous.
3. A suffix array per lane sorts identical windows together. All but the earliest are duplicates.

A frequent anchor is split across several lanes, and the windows that remain after deduplicating
those lanes are compared again in another pass, with longer anchors. Hashes are used only for
routing; duplicates are determined by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallygrid.llm import arrays
from tallygrid.llm.frames import (
    pack_and_lookup,
    document_key,
    keeps_only_result,
    stage,
    unpack_row,
)
from tallygrid.llm.suffix_array import build_suffix_arrays
from tallygrid.llm.texts import CHUNK_BYTES, get_bytes_and_offsets, iter_row_chunks
from tallygrid.session import get_default_task_count

_WINDOWS_PER_CHUNK = 2**16
# A `run` packs its first window's offset within the chunk (high bits) and its window count (low bits).
_RUN_BITS = 17
# Anchors that first occur in the same block of this many bytes within a chunk share a lane.
_LANE_BYTES = 1024
_SKEW_SAMPLE = 64

_PASSAGES_SCHEMA = (
    "lane bigint, doc_id bigint, variant bigint, start bigint, text binary"
)
_SEARCH_RESULTS_SCHEMA = (
    "doc_id bigint, variant bigint, start bigint, stop bigint, text binary"
)


def remove_repeated_spans(
    documents: DataFrame, window_bytes: int = 100, lane_copies: int = 64
) -> DataFrame:
    """Add `spans` (the byte ranges from `repeated_spans`) and `kept` (the text without them).

    `kept` is binary because a span may end inside a multi-byte character. Null text is treated as
    empty. All rows and other columns are preserved, except that existing `spans` or `kept` columns
    are overwritten.
    """
    spans = repeated_spans(documents, window_bytes, lane_copies)
    spans_by_document = spans.groupBy("document").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    spans_or_empty = coalesce("spans", array())
    kept_bytes = arrow_udf(_remove_spans, "binary")(
        col("row.text").cast("binary"), spans_or_empty
    )
    return unpack_row(
        pack_and_lookup(documents, document_key(), spans_by_document),
        spans=spans_or_empty,
        kept=kept_bytes,
    )


@keeps_only_result
def repeated_spans(
    documents: DataFrame, window_bytes: int = 100, lane_copies: int = 64
) -> DataFrame:
    """Return (`document`, `start`, `stop`) for each maximal byte range covered by duplicate windows.

    A window is a duplicate if it also occurs in a document with a smaller id, or at a smaller
    offset in the same document. Identical rows count as one document, different texts with the same
    id are ordered by hash, and rows with a null id are ignored. `lane_copies` limits how many
    occurrences of an anchor go into one suffix array; it does not affect the result.
    """
    if window_bytes < 1 or lane_copies < 2:
        raise ValueError("window_bytes must be at least 1 and lane_copies at least 2")
    chunks = _split_into_chunks(documents, window_bytes)
    duplicate_ranges = []
    for slack_bytes in chain([window_bytes * 2 // 3, window_bytes // 6], repeat(0)):
        results = _run_search_pass(
            chunks, _Pass(window_bytes, window_bytes - slack_bytes, lane_copies)
        )
        duplicate_ranges.append(results.where("text IS NULL").drop("text"))
        unresolved = results.where("text IS NOT NULL").drop("stop")
        if unresolved.isEmpty():
            return _merge_ranges(reduce(DataFrame.union, duplicate_ranges))
        chunks = unresolved


def _split_into_chunks(documents: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into overlapping, bounded-size chunks so that each window is in exactly one."""
    eligible_docs = documents.where(
        col("doc_id").isNotNull() & (octet_length("text") >= window_bytes)
    )
    starts = sequence(
        lit(0), octet_length("text") - window_bytes, lit(_WINDOWS_PER_CHUNK)
    )
    return (
        eligible_docs.select(document_key(), col("text").cast("binary"))
        .withColumn("start", explode(starts))
        .selectExpr(
            "document.*",
            "bigint(start) AS start",
            f"substring(text, start + 1, {_WINDOWS_PER_CHUNK + window_bytes - 1}) AS text",
        )
    )


def _run_search_pass(chunks: DataFrame, search_pass: "_Pass") -> DataFrame:
    """Return byte ranges of duplicates (null `text`) and of chunks that need another pass."""
    chunks = chunks.withColumn("piece", xxhash64("doc_id", "variant", "start", "text"))
    routes = stage(
        _salt_hot_anchors(chunks, search_pass)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_pass.assign_lanes, "piece bigint, run bigint, lane bigint")
        .repartition("piece")
        .groupBy("piece")
        .agg(collect_list(struct("run", "lane")).alias("routes"))
    )
    return stage(
        chunks.join(routes.hint("merge"), "piece")
        .mapInArrow(search_pass.cut_passages, _PASSAGES_SCHEMA)
        .repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(search_pass.search_lanes, _SEARCH_RESULTS_SCHEMA)
    )


def _salt_hot_anchors(chunks: DataFrame, search_pass: "_Pass") -> DataFrame:
    """Return window runs with their anchors, salting hot anchors detected in a sample.

    A hot anchor exceeds a quarter of the average rows per task, so the broadcast table holds at
    most four anchors per task.
    """

    def extract_anchors(df: DataFrame) -> DataFrame:
        schema = "anchor bigint, piece bigint, run bigint"
        return df.select("piece", "text").mapInArrow(search_pass.pick_anchors, schema)

    sample_counts = (
        extract_anchors(chunks.where(f"piece % {_SKEW_SAMPLE} = 0"))
        .groupBy("anchor")
        .count()
    )
    sample_counts = stage(sample_counts)
    quarter_task_rows = sample_counts.agg(F.sum("count")).scalar() / (
        4 * get_default_task_count(chunks.sparkSession)
    )
    skew_threshold = greatest(
        quarter_task_rows, lit(8 * search_pass.lane_copies / _SKEW_SAMPLE), lit(8)
    )
    hot_anchors = sample_counts.select(
        "anchor", ceil(col("count") / skew_threshold).alias("ways")
    ).where("ways > 1")
    return (
        extract_anchors(chunks)
        .join(broadcast(hot_anchors), "anchor", "left")
        .selectExpr(
            "anchor ^ coalesce(pmod(piece, ways), 0) AS anchor",
            "piece",
            "run",
            "ways IS NOT NULL AS salted",
        )
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id", "variant").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > coalesce(prev_max_stop, lit(-1)))
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy("doc_id", "variant", "span_no")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .select(struct("doc_id", "variant").alias("document"), "start", "stop")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in text_spans)]
        stops = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:stop] for start, stop in zip(starts, stops))

    rows = zip(texts, spans)
    return pa.array(
        (
            remove_from_text(text.as_py() or b"", text_spans.as_py())
            for text, text_spans in rows
        ),
        pa.binary(),
    )


@dataclass(frozen=True)
class _Pass:
    """Executor-side steps of one search pass. An odd lane id marks anchors split across lanes."""

    window: int
    anchor: int
    lane_copies: int

    def pick_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Select each window's anchor: the leftmost candidate with the smallest prefix hash."""
        num_candidates = self.window - self.anchor + 1
        for batch in iter_row_chunks(batches, CHUNK_BYTES // 4):
            data, offsets = get_bytes_and_offsets(batch["text"])
            minimizers = (
                arrays.sliding_uint64_view(data)
                & arrays.LOW_BYTE_MASKS[min(self.anchor, 8)]
            )
            minimizers = minimizers * arrays.GOLDEN_GAMMA >> 32 << 32 | np.arange(
                len(data), dtype=np.uint64
            )
            num_compared = 1
            while num_compared < num_candidates:
                step = min(num_compared, num_candidates - num_compared)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                num_compared += step

            window_starts = arrays.concat_ranges(
                offsets[:-1], np.diff(offsets) - self.window + 1
            )
            window_anchors = minimizers[window_starts].view(np.int64) & 0xFFFFFFFF
            run_offsets = arrays.find_run_offsets(window_anchors)
            anchor_starts = window_anchors[run_offsets[:-1]]
            run_starts = window_starts[run_offsets[:-1]]
            row_indices = np.searchsorted(offsets, run_starts, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": arrays.hash_spans(
                        data, anchor_starts, anchor_starts + self.anchor
                    ).view(np.int64),
                    "piece": batch["piece"].take(row_indices),
                    "run": (run_starts - offsets[row_indices]) << _RUN_BITS
                    | np.diff(run_offsets),
                }
            )

    def assign_lanes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in arrays.rebatch_by_key(batches, "anchor"):
            columns = np.stack([column.to_numpy() for column in table.columns])
            columns = columns[:, np.lexsort(columns[::-1])]
            # Identical input rows produce identical runs; deduplicate them so they count once.
            is_first = np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))
            anchor, chunk_id, run, salted = columns[:, is_first]

            group_offsets = arrays.find_run_offsets(anchor)
            group_index = arrays.offsets_to_row_indices(group_offsets)
            group_start = group_offsets[group_index]
            group_size = np.diff(group_offsets)[group_index]
            split_index = (np.arange(len(run)) - group_start) // self.lane_copies
            block_index = (run[group_start] >> _RUN_BITS) // _LANE_BYTES
            lane = arrays.mix64(
                (
                    chunk_id[group_start]
                    + split_index * _WINDOWS_PER_CHUNK
                    + block_index
                ).view(np.uint64)
            )
            lane = lane.view(np.int64) << 1 | salted | (group_size > self.lane_copies)
            is_candidate = group_size + salted > 1
            yield pa.record_batch({"piece": chunk_id, "run": run, "lane": lane}).filter(
                is_candidate
            )

    def cut_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge adjacent runs routed to the same lane and extract their bytes."""
        for batch in iter_row_chunks(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            run, lane = (
                field.to_numpy() for field in batch["routes"].flatten().flatten()
            )
            row_indices = np.arange(len(batch)).repeat(batch["routes"].value_lengths())
            starts = offsets[row_indices] + (run >> _RUN_BITS)
            order = starts.argsort()
            row_indices = row_indices[order]
            starts = starts[order]
            lane = lane[order]
            stops = starts + run[order] % 2**_RUN_BITS
            breaks = np.flatnonzero(
                (lane[1:] != lane[:-1]) | (starts[1:] != stops[:-1])
            )
            first_runs = np.append(0, breaks + 1)
            last_runs = np.append(breaks, len(lane) - 1)
            starts = starts[first_runs]
            stops = stops[last_runs] + self.window - 1
            locations = _locate_positions(batch, offsets, starts)
            text = _slice_to_binary_array(data, starts, stops)
            yield pa.record_batch({"lane": lane[first_runs], **locations, "text": text})

    def search_lanes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in arrays.rebatch_by_key(batches, "lane"):
            lane_offsets = arrays.find_run_offsets(table["lane"].to_numpy())
            for start, stop in arrays.iter_chunk_ranges(
                get_bytes_and_offsets(table["text"])[1][lane_offsets], CHUNK_BYTES
            ):
                yield from self._search(table[lane_offsets[start] : lane_offsets[stop]])

    def _search(self, passages: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = get_bytes_and_offsets(passages["text"])
        lane, doc_id, variant, start = (
            column.to_numpy() for column in passages.columns[:4]
        )
        doc_rank = np.unique(
            np.column_stack([doc_id, variant]), axis=0, return_inverse=True
        )[1]
        window_counts = np.diff(offsets) - self.window + 1
        # Corpus-order sort key for each position that starts a window; -1 elsewhere.
        sort_key = np.full(len(data), -1)
        sort_key[arrays.concat_ranges(offsets[:-1], window_counts)] = (
            arrays.concat_ranges(doc_rank.ravel() << 32 | start, window_counts)
        )

        suffixes = build_suffix_arrays(data, offsets[arrays.find_run_offsets(lane)])
        window_starts = suffixes[sort_key[suffixes] >= 0]
        group_offsets = arrays.find_run_offsets(
            self._differs_from_previous(data, window_starts).cumsum()
        )
        earliest_key = np.minimum.reduceat(
            sort_key[window_starts], group_offsets[:-1]
        ).repeat(np.diff(group_offsets))
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[window_starts] = sort_key[window_starts] > earliest_key
        is_unresolved = (
            (lane % 2 == 1).repeat(np.diff(offsets)) & (sort_key >= 0) & ~is_duplicate
        )

        for mask in (is_duplicate, is_unresolved):
            starts, stops = _get_covered_ranges(mask, offsets, self.window)
            locations = _locate_positions(passages, offsets, starts)
            null_text = pa.nulls(len(starts), pa.binary())
            yield pa.record_batch(
                {
                    **locations,
                    "stop": locations["start"] + stops - starts,
                    "text": (
                        null_text
                        if mask is is_duplicate
                        else _slice_to_binary_array(data, starts, stops)
                    ),
                }
            )

    def _differs_from_previous(
        self, data: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        windows = sliding_window_view(data, self.window).view(f"S{self.window}")[:, 0]
        differs = np.ones(len(window_starts), bool)
        step = CHUNK_BYTES // self.window + 1
        for start in range(0, len(window_starts), step):
            chunk = windows[window_starts[start : start + step + 1]]
            differs[start + 1 : start + step + 1] = chunk[1:] != chunk[:-1]
        return differs


def _get_covered_ranges(
    mask: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges covered by runs of windows set in `mask`, split at passage boundaries."""
    positions = np.flatnonzero(mask)
    passage_indices = np.searchsorted(offsets, positions, "right")
    run_offsets = arrays.find_run_offsets(
        positions - np.arange(len(positions)) + passage_indices
    )
    return positions[run_offsets[:-1]], positions[run_offsets[1:] - 1] + window_bytes


def _locate_positions(
    batch: pa.Table | pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    """Map positions in the batch's text buffer to document keys and in-document byte offsets."""
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    locations = {
        name: batch[name].to_numpy()[row_indices]
        for name in ("doc_id", "variant", "start")
    }
    locations["start"] += positions - offsets[row_indices]
    return locations


def _slice_to_binary_array(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    lengths = stops - starts
    buffers = (
        arrays.lengths_to_offsets(lengths).astype(np.int32),
        data[arrays.concat_ranges(starts, lengths)],
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
