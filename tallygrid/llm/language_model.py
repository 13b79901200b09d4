"""Score texts with a self-attention language model that is trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words followed by one end-of-text token. Word counts over
all training texts give a unigram baseline and the subword frequencies, which determine the
network's output tree and its initialization. Each worker then trains a replica of the network on
its own windows, and the updates are averaged after each epoch (McDonald, Hall and Mann, 2010).

Only a bounded list of the most frequent words is shipped with the tasks. Other words are tokenized
on the fly and get their counts from a join, so the list's size does not affect scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallygrid.llm import arrays
from tallygrid.llm.attention import (
    Architecture,
    CodeTree,
    AttentionNetwork,
    ContextWindows,
    build_context_windows,
)
from tallygrid.llm.frames import keeps_only_result, stage
from tallygrid.llm.subwords import SubwordTokenizer, read_ranks
from tallygrid.llm.texts import (
    CHUNK_BYTES,
    Texts,
    TokenSpans,
    get_bytes_and_offsets,
    iter_row_chunks,
)
from tallygrid.operators.joins import shuffle_lookup_join
from tallygrid.session import get_compression_codec, get_default_task_count

_COUNTED_BYTES_PER_FLUSH = 24 * 2**20
_BUCKETS_PER_TASK = 16
_UNSEEN_SUBWORD_COUNT = 0.05
_LEARNING_RATE = 0.15
# A task sums its workers' updates, each of which can be as large as the network. It holds the
# windows of fewer than twice this many workers.
_WORKERS_PER_TASK = 16
# Number of workers whose gradient steps are batched. Each still trains only on its own windows.
_WORKERS_PER_STEP = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each of the `epochs` takes gradient steps on every window of every text.

    Each worker gets about `windows_per_worker` windows, and at most `common_words` words are
    shipped with the tasks.
    """

    epochs: int = 2
    windows_per_worker: int = 10_000
    common_words: int = 2**19
    shape: Architecture = Architecture()


@dataclass(frozen=True)
class Lexicon:
    """The subword ranks, plus the hashes, counts and subwords of the common words."""

    ranks: dict[bytes, int]
    hashes: pd.Index
    counts: np.ndarray
    subwords: pa.Array

    def encode(
        self, batches: Iterator[pa.RecordBatch], shape: Architecture
    ) -> Iterator[
        tuple[pa.RecordBatch, TokenSpans, np.ndarray, pa.Array, ContextWindows]
    ]:
        """Yield (rows, words, lexicon indices, out-of-vocabulary words, context windows) per chunk.

        Out-of-vocabulary (OOV) words have lexicon index -1 and are yielded as strings.
        """
        tokenizer = SubwordTokenizer(self.ranks)
        unit = np.min_scalar_type(len(self.ranks))
        for rows in iter_row_chunks(batches, CHUNK_BYTES // 2):
            words = Texts.of(rows["text"]).lowered().words()
            lexicon_indices = self.hashes.get_indexer(_hash_words(words))
            oov_positions = np.flatnonzero(lexicon_indices < 0)
            oov_words = replace(
                words,
                starts=words.starts[oov_positions],
                stops=words.stops[oov_positions],
            )
            oov_words = oov_words.strings(np.arange(len(oov_positions)))
            oov_encoded = oov_words.dictionary_encode()
            oov_subwords = _pack_subwords(*tokenizer(oov_encoded.dictionary), unit)

            word_indices = lexicon_indices.copy()
            word_indices[oov_positions] = (
                len(self.counts) + oov_encoded.indices.to_numpy()
            )
            data, offsets = get_bytes_and_offsets(
                pa.concat_arrays([self.subwords, oov_subwords]).take(word_indices)
            )
            text_offsets = offsets[words.bounds] // unit.itemsize
            windows = build_context_windows(
                data.view(unit), text_offsets, len(self.ranks), shape
            )
            yield rows, words, lexicon_indices, oov_words, windows


@dataclass(frozen=True)
class LanguageModel:
    """The network and its training counts. `rare_words` counts the words not in the lexicon."""

    network: AttentionNetwork
    lexicon: Lexicon
    rare_words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    rank_file: str | None = None,
) -> LanguageModel:
    """Train a language model on all rows, including duplicates. Null texts are treated as empty.

    With no input rows, all subwords are equally likely. See `read_ranks` for `rank_file`.
    """
    ranks = read_ranks(rank_file)
    texts = documents.select(xxhash64("doc_id", "text").alias("draw"), "text")
    # The end-of-text token is counted as the empty string.
    word_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    word_counts = word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    # The empty string cannot be tokenized, so use a placeholder whose subwords are never read.
    non_empty_word = expr("IF(word = '', '.', word)")
    word_counts = stage(
        word_counts.withColumn("subwords", _tokenize_word(non_empty_word, ranks))
    )
    n_distinct, n_tokens, n_texts = word_counts.selectExpr(
        "count(*)",
        "coalesce(sum(count), 0)",
        "coalesce(max(IF(word = '', count, 0)), 0)",
    ).first()

    vocabulary = word_counts.where("word != ''")
    is_common = col("count") >= _compute_min_common_count(
        vocabulary, config.common_words
    )
    lexicon = _build_lexicon(ranks, vocabulary.where(is_common).toArrow())
    tree = CodeTree.from_counts(_count_subwords(vocabulary, len(ranks), n_texts))

    network = _fit_network(AttentionNetwork(config.shape, tree), texts, lexicon, config)
    rare_words = vocabulary.where(~is_common).drop("subwords")
    return LanguageModel(network, lexicon, rare_words, n_texts, n_tokens, n_distinct)


@keeps_only_result
def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `n_subwords` per row.

    Tokens are the words plus the end-of-text token; known tokens are those seen in training.
    `score` is the network's log10 probability of the whole text, and `base_score` is that of a
    unigram model with add-one smoothing. A null or empty text has only the end-of-text token. Rows
    are scored independently regardless of their ids, and other columns are ignored.
    """
    scores = documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_score_batches, model=replace(model, rare_words=None)),
        "doc_id bigint, n_tokens bigint, n_known bigint, count_logs double, score double, "
        "n_subwords bigint, others array<string>",
    )
    scores = stage(scores.withColumn("row_id", monotonically_increasing_id()))
    oov_words = scores.select("row_id", explode("others").alias("word"))
    balanced = _is_balanced(oov_words)
    rare_stats = shuffle_lookup_join(
        oov_words, model.rare_words, ["word"], "inner", balanced
    ).groupBy("row_id")
    rare_stats = rare_stats.agg(
        expr("count(*) AS n_rare"), expr("sum(log10(count + 1)) AS rare_logs")
    )
    log_normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    return scores.join(rare_stats.hint("merge"), "row_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"count_logs + coalesce(rare_logs, 0) - n_tokens * {log_normalizer}D AS base_score",
        "score",
        "n_subwords",
    )


def _is_balanced(words: DataFrame) -> bool:
    """Check for key skew, returning True only if no word exceeds one task's share of the rows.

    Hash buckets are far cheaper to count than words, and give an upper bound on each word's count.
    """
    num_tasks = get_default_task_count(words.sparkSession)
    bucket_counts = words.groupBy(
        pmod(xxhash64("word"), lit(_BUCKETS_PER_TASK * num_tasks))
    ).count()
    return bucket_counts.selectExpr(
        f"coalesce(max(count) * {num_tasks} <= sum(count), true)"
    ).first()[0]


def _hash_words(words: TokenSpans) -> np.ndarray:
    """Compute `words.hashes()` with a fast path for the first eight bytes, as most words fit."""
    data = words.data
    lengths = words.stops - words.starts
    prefixes = arrays.sliding_uint64_view(data)[
        words.starts
    ] & arrays.LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = arrays.mix64(prefixes + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA)
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] += arrays.hash_spans(
        data, words.starts[long_indices] + 8, words.stops[long_indices]
    )
    return hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(words: list[pa.Array]) -> list[pa.RecordBatch]:
        counts = pa.table({"word": pa.chunked_array(words)}).group_by(
            "word", use_threads=False
        )
        counts = counts.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        )
        return counts.select(["word", "count"]).to_batches()

    pending = []
    for rows in iter_row_chunks(batches):
        words = Texts.of(rows["text"]).lowered().words()
        pending.append(words.strings(np.arange(len(words.starts))).cast(pa.string()))
        pending.append(pa.repeat("", len(rows)))
        if sum(chunk.nbytes for chunk in pending) > _COUNTED_BYTES_PER_FLUSH:
            yield from aggregate_counts(pending)
            pending = []
    if pending:
        yield from aggregate_counts(pending)
        pending.clear()
    # The worker is reused for scoring, and numpy cannot use memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _tokenize_word(word: Column, ranks: dict[bytes, int]) -> Column:
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = SubwordTokenizer(ranks)
        for words in batches:
            yield arrays.to_list_array(*tokenizer(words))

    return arrow_udf(tokenize_batches, "array<int>")(word)


def _compute_min_common_count(vocabulary: DataFrame, max_words: int) -> float:
    """Return a count threshold met by at most `max_words` words, using a log-scale histogram."""
    histogram = vocabulary.groupBy(floor(log2("count") * 8)).agg(
        F.min("count"), count("*")
    )
    threshold = math.inf
    for _, min_count, num_words in sorted(histogram.collect(), reverse=True):
        max_words -= num_words
        threshold = min_count if max_words >= 0 else threshold
    return threshold


def _build_lexicon(ranks: dict[bytes, int], common_words: pa.Table) -> Lexicon:
    common_words = common_words.sort_by([("count", "descending")])
    data, offsets = get_bytes_and_offsets(common_words["word"])
    hashes, first_indices = np.unique(
        arrays.hash_spans(data, offsets[:-1], offsets[1:]), return_index=True
    )
    common_words = common_words.take(np.sort(first_indices))
    hashes = pd.Index(hashes[first_indices.argsort()])
    subwords = _pack_subwords(
        *arrays.from_list_array(common_words["subwords"]),
        np.min_scalar_type(len(ranks)),
    )
    return Lexicon(ranks, hashes, common_words["count"].to_numpy(), subwords)


def _pack_subwords(
    subwords: np.ndarray, offsets: np.ndarray, unit: np.dtype
) -> pa.Array:
    """Pack each word's subwords into one binary value, which Arrow copies as a single block."""
    buffers = [
        None,
        pa.py_buffer(offsets * unit.itemsize),
        pa.py_buffer(subwords.astype(unit)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _count_subwords(vocabulary: DataFrame, size: int, n_texts: int) -> np.ndarray:
    """Return subword counts, with the end-of-text token last, smoothed so that none is zero."""
    observed = vocabulary.select(explode("subwords").alias("subword"), "count")
    observed = observed.groupBy("subword").sum("count").toArrow()
    counts = np.append(np.zeros(size), n_texts)
    counts[observed[0].to_numpy()] = observed[1].to_numpy()
    return counts + _UNSEEN_SUBWORD_COUNT


def _fit_network(
    network: AttentionNetwork,
    texts: DataFrame,
    lexicon: Lexicon,
    config: TrainingConfig,
) -> AttentionNetwork:
    spark = texts.sparkSession
    packing = _packed_window_dtype(network)
    build_windows = partial(
        _build_training_windows, lexicon=lexicon, shape=config.shape, packing=packing
    )
    windows = stage(
        texts.mapInArrow(build_windows, "draw bigint, window binary"),
        get_compression_codec(spark),
    )
    workers = math.ceil(windows.count() / config.windows_per_worker)
    num_tasks = max(
        min(workers, get_default_task_count(spark)), workers // _WORKERS_PER_TASK
    )
    sum_exprs = [F.sum(col("change")[column]) for column in range(config.shape.width)]
    for epoch in range(config.epochs if workers else 0):
        rate = _LEARNING_RATE / (epoch + 1)
        train_partition = partial(
            _train_replicas, network=network, workers=workers, rate=rate
        )
        updates = stage(
            windows.withColumn("draw", xxhash64("draw", lit(epoch)))
            .repartitionById(
                num_tasks, (pmod("draw", lit(workers)) % num_tasks).cast("int")
            )
            .mapInArrow(train_partition, "row bigint, change array<float>")
            .groupBy("row")
            .agg(array(*sum_exprs).alias("change"))
        ).toArrow()
        total_update = arrays.from_list_array(updates["change"])[0].reshape(
            -1, config.shape.width
        )
        network.table[updates["row"].to_numpy()] += total_update / workers
    return network


def _packed_window_dtype(network: AttentionNetwork) -> np.dtype:
    """Return the dtype of a binary-packed window, which Spark moves far faster than arrays."""
    context_length = network.shape.context
    subword_dtype = np.min_scalar_type(network.tree.size)
    return np.dtype(
        [
            ("subwords", subword_dtype, (context_length + 1,)),
            ("scored", "u1", (-(-context_length // 8),)),
        ]
    )


def _build_training_windows(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    shape: Architecture,
    packing: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for rows, *_, windows in lexicon.encode(batches, shape):
        shuffle_keys = arrays.concat_ranges(
            rows["draw"].to_numpy(), np.bincount(windows.text)
        )
        packed = np.empty(len(shuffle_keys), packing)
        packed["subwords"], packed["scored"] = windows.subwords, np.packbits(
            windows.scored, axis=1
        )
        values = pa.Array.from_buffers(
            pa.binary(packing.itemsize),
            len(packed),
            [None, pa.py_buffer(packed.view(np.uint8))],
        )
        yield pa.record_batch(
            {"draw": shuffle_keys, "window": values.cast(pa.binary())}
        )


def _train_replicas(
    batches: Iterator[pa.RecordBatch],
    network: AttentionNetwork,
    workers: int,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Train one replica of the network per worker, and sum the updates to the weight table's rows.

    A window's shuffle key (`draw`) determines its worker and its training order on that worker.
    """
    shuffle_keys, packed = [np.empty(0, np.int64)], bytearray()
    for batch in batches:
        shuffle_keys.append(np.array(batch["draw"]))
        packed.extend(get_bytes_and_offsets(batch["window"])[0])
    shuffle_keys, windows = np.concatenate(shuffle_keys), np.frombuffer(
        packed, _packed_window_dtype(network)
    )
    worker_ids = (shuffle_keys % workers).astype(np.min_scalar_type(workers))
    order = worker_ids.argsort(kind="stable")
    total_update = np.zeros_like(network.table)
    shards = [
        order[start:stop]
        for start, stop in pairwise(arrays.find_run_offsets(worker_ids[order]))
    ]
    num_groups = math.ceil(len(shards) / _WORKERS_PER_STEP)
    for group in range(num_groups):
        group_shards = shards[
            group * len(shards) // num_groups : (group + 1) * len(shards) // num_groups
        ]
        sorted_shards = [shard[shuffle_keys[shard].argsort()] for shard in group_shards]
        group_windows = windows.take(np.concatenate(sorted_shards))
        offsets = arrays.lengths_to_offsets([*map(len, sorted_shards)])
        loss_mask = np.unpackbits(
            group_windows["scored"], axis=1, count=network.shape.context
        ).view(bool)
        rows, replica_weights = network.fit_copies(
            group_windows["subwords"], loss_mask, offsets, rate
        )
        for update in np.subtract(
            replica_weights, network.table[rows], out=replica_weights
        ):
            total_update[rows] += update
    rows = np.flatnonzero(total_update.any(axis=1))
    yield pa.record_batch(
        {"row": rows, "change": _matrix_to_list_array(total_update[rows])}
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    log_counts = np.log10(np.append(model.lexicon.counts, 0) + 1)
    for rows, words, lexicon_indices, oov_words, windows in model.lexicon.encode(
        batches, model.network.shape
    ):
        oov_offsets = np.flatnonzero(lexicon_indices < 0).searchsorted(words.bounds)
        log_count_sums = arrays.row_sums(log_counts[lexicon_indices], words.bounds)
        window_offsets = arrays.find_run_offsets(windows.text)
        window_log_probs = model.network.log_probabilities(windows)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(words.bounds) + 1,
                "n_known": np.diff(words.bounds - oov_offsets) + (model.n_texts > 0),
                "count_logs": log_count_sums + math.log10(model.n_texts + 1),
                "score": arrays.row_sums(window_log_probs, window_offsets)
                / math.log(10),
                "n_subwords": arrays.row_sums(
                    windows.scored.sum(axis=1), window_offsets
                ),
                "others": arrays.to_list_array(
                    oov_words.cast(pa.string()), oov_offsets
                ),
            }
        )
