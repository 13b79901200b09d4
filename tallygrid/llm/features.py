"""Shared text classifier utilities: subword feature hashing and bounded training samples."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from tallygrid.llm import arrays
from tallygrid.llm.texts import Texts
from tallygrid.operators.joins import lookup_join

_WORDS_PER_STEP = 2**13
_SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "label": pa.int32()})


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample of whole documents, selected by a hash of their ids.

    Documents larger than 1/16 of `max_bytes` are skipped so that they cannot dominate the sample.
    """

    max_documents: int = 20_000
    max_bytes: int = 32 * 2**20


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a single-partition sample of `text` and its 0/1 `label`, in deterministic order.

    `labels` has columns `doc_id` and `label`. Null ids and labels are ignored, and conflicting
    labels resolve to 1. Texts are deduplicated within each id.
    """
    doc_labels = labels.select(
        "doc_id", (col("label").cast("int") == 1).alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    size = coalesce(octet_length("text"), lit(0)) + 1
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    doc_sizes = documents.groupBy("doc_id").agg(F.sum(size).alias("size"))
    sampled_ids = (
        lookup_join(doc_sizes, doc_labels, ["doc_id"], "inner", balanced=True)
        .where(col("size") <= limits.max_bytes // 16)
        .orderBy(*sort_keys)
        .limit(limits.max_documents)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
        .where(col("total") <= limits.max_bytes)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id"
    )
    sample = sampled_docs.select("total", "text", "label").repartition(1).distinct()
    return sample.sortWithinPartitions("total", "text").select(
        "text", col("label").cast("int")
    )


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.ChunkedArray, np.ndarray], Any]
) -> dict[str, Any]:
    """Run `fit` on an executor and collect only the fitted model's fields.

    `sample` is the output of `sample_labelled_documents`.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"fields": [pickle.dumps(fit_batches(batches))]})
        # The worker is reused for scoring, and numpy cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> dict[str, Any]:
        table = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        )
        return vars(fit(table["text"], table["label"].to_numpy()))

    # Spark launches no task if it detects an empty sample, so fall back to fitting on the driver.
    model_rows = sample.mapInArrow(fit_partition, "fields binary").collect()
    return pickle.loads(model_rows[0].fields) if model_rows else fit_batches([])


def extract_subword_features(
    words: pa.Array, gram_sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices, all below `2 ** bits`, and each word's offsets into them.

    The features are the word itself and its character n-grams, with a boundary marker at each end.
    A word-final n-gram hashes differently from the same n-gram mid-word, which distinguishes a
    whole word from a stem.
    """
    chunks = (
        words[start : start + _WORDS_PER_STEP]
        for start in range(0, len(words) + 1, _WORDS_PER_STEP)
    )
    features, counts = zip(
        *(_hash_subwords(chunk, gram_sizes, bits) for chunk in chunks)
    )
    return np.concatenate(features), arrays.lengths_to_offsets(np.concatenate(counts))


def _hash_subwords(
    words: pa.Array, gram_sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(words)
    # The newlines between words serve as boundary markers.
    data = np.append(np.uint8(ord("\n")), texts.data)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_lengths = np.minimum(np.diff(char_starts, append=len(data)), 8)
    characters = (
        arrays.sliding_uint64_view(data)[char_starts]
        & arrays.LOW_BYTE_MASKS[char_lengths]
    )
    word_offsets = np.searchsorted(char_starts, texts.bounds)
    remaining_chars = (
        word_offsets[1:].repeat(np.diff(word_offsets)) - np.arange(word_offsets[-1]) + 1
    )

    features = np.zeros((word_offsets[-1], len(gram_sizes) + 1), np.int32)
    valid_mask = np.zeros(features.shape, bool)
    word_hashes = arrays.hash_spans(texts.data, texts.bounds[:-1], texts.bounds[1:])
    features[word_offsets[:-1], 0], valid_mask[word_offsets[:-1], 0] = (
        word_hashes >> (64 - bits),
        True,
    )
    ngram_hashes = np.zeros(word_offsets[-1], np.uint64)
    characters = np.pad(characters, (0, max(gram_sizes)))
    for size in range(1, max(gram_sizes) + 1):
        ngram_hashes += characters[size - 1 : size - 1 + word_offsets[-1]]
        ngram_hashes ^= ngram_hashes >> 32
        ngram_hashes *= arrays.GOLDEN_GAMMA
        if size in gram_sizes:
            column = gram_sizes.index(size) + 1
            features[:, column] = ngram_hashes >> (64 - bits) ^ (
                remaining_chars == size + 1
            )
            valid_mask[:, column] = remaining_chars >= size
    counts = 1 + sum(
        np.maximum(np.diff(word_offsets) + 2 - size, 0) for size in gram_sizes
    )
    return features[valid_mask], counts
