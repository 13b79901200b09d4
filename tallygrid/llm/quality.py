"""Classify text quality with fastText-style supervised subword embeddings (Joulin et al., 2017).

Each hashed word and character n-gram has a learned embedding. A document is represented by the mean
of its feature embeddings and classified by a softmax layer. Case and punctuation are preserved,
since all-caps text and runs of symbols are common in low-quality documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallygrid.llm import arrays
from tallygrid.llm.features import (
    SampleLimits,
    fit_on_executor,
    sample_labelled_documents,
    extract_subword_features,
)
from tallygrid.llm.texts import Texts, iter_text_chunks

_FEATURE_BITS = 18
_NGRAM_SIZES = (2, 3)
_NUM_CLASSES = 2
# Replaces a word that repeats the previous word, which mean pooling would otherwise not capture.
_REPEAT_MARKER = " " * 6
# Embeddings need a much higher learning rate, as each gradient is scaled by the feature's small
# relative frequency in the document.
_EMBEDDING_RATE, _OUTPUT_RATE = 30.0, 0.005


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings and softmax layer. Fixed in size, so they are serialized with the tasks."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of class 1. Text with no words is scored as the zero vector."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Mean pooling is linear, so the output layer can be applied to the embeddings up front.
            feature_logits = (self.embeddings @ self.output).T.copy()
            for batch in batches:
                for texts in iter_text_chunks(batch):
                    bags = _Bags.of(texts)
                    logits = np.column_stack(
                        [bags.averages(class_logits) for class_logits in feature_logits]
                    )
                    yield pa.array(_softmax(logits + self.bias)[:, 1])

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        return arrow_udf(predict, "double").asNondeterministic()(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on a bounded sample of the documents in `labels` (`doc_id`, `label`; 1 is high quality).

    With no training examples, the model scores every text 0.5.
    """
    return QualityModel(
        **fit_on_executor(
            sample_labelled_documents(documents, labels, sample_limits), fit_embeddings
        )
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite `score`, computed from each row's full text. Null is treated as empty."""
    return documents.withColumn("score", model.score("text"))


def fit_embeddings(
    texts: pa.Array, labels: np.ndarray, dimensions: int = 8, steps: int = 12_000
) -> QualityModel:
    """Train with SGD, one document per step, decaying the learning rates linearly to zero.

    Runs for at least `steps` steps and at least one full epoch.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_FEATURE_BITS, dimensions), np.float32)
    output_weights = rng.standard_normal((dimensions, _NUM_CLASSES), np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    examples = [
        bag for chunk in iter_text_chunks(texts) for bag in _Bags.of(chunk).shares()
    ]
    steps = max(steps, len(examples))
    epochs = [
        rng.permutation(len(examples)) for _ in range(0, steps, len(examples) or steps)
    ]

    for step, index in enumerate(np.concatenate(epochs)[:steps]):
        features, frequencies = examples[index]
        vectors = embeddings.take(features, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights + bias)
        error[labels[index]] -= 1
        error *= 1 - step / steps
        embeddings[features] = vectors - np.outer(
            frequencies, _EMBEDDING_RATE * output_weights @ error
        )
        output_weights -= _OUTPUT_RATE * np.outer(hidden, error)
        bias -= _OUTPUT_RATE * error
    return QualityModel(embeddings, output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class _Bags:
    """Bag-of-features encoding that maps texts to word ids and distinct words to feature ids."""

    features: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Bags":
        tokens = texts.words()
        vocabulary, word_ids = tokens.vocabulary()
        is_run_start = np.zeros(len(word_ids) + 1, bool)
        is_run_start[arrays.find_run_offsets(word_ids)] = is_run_start[
            tokens.bounds
        ] = True
        word_ids = np.where(is_run_start[:-1], word_ids, len(vocabulary))
        vocabulary = pa.concat_arrays(
            [vocabulary, pa.array([_REPEAT_MARKER], vocabulary.type)]
        )
        return cls(
            *extract_subword_features(vocabulary, _NGRAM_SIZES, _FEATURE_BITS),
            word_ids,
            tokens.bounds,
        )

    def averages(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the mean of `feature_values` over each text's features."""
        word_sums = arrays.row_sums(
            feature_values.take(self.features), self.word_bounds
        ).astype(np.float64)
        feature_counts = arrays.row_sums(
            np.diff(self.word_bounds).take(self.words), self.text_bounds
        )
        return arrays.row_sums(
            word_sums.take(self.words), self.text_bounds
        ) / np.maximum(feature_counts, 1)

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct features and their relative frequencies."""
        features_per_word = np.diff(self.word_bounds)
        for start, stop in pairwise(self.text_bounds):
            word_ids = self.words[start:stop]
            text_features = self.features[
                arrays.concat_ranges(
                    self.word_bounds[word_ids], features_per_word[word_ids]
                )
            ]
            features, counts = np.unique(text_features, return_counts=True)
            yield features, (counts / max(len(text_features), 1)).astype(np.float32)
