"""Detect toxic documents and their offending sentences using only document-level labels.

Uses noisy-OR multiple-instance learning (Viola, Platt and Zhang, 2005). A logistic model over
hashed words and character n-grams scores each sentence, and a document is non-toxic only if all of
its sentences are. An insult therefore contributes equally in long and short documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallygrid.llm import arrays
from tallygrid.llm.features import (
    SampleLimits,
    fit_on_executor,
    sample_labelled_documents,
    extract_subword_features,
)
from tallygrid.llm.texts import Texts, iter_text_chunks

_FEATURE_BITS = 20
_NGRAM_SIZES = (4, 5)
_SENTENCE_TERMINATORS = b".!?"
# Longer sentences are split so that many small word weights cannot add up to a high score.
_MAX_SENTENCE_WORDS = 48
# Steps between full-gradient steps use only the features with non-zero weights.
_FULL_STEP_INTERVAL = 12

_SCORE_SCHEMA = (
    "score double, offending array<struct<start:bigint, stop:bigint, score:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per hashed feature. The model has a fixed size, so it is serialised with tasks."""

    weights: np.ndarray
    bias: float

    def verdict(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's `score` and `offending` sentences (UTF-8 byte ranges).

        Null texts and texts without words score 0. Long texts are never truncated.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                for texts in iter_text_chunks(column):
                    yield self._judge(_Sentences.of([texts]), sentence_threshold)

        # Mark the UDF non-deterministic so Spark does not re-evaluate it for a downstream filter.
        return arrow_udf(score_batches, _SCORE_SCHEMA).asNondeterministic()(text)

    def _judge(self, sentences: "_Sentences", threshold: float) -> pa.StructArray:
        hazards = sentences.hazards(sentences.word_scores(self.weights), self.bias)
        scores = -np.expm1(-hazards)
        is_offending = scores >= threshold
        offending_spans = pa.StructArray.from_arrays(
            [
                sentences.starts[is_offending],
                sentences.stops[is_offending],
                scores[is_offending],
            ],
            ["start", "stop", "score"],
        )
        return pa.StructArray.from_arrays(
            [
                -np.expm1(-arrays.row_sums(hazards, sentences.text_bounds)),
                arrays.to_list_array(
                    offending_spans,
                    arrays.lengths_to_offsets(is_offending)[sentences.text_bounds],
                ),
            ],
            ["score", "offending"],
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents in `labels` (`doc_id`, `label`; 1 is toxic).

    If the sample has no toxic examples, the model classifies everything as non-toxic.
    """
    return ToxicityModel(
        **fit_on_executor(
            sample_labelled_documents(documents, labels, sample_limits), fit_noisy_or
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `offending` columns, overwriting any existing columns with those names."""
    scored_df = documents.withColumn("offending", model.verdict("text"))
    return scored_df.withColumns(
        {"score": col("offending.score"), "offending": col("offending.offending")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Rows are scored independently."""
    return documents.where(model.verdict("text")["score"] < threshold)


def fit_noisy_or(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = 48,
    rate: float = 0.6,
    sparsity: float = 0.5,
) -> ToxicityModel:
    """Maximise the likelihood of the document labels with Adam.

    Word scores are clipped at zero, so a benign word can cancel out a stem it shares with insults
    but cannot offset another word's score. `sparsity` is the L1 penalty, which leaves most words at
    zero and prevents long non-toxic texts from accumulating a high score.
    """
    weights = np.zeros(2**_FEATURE_BITS + 1, np.float32)
    if not labels.any():
        return ToxicityModel(weights[:-1], -np.inf)
    sentences = _Sentences.of(iter_text_chunks(texts))
    pa.default_memory_pool().release_unused()
    weights[-1] = -8
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        if step % _FULL_STEP_INTERVAL == 1:
            active_sentences = sentences
        elif step % _FULL_STEP_INTERVAL == 2:
            active_sentences = sentences.restricted_to(weights != 0)
        grad = active_sentences.gradient(weights, labels)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.9**step)) + 1
        weights -= rate * first_moment / (1 - 0.8**step) / scale
        shrinkage = rate * sparsity / scale[:-1]
        weights[:-1] -= weights[:-1].clip(-shrinkage, shrinkage)
    return ToxicityModel(weights[:-1], float(weights[-1]))


@dataclass(frozen=True)
class _Sentences:
    """Ragged arrays mapping texts to sentences, sentences to words, and vocabulary to features."""

    features: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    sentence_bounds: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, chunks: Iterable[Texts]) -> "_Sentences":
        words, *columns = zip(*map(_split_sentences, chunks))
        words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
        sentence_lengths, sentence_counts, starts, stops = map(np.concatenate, columns)
        return cls(
            *extract_subword_features(words.dictionary, _NGRAM_SIZES, _FEATURE_BITS),
            words.indices.to_numpy(),
            arrays.lengths_to_offsets(sentence_lengths),
            arrays.lengths_to_offsets(sentence_counts),
            starts,
            stops,
        )

    def restricted_to(self, feature_mask: np.ndarray) -> "_Sentences":
        """Return a copy with only the features in `feature_mask`, dropping words left with none."""
        is_selected = feature_mask[self.features]
        feature_counts = arrays.row_sums(is_selected.astype(np.int32), self.word_bounds)
        has_features = (feature_counts > 0)[self.words]
        sentence_lengths = arrays.row_sums(
            has_features.astype(np.int16), self.sentence_bounds
        )
        return replace(
            self,
            features=self.features[is_selected],
            word_bounds=arrays.lengths_to_offsets(feature_counts[feature_counts > 0]),
            words=arrays.lengths_to_offsets(feature_counts > 0).astype(np.int32)[
                self.words[has_features]
            ],
            sentence_bounds=arrays.lengths_to_offsets(sentence_lengths),
        )

    def word_scores(self, weights: np.ndarray) -> np.ndarray:
        return np.maximum(arrays.row_sums(weights[self.features], self.word_bounds), 0)

    def hazards(self, word_scores: np.ndarray, bias: float) -> np.ndarray:
        """Return -log P(non-toxic) for each sentence, which is additive over a text."""
        sentence_scores = arrays.row_sums(word_scores[self.words], self.sentence_bounds)
        return np.logaddexp(0, sentence_scores.astype(np.float64) + bias)

    def gradient(self, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood. The last weight is the bias."""
        word_scores = self.word_scores(weights)
        hazards = self.hazards(word_scores, weights[-1])
        text_hazards = arrays.row_sums(hazards, self.text_bounds).clip(1e-12, 50)
        text_grad = np.where(labels == 1, -1 / np.expm1(text_hazards), 1)
        sentence_grad = text_grad.repeat(np.diff(self.text_bounds)) * -np.expm1(
            -hazards
        )
        word_grad = np.zeros_like(word_scores)
        grad = np.zeros_like(weights)
        token_grad = sentence_grad.astype(np.float32).repeat(
            np.diff(self.sentence_bounds)
        )
        np.add.at(word_grad, self.words, token_grad)
        word_grad = np.where(word_scores > 0, word_grad, np.minimum(word_grad, 0))
        np.add.at(grad, self.features, word_grad.repeat(np.diff(self.word_bounds)))
        grad[-1] = sentence_grad.sum()
        return grad


def _split_sentences(texts: Texts) -> tuple:
    """Return lowercased words, words per sentence, sentences per text, and sentence byte ranges.

    A sentence ends at a line break, or at `.`, `!` or `?` followed by whitespace.
    """
    tokens = texts.tokens(texts.is_letter() | texts.is_digit())
    data = texts.data
    is_sentence_end = data == ord("\n")
    for terminator in _SENTENCE_TERMINATORS:
        is_sentence_end[:-1] |= (data[:-1] == terminator) & (data[1:] <= ord(" "))
    bounds = np.unique(
        np.append(0, np.searchsorted(tokens.starts, np.flatnonzero(is_sentence_end)))
    )
    num_segments = -(-np.diff(bounds) // _MAX_SENTENCE_WORDS)
    segment_offsets = (
        arrays.concat_ranges(np.zeros_like(num_segments), num_segments)
        * _MAX_SENTENCE_WORDS
    )
    bounds = np.append(bounds[:-1].repeat(num_segments) + segment_offsets, bounds[-1])

    sentence_counts = np.diff(np.searchsorted(bounds, tokens.bounds))
    text_starts = texts.bounds[:-1].repeat(sentence_counts)
    starts = tokens.starts[bounds[:-1]] - text_starts
    stops = tokens.stops[bounds[1:] - 1] - text_starts
    return tokens.in_lower_case(), np.diff(bounds), sentence_counts, starts, stops
