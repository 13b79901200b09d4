import base64
import math
import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallygrid.llm import language_model
from tallygrid.llm.arrays import lengths_to_offsets
from tallygrid.llm.attention import (
    Architecture,
    CodeTree,
    AttentionNetwork,
    ContextWindows,
    build_context_windows,
)
from tallygrid.llm.jobs import attention_lm_scores
from tallygrid.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tallygrid.llm.subwords import SubwordTokenizer, read_ranks
from tallygrid.llm.texts import Texts
from tests.llm.corpus import SYLLABLES, documents, random_text, write_table

ARCHITECTURE = Architecture(width=4, hidden=6, context=8, overlap=3)
VOCAB_SIZE = 12


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    """Write a synthetic vocabulary of all single bytes and the ASCII test syllables."""
    subwords = [bytes([n]) for n in range(256)] + [
        s.encode() for s in SYLLABLES if s.isascii()
    ]
    path = tmp_path_factory.mktemp("ranks") / "tiny.tiktoken"
    path.write_text(
        "".join(f"{base64.b64encode(s).decode()} {n}\n" for n, s in enumerate(subwords))
    )
    return str(path)


@pytest.fixture
def network():
    untrained = AttentionNetwork(
        ARCHITECTURE, CodeTree.from_counts(np.arange(1.0, VOCAB_SIZE + 1) ** 2)
    )
    return AttentionNetwork(
        ARCHITECTURE,
        untrained.tree,
        np.random.default_rng(1).normal(0, 0.5, untrained.table.shape),
    )


def expected_unigram_scores(training_texts: list, text) -> tuple:
    def tokenize(document):
        return [*(document or "").encode().lower().split(), b""]

    counts = Counter(
        token for document in training_texts for token in tokenize(document)
    )
    token_counts = [counts[token] for token in tokenize(text)]
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((count + 1) / denominator) for count in token_counts)
    return len(token_counts), sum(map(bool, token_counts)), pytest.approx(score)


def reference_log_probability(
    network: AttentionNetwork, subwords: np.ndarray, score_mask: np.ndarray
) -> float:
    """Compute the log probability naively, one position and one tree branch at a time."""
    shape = network.shape
    tree = network.tree
    params = network.table
    total = 0.0
    split_indices = np.cumsum([shape.width] * 3 + [shape.hidden])
    query, key, value, up_proj, down_proj = np.split(
        params[2 * tree.size - 1 :], split_indices
    )
    for window, position in zip(*np.nonzero(score_mask)):
        context = params[subwords[window, : position + 1]]
        weights = np.exp(
            context @ key @ (context[-1] @ query) - 0.5 * np.arange(position, -1, -1)
        )
        attended = context[-1] + weights @ context @ value / weights.sum()
        output = attended + np.maximum(up_proj @ attended, 0) @ down_proj
        branch = tree.turn_into[subwords[window, position + 1]]
        while branch >= 0:
            node = tree.size + branch // 2
            total -= np.logaddexp(
                0, -tree.log_odds[branch] - (-1) ** branch * params[node] @ output
            )
            branch = tree.turn_into[node]
    return total


def test_windows_score_each_subword_and_end_token_once():
    texts = [list(range(100, 100 + length)) for length in range(25)]
    subwords = np.array([subword for text in texts for subword in text])
    windows = build_context_windows(
        subwords, lengths_to_offsets(list(map(len, texts))), 0, ARCHITECTURE
    )
    for text_index, text in enumerate(texts):
        text_mask = windows.text == text_index
        rows = windows.subwords[text_mask]
        score_mask = windows.scored[text_mask]
        assert rows[:, 1:][score_mask].tolist() == [*text, 0]
        assert rows[:, :-1][score_mask].tolist() == [0, *text]
        assert not score_mask[1:, : ARCHITECTURE.overlap].any()


def test_next_subword_probabilities_sum_to_one_regardless_of_later_tokens(network):
    subwords = np.random.default_rng(2).integers(
        0, VOCAB_SIZE, (VOCAB_SIZE, ARCHITECTURE.context + 1)
    )
    subwords[:, :4], subwords[:, 4] = [3, 1, 4, 1], np.arange(VOCAB_SIZE)
    score_mask = np.tile(np.arange(ARCHITECTURE.context) == 3, (VOCAB_SIZE, 1))
    probabilities = np.exp(
        network.log_probabilities(
            ContextWindows(subwords, score_mask, np.arange(VOCAB_SIZE))
        )
    )
    assert probabilities.sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    subwords = np.random.default_rng(3).integers(0, VOCAB_SIZE, 30)
    windows = build_context_windows(
        subwords, lengths_to_offsets([20, 0, 10]), VOCAB_SIZE - 1, ARCHITECTURE
    )
    analytic = np.zeros_like(network.table)
    numeric = np.zeros_like(network.table)
    rows, gradients = network.gradient(windows.subwords, windows.scored)
    analytic[rows], baseline = gradients, network.log_probabilities(windows).sum()
    for index in np.ndindex(network.table.shape):
        network.table[index] += 1e-7
        numeric[index] = (baseline - network.log_probabilities(windows).sum()) / 1e-7
        network.table[index] -= 1e-7
    np.testing.assert_allclose(analytic, numeric, atol=1e-3)


def test_fit_traverses_tree_once_and_matches_reference_adagrad(network, monkeypatch):
    subwords = np.random.default_rng(1).integers(
        VOCAB_SIZE, size=(64, ARCHITECTURE.context + 1)
    )
    score_mask = np.ones((64, ARCHITECTURE.context), bool)
    reference, trained = (
        AttentionNetwork(ARCHITECTURE, network.tree, network.table.copy())
        for _ in range(2)
    )
    squared_grad_sums = np.ones(reference.table.shape, np.float32)
    for batch in (slice(0, 32), slice(32, 64)):
        rows, gradients = reference.gradient(subwords[batch], score_mask[batch])
        squared_grad_sums[rows] = updated_sums = squared_grad_sums[rows] + gradients**2
        reference.table[rows] -= 0.1 * gradients / np.sqrt(updated_sums)

    calls, original_paths = [], CodeTree.paths
    monkeypatch.setattr(
        CodeTree, "paths", lambda *args: calls.append(args) or original_paths(*args)
    )
    trained.fit(subwords, score_mask, 0.1)
    assert len(calls) == 1
    assert np.array_equal(trained.table, reference.table)


@pytest.mark.parametrize(
    "shape",
    [Architecture(), ARCHITECTURE, Architecture(5, 3, 7, 5), Architecture(2, 2, 9, 0)],
)
def test_scores_and_gradients_match_reference_across_architectures(shape):
    rng = np.random.default_rng(6)
    lengths = [0, 1, 4, 8, 9, 32, 33, 200]
    tree = CodeTree.from_counts(1 / np.arange(1.0, 257))
    network = AttentionNetwork(
        shape, tree, rng.normal(0, 0.3, AttentionNetwork(shape, tree).table.shape)
    )
    subwords = rng.zipf(1.2, sum(lengths)) % 255
    windows = build_context_windows(subwords, lengths_to_offsets(lengths), 255, shape)
    expected = [
        reference_log_probability(network, row[None], mask[None])
        for row, mask, _ in zip(*windows)
    ]
    np.testing.assert_allclose(network.log_probabilities(windows), expected, rtol=1e-6)

    rows, gradients = network.gradient(windows.subwords, windows.scored)
    for perturbation in rng.normal(0, 1e-7, (3, *network.table.shape)):
        score_minus, score_plus = (
            reference_log_probability(
                AttentionNetwork(shape, tree, params), windows.subwords, windows.scored
            )
            for params in (network.table - perturbation, network.table + perturbation)
        )
        assert (gradients * perturbation[rows]).sum() == pytest.approx(
            (score_minus - score_plus) / 2, rel=1e-4
        )


def test_gradient_peak_memory_is_below_one_vector_per_branch():
    shape = Architecture()
    tree = CodeTree.from_counts(2.0 ** np.arange(100))
    subwords = np.random.default_rng(7).integers(10, size=(32, shape.context + 1))
    network = AttentionNetwork(shape, tree)
    branches = tree.paths(subwords[:, 1:].ravel())[0]
    tracemalloc.start()
    try:
        network.gradient(subwords, np.ones((32, shape.context), bool))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(branches) * network.table[0].nbytes


@pytest.mark.parametrize(
    "sizes, walks", [([700, 1, 33], 1), ([40, 0, 64, 5, 90, 7], 2), ([0], 0)]
)
def test_batched_replica_training_matches_independent_training(
    network, monkeypatch, sizes, walks
):
    rng = np.random.default_rng(8)
    num_workers = len(sizes)
    shuffle_keys = (rng.permutation(sum(sizes)) - 99) * num_workers + np.arange(
        num_workers
    ).repeat(sizes)
    score_mask = np.arange(ARCHITECTURE.context) >= rng.integers(
        ARCHITECTURE.context, size=(len(shuffle_keys), 1)
    )
    packed = np.empty(len(shuffle_keys), language_model._packed_window_dtype(network))
    packed["subwords"] = rng.integers(VOCAB_SIZE, size=packed["subwords"].shape)
    packed["scored"] = np.packbits(score_mask, axis=1)
    expected, actual = np.zeros((2, *network.table.shape))
    for worker in range(num_workers):
        worker_indices = [
            i for i in shuffle_keys.argsort() if shuffle_keys[i] % num_workers == worker
        ]
        replica = AttentionNetwork(ARCHITECTURE, network.tree, network.table.copy())
        replica.fit(packed["subwords"][worker_indices], score_mask[worker_indices], 0.1)
        expected += replica.table - network.table

    calls, original_paths = [], CodeTree.paths
    monkeypatch.setattr(
        CodeTree, "paths", lambda *args: calls.append(args) or original_paths(*args)
    )
    windows = pa.array([window.tobytes() for window in packed], pa.binary())
    batch = pa.record_batch({"draw": shuffle_keys, "window": windows})
    (deltas,) = language_model._train_replicas(iter([batch]), network, num_workers, 0.1)
    for row in deltas.to_pylist():
        actual[row["row"]] = row["change"]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)
    assert len(calls) == walks


def test_score_stays_finite_for_extremely_unlikely_branches():
    tree = CodeTree.from_counts(2.0 ** np.arange(VOCAB_SIZE))
    network = AttentionNetwork(ARCHITECTURE, tree)
    branches = tree.paths(np.array([0]))[0]
    network.table[:] = 0
    network.table[0], network.table[tree.size + branches // 2] = 1, 100 * (
        branches[:, None] % 2 - 0.5
    )
    windows = build_context_windows(
        np.array([0, 0]), lengths_to_offsets([2]), 0, ARCHITECTURE
    )
    assert network.log_probabilities(windows) == pytest.approx(
        [-3 * 30 * len(branches)]
    )


def test_word_hashes_match_lexicon_hashes_for_any_length():
    for text in ("", "ba", " ".join("ñ\0k"[: n % 3 + 1] * n for n in range(1, 40))):
        words = Texts.of(
            pa.array([text, None, "abcdefgh abcdefghi"[: len(text)]])
        ).words()
        assert np.array_equal(language_model._hash_words(words), words.hashes())


def test_detects_skew_from_frequent_out_of_vocabulary_word(spark):
    words_df = spark.range(2000).selectExpr("string(id) AS word")
    assert language_model._is_balanced(words_df) and language_model._is_balanced(
        words_df.limit(0)
    )
    assert not language_model._is_balanced(
        words_df.union(spark.range(3000).selectExpr("'ba'"))
    )


def test_each_training_window_is_packed_into_one_binary_value(
    spark, rank_file, monkeypatch
):
    staged_dfs = []
    original_stage = language_model.stage
    monkeypatch.setattr(
        language_model,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )
    texts_df = documents(spark, [(1, "ba " * 50), (2, None)])
    train_language_model(texts_df, TrainingConfig(epochs=1), rank_file)
    (windows,) = (
        df.drop("draw").collect() for df in staged_dfs if "draw" in df.columns
    )
    assert [list(map(len, window)) for window in windows] == [[2 * 33 + 4]] * 5


def test_subword_tokenization_round_trips(rank_file):
    ranks = read_ranks(rank_file)
    words = ["bake", "ñu \x1c", "<|endoftext|>", "mié" * 5000]
    ids, offsets = SubwordTokenizer(ranks)(pa.array(words))
    decoded = [
        b"".join([*ranks][n] for n in subword_ids).decode()
        for subword_ids in np.split(ids, offsets[1:-1])
    ]
    assert decoded == [f" {word}" for word in words] and offsets[1] == 3


def test_model_learns_word_order_and_counts_rare_words(spark, rank_file):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 3)} " + "ba ke mi so tu ra " * 10 for _ in range(300)
    ] + [None, ""]
    config = TrainingConfig(windows_per_worker=1000, common_words=20)
    model = train_language_model(documents(spark, enumerate(texts)), config, rank_file)
    assert len(model.lexicon.counts) <= 20

    eval_texts = [
        "BA ke mi so tu ra " * 5,
        "ra tu so mi ke ba " * 5,
        None,
        "",
        "qq É",
        random_text(rng, 200_000),
    ]
    rows = [*enumerate(eval_texts), (0, eval_texts[0]), (None, None)]
    scored = score_texts(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert row[1:4] == expected_unigram_scores(texts, dict(rows)[row.doc_id])
    scores = {row.doc_id: row.score for row in scored}
    assert -math.inf < scores[5] < scores[1] < 2 * scores[0] < 0
    assert scores[2] == pytest.approx(scores[3], rel=1e-5)


def test_model_trained_on_empty_input_predicts_uniform_distribution(spark, rank_file):
    model = train_language_model(documents(spark, []), rank_file=rank_file)
    assert score_texts(documents(spark, []), model).isEmpty()
    row = score_texts(documents(spark, [(1, "bake")]), model).first()
    assert row[1:] == (
        2,
        0,
        0,
        pytest.approx(-4 * math.log10(len(model.lexicon.ranks) + 1)),
        4,
    )


def test_job_counts_tokens_from_training_folds_only(spark, tmp_path, rank_file):
    rng = random.Random(5)
    texts = [None, *(random_text(rng, 30) for _ in range(60))]
    held_out = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    training_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    rows = sorted(attention_lm_scores(spark, str(tmp_path), rank_file).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    for row, text in zip(rows, texts):
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_scores(
            training_texts, text
        )


def test_training_uses_every_text_in_large_corpus(spark, rank_file):
    markers = string.digits + string.punctuation
    texts = [f"{marker} " + "ba " * 12_000 for marker in markers]
    model = train_language_model(
        documents(spark, enumerate(texts)), rank_file=rank_file
    )
    untrained = AttentionNetwork(model.network.shape, model.network.tree)
    is_updated = (model.network.table != untrained.table).any(axis=1)
    assert [
        marker
        for marker in markers
        if not is_updated[model.lexicon.ranks[marker.encode()]]
    ] == []
