import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygrid.llm.features import (
    SampleLimits,
    sample_labelled_documents,
    extract_subword_features,
)
from tallygrid.llm.jobs import noisy_or_toxicity, subword_quality
from tallygrid.llm.quality import fit_embeddings, score_quality, train_quality_model
from tallygrid.llm.toxicity import (
    drop_toxic,
    fit_noisy_or,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, to_sorted_tuples, random_text, write_table

LABEL_SCHEMA = "doc_id bigint, label bigint"
# Made-up words that stand in for insults.
TOXIC_WORDS = ["grolf", "snarvy", "quoxhead"]


def random_sentences(rng: random.Random, count: int) -> str:
    return " ".join(f"{random_text(rng, rng.randint(3, 12))}." for _ in range(count))


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(1)
    labels = np.arange(400) % 4 == 0
    texts = [
        f"{random_sentences(rng, 4)} {rng.choice(TOXIC_WORDS) if is_toxic else ''} {random_sentences(rng, 5)}"
        for is_toxic in labels
    ]
    return fit_noisy_or(pa.array(texts), labels.astype(int))


def test_features_are_word_and_char_ngrams_with_boundary_markers():
    words = ["é", "élan", "plan"]
    features, offsets = extract_subword_features(pa.array(words), (3, 4), 30)
    short, first, second = map(set, np.split(features, offsets[1:-1]))
    assert (len(short), len(first), len(first & second)) == (2, 8, 3)


def test_detects_toxic_sentence_at_end_of_long_text(spark, toxicity_model):
    clean_text = random_sentences(random.Random(2), 3000)
    rows = [
        (1, clean_text),
        (2, f"{clean_text} Ba ñu SNARVY ke! Mi so."),
        (None, "grolf"),
        (3, None),
        (3, "?"),
    ]
    df = documents(spark, rows)
    scored = {row.text: row for row in score_toxicity(df, toxicity_model).collect()}
    assert [scored[text].score > 0.5 for _, text in rows] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert scored[None].score == scored["?"].score == 0
    (sentence,) = scored[rows[1][1]].offending
    assert (
        rows[1][1].encode()[sentence.start : sentence.stop].decode()
        == "Ba ñu SNARVY ke"
    )
    assert sorted(row.doc_id for row in drop_toxic(df, toxicity_model).collect()) == [
        1,
        3,
        3,
    ]


def test_quality_score_uses_full_text(spark):
    rng = random.Random(3)
    high_quality = [random_sentences(rng, 5) for _ in range(100)]
    low_quality = [text.upper().replace(" ", "!! ") for text in high_quality[:30]]
    low_quality += [f"{random_text(rng, 1)} " * 40 for _ in range(30)]
    model = fit_embeddings(
        pa.array(high_quality + low_quality), np.repeat([1, 0], [100, 60]), steps=3000
    )

    texts = [
        random_sentences(rng, 5),
        high_quality[0] + " BUY!!" * 300_000,
        "unseen " * 50,
        None,
        "",
        " ",
    ]
    scored = score_quality(
        documents(spark, [(None, text) for text in texts * 2]), model
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == 12
    assert scores[texts[0]] > 0.9 > 0.1 > max(scores[texts[1]], scores[texts[2]])
    assert 0 < scores[None] == scores[""] == scores[" "] < 1


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    df = documents(
        spark, [(n, f"{n:09}") for n in range(100)] + [(None, "x"), (200, "y" * 99)]
    )
    labels_df = documents(
        spark,
        [(n, n % 2) for n in (*range(50), 200)] + [(None, 1), (60, None), (0, 1)],
        LABEL_SCHEMA,
    )
    sample = sample_labelled_documents(
        df, labels_df, SampleLimits(max_bytes=1000)
    ).collect()
    actual = sorted((int(text), label) for text, label in sample)
    assert actual == [(n, n % 2 or n == 0) for n in range(50)]
    row_limited_df = sample_labelled_documents(
        df.repartition(5), labels_df, SampleLimits(20, max_bytes=1000)
    )
    byte_limited_df = sample_labelled_documents(
        df, labels_df, SampleLimits(max_bytes=200)
    )
    assert row_limited_df.collect() == sample[:20] == byte_limited_df.collect()


def test_models_trained_on_empty_input_return_neutral_scores(spark):
    empty_df = documents(spark, [])
    labels_df = documents(spark, [], LABEL_SCHEMA)
    single_row_df = documents(spark, [(1, "a")])
    toxicity = train_toxicity_model(empty_df, labels_df)
    quality = train_quality_model(empty_df, labels_df)
    assert score_toxicity(single_row_df, toxicity).first().score == 0
    assert score_quality(single_row_df, quality).first().score == 0.5
    assert (
        score_toxicity(empty_df, toxicity).isEmpty()
        and score_quality(empty_df, quality).isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "label"), [(noisy_or_toxicity, "toxic"), (subword_quality, "quality")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, job, label
):
    folder = data_root / "sf0.01"
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
    }
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    results = job(spark, str(folder)).collect()
    assert {row.doc_id for row in results if row.held_out} & set(
        true_labels
    ) == held_out
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in results
        if row.doc_id in held_out
    ]
    assert np.mean(is_correct) > 0.95

    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flipped_labels = [
        value ^ (doc_id in held_out) for doc_id, value in true_labels.items()
    ]
    write_table(tmp_path, "labels", doc_id=list(true_labels), **{label: flipped_labels})
    assert to_sorted_tuples(job(spark, str(tmp_path)).collect()) == to_sorted_tuples(
        results
    )


def test_quality_training_uses_every_document_in_max_size_sample():
    count = SampleLimits().max_documents
    texts = pa.array([chr(0x4E00 + n) for n in range(count)])
    model = fit_embeddings(texts, np.arange(count) % 2)
    features, _ = extract_subword_features(texts, (2, 3), 18)
    assert model.embeddings[features].any(axis=1).all()
