import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, random_text, replace_random_words, write_table

SCHEMA = "doc_id bigint, text string, source string"
RNG = random.Random(1)
BENCHMARK_ITEM = random_text(RNG, 30)
CLEAN_DOCS = [(n, random_text(RNG, 150), "web") for n in range(150)]
# The made-up word "grolf" is a placeholder for toxic language.
TOXIC_DOCS = [
    (n, f"{random_text(RNG, 40)}. grolf {random_text(RNG, 5)}.", "web")
    for n in range(200, 240)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "web"),
    (301, replace_random_words(RNG, CLEAN_DOCS[1][1], 1), "web"),
]
CONTAMINATED_DOCS = [(400, f"{random_text(RNG, 50)} {BENCHMARK_ITEM}", "web")]
ODD = [(500, None, None), (501, "", None), (None, random_text(RNG, 30_000), None)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids, texts, sources = zip(
        *CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS
    )
    write_table(path, "documents", doc_id=ids, text=texts, source=sources)
    write_table(
        path, "labels", doc_id=ids, toxic=[int("grolf" in text) for text in texts]
    )
    write_table(path, "benchmark", item_id=[1], text=[BENCHMARK_ITEM])
    return str(path)


def test_output_shards_contain_only_clean_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert sorted(row[:3] for row in result_df.collect()) == CLEAN_DOCS


def test_each_stage_drops_only_the_rows_it_targets(spark, folder):
    rows = [
        *CLEAN_DOCS[:5],
        CLEAN_DOCS[2],
        *TOXIC_DOCS[:3],
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *ODD,
    ]
    dropped_by_stage = {
        "toxicity": TOXIC_DOCS,
        "minhash_near_dedup": DUPLICATE_DOCS,
        "decontamination": CONTAMINATED_DOCS,
    }
    df = documents(spark, rows, SCHEMA)
    for name, run_stage in corpus_pipeline.STAGES:
        result_df = run_stage(spark, df, folder)
        assert result_df.columns == df.columns
        output_rows = {row[:3] for row in result_df.collect()}
        optional_rows = set(ODD) if name == "mixing" else set()
        assert output_rows | optional_rows == set(rows) - set(
            dropped_by_stage.get(name, [])
        ), name


def test_each_stage_handles_empty_input(spark, folder):
    for _, run_stage in corpus_pipeline.STAGES:
        assert run_stage(spark, documents(spark, [], SCHEMA), folder).isEmpty()
