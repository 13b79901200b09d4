"""Runnable corpus jobs over a directory with `documents`, `labels`, `benchmark` and `embeddings`.

Each job applies one operator to a whole table and returns a result for every row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tallygrid.llm import mixing
from tallygrid.llm.decontamination import flag_contaminated
from tallygrid.llm.embeddings import embedding_groups
from tallygrid.llm.frames import stage
from tallygrid.llm.language_model import score_texts, train_language_model
from tallygrid.llm.line_templates import drop_template_lines
from tallygrid.llm.minhash import SimilarityConfig, near_duplicate_groups
from tallygrid.llm.quality import score_quality, train_quality_model
from tallygrid.llm.repeats import remove_repeated_spans
from tallygrid.llm.sharding import Layout, reshard, row_size
from tallygrid.llm.toxicity import score_toxicity, train_toxicity_model
from tallygrid.operators.sizing import repartition_small_input
from tallygrid.sources.scratch import new_scratch_path

SHARD_COUNT = 16


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report its total and removed line counts."""
    return drop_template_lines(_read_texts(spark, data_dir))


def cover_tree_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group within its label, at cosine similarity >= 0.98."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    return remove_repeated_spans(
        _read_texts(spark, data_dir), window_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def superminhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def noisy_or_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of labels."""
    texts = _read_texts(spark, data_dir)
    model = train_toxicity_model(texts, read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(texts, model).select(
        *_prediction_columns(threshold=0.5), "offending"
    )


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that each document quotes or re-parameterises."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with round-robin source weights 1, 2, 3.

    The mix has the same size as the corpus, and no source is upsampled more than 3x.
    """
    size = mixing.word_count(col("text")).alias("size")
    doc_sizes = stage(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    rates = mixing.compute_sampling_rates(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes),
        budget=1.0,
        max_rate=3.0,
    )
    return mixing.count_copies(doc_sizes, rates).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def attention_lm_scores(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models.

    One seventh of the documents is held out from training.
    """
    texts = _read_texts(spark, data_dir)
    is_held_out = _fold_id(7) == 2
    model = train_language_model(texts.where(~is_held_out), rank_file=rank_file)
    return score_texts(texts, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def min_cost_resharding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reshard the table's files to equal sizes and return each document's shard and slot."""
    return reshard_evenly(
        Layout.of_files(spark, f"{data_dir}/documents.parquet"), output
    ).select(
        "doc_id",
        row_size(col("text")).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def subword_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of labels."""
    texts = _read_texts(spark, data_dir)
    model = train_quality_model(texts, read_training_labels(spark, data_dir, "quality"))
    return score_quality(texts, model).select(*_prediction_columns(threshold=0.3))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read (`doc_id`, `label`) from one column of `labels`, excluding the 20% holdout."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where(_fold_id(5) != 0).select("doc_id", col(column).alias("label"))


def reshard_evenly(layout: Layout, output: str | None = None) -> DataFrame:
    """Reshard a layout into `SHARD_COUNT` shards, written to `output` or else to scratch space."""
    output_dir = output or str(new_scratch_path(layout.spark))
    return reshard(layout, [1] * SHARD_COUNT, output_dir).read()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    return repartition_small_input(documents, "doc_id").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    """Return a document's fold. Null ids give null, so are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        (_fold_id(5) == 0).alias("held_out"),
        col("score"),
        predicted,
    ]
