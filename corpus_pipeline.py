"""Turn raw documents into shards of training text, in five stages that are each stored.

Each stage is a function of (spark, documents, data_dir). All stages preserve their input columns,
including extra ones, and accept empty DataFrames and text of any length. Null text is treated as
empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.llm import mixing
from tallygrid.llm.decontamination import drop_contaminated
from tallygrid.llm.frames import stage
from tallygrid.llm.jobs import reshard_evenly, read_table, read_training_labels
from tallygrid.llm.minhash import SimilarityConfig, drop_near_duplicates
from tallygrid.llm.sharding import Layout
from tallygrid.llm.toxicity import drop_toxic, train_toxicity_model
from tallygrid.session import build_session


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on `data_dir` labels. Empty texts are kept."""
    training_df = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        training_df, read_training_labels(spark, data_dir, "toxic")
    )
    return drop_toxic(documents, model)


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster and per id. Rows with a null id are all kept."""
    return drop_near_duplicates(
        documents, SimilarityConfig(shingle_words=5, percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose own text quotes or re-parameterises a benchmark item from `data_dir`."""
    return drop_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to round-robin weights 1, 2, 3 (null last). Repeated rows keep their id."""
    word_count = mixing.word_count(col("text")).alias("size")
    sizes_df = stage(documents.select("doc_id", "source", word_count))
    rates = mixing.compute_sampling_rates(
        sizes_df, mixing.assign_round_robin_weights(sizes_df)
    )
    return mixing.mix_sources(documents, rates)


def shard(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Reshard evenly, assigning a `shard` and `slot` to every row, including duplicates."""
    return reshard_evenly(Layout.of_rows(documents))


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    documents = read_table(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        documents = stage(stage_fn(spark, documents, data_dir))
    return documents


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder that gets one subfolder per shard")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
