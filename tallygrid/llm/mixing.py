"""Upsample and downsample documents so that each source reaches its target share of words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallygrid.llm.frames import pack_and_lookup, stage, unpack_row
from tallygrid.llm.texts import WORD_PATTERN
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import add_global_row_number


def word_count(text: Column) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return (`source`, `weight`), assigning the values of `weight_cycle` round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = stage(documents.select("source").distinct())
    numbered = add_global_row_number(
        sources, [col("source").asc_nulls_last()], "number"
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    weight_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select("source", weights[weight_index].alias("weight"))


def compute_sampling_rates(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute `source_size`, `target` word count, sampling `rate` and `seed` for each `source`.

    `doc_sizes` has columns `doc_id`, `source` and `size`. `budget` times the total word count is
    allocated to sources in proportion to `weights`. Each target is capped at `max_rate` times the
    source's size, and the excess is redistributed among the other sources. Null is treated as a
    regular source. A source with no words or no positive weight gets a target of zero, and multiple
    weights for the same source are summed.

    A few long documents can push a small source far from its target, so each source uses the seed
    in `seeds` whose sample is closest to the target. Ties are broken by the smallest seed.
    """
    source_sizes = doc_sizes.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        lookup_join(source_sizes, source_weights, ["key"], balanced=True).selectExpr(
            "key.source",
            "coalesce(source_size, 0) AS source_size",
            "greatest(weight, 0D) AS weight",
        )
    )
    max_target = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _solve_words_per_weight(sources, max_target, budget), max_target
    )
    rate = least(coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_rate))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return stage(_select_best_seed(doc_sizes, rates, seeds))


def count_copies(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

    The added columns overwrite any existing columns with the same names.
    """
    with_copy_counts = _add_copy_counts(documents, rates)
    return unpack_row(
        with_copy_counts,
        **{name: col(name) for name in ("source_size", "target", "copies")}
    )


def mix_sources(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Resample rows at their source's `rate`, leaving their contents unchanged.

    Each row is emitted floor(`rate`) times, plus once more with probability equal to the fractional
    part. Sampling hashes the source's `seed` with `doc_id`, so it is deterministic, and rows with
    equal or null ids share one random value. Rows whose source is missing from `rates` are dropped.
    """
    with_copy_counts = _add_copy_counts(documents, rates)
    return unpack_row(
        with_copy_counts.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies")))
        )
    )


def _source_key() -> Column:
    return struct("source").alias("key")


def _sample_copy_count(seed: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(seed.cast("bigint"), "row.doc_id"), 11
    ) / float(2**53)
    rate = coalesce("rate", lit(0.0))
    return floor(rate).cast("int") + (uniform < rate - floor(rate)).cast("int")


def _join_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    return pack_and_lookup(
        documents, _source_key(), rates.withColumn("key", _source_key())
    )


def _add_copy_counts(documents: DataFrame, rates: DataFrame) -> DataFrame:
    return _join_rates(documents, rates).withColumn(
        "copies", _sample_copy_count(col("seed"))
    )


def _select_best_seed(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        abs_error = F.abs(
            F.sum(col("row.size") * _sample_copy_count(seed)) - col("target")
        )
        return struct(abs_error.alias("miss"), seed.alias("seed"))

    best_seed = array_min(array(*(evaluate_seed(lit(seed)) for seed in seeds)))["seed"]
    return (
        _join_rates(doc_sizes, rates)
        .groupBy(*rates.columns)
        .agg(best_seed.alias("seed"))
    )


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Solve for words per unit weight by water-filling, redistributing capped sources' excess."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_target
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            max_target * is_capped.cast("int")
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_estimate,) = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
