from collections import Counter

import pytest

from tallygrid.llm.jobs import source_mix
from tallygrid.llm.mixing import (
    count_copies,
    assign_round_robin_weights,
    mix_sources,
    compute_sampling_rates,
)
from tests.llm.corpus import documents, to_sorted_tuples, write_table


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    df = documents(
        spark, [(name,) for name in ["é", None, "b", "Z", "", "b"]], "source string"
    )
    assert dict(assign_round_robin_weights(df).collect()) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, tmp_path):
    # Capping c pushes b over its own cap; the remaining words are split 1:2 between a and null.
    rows = (
        [("a", "x")] * 2000
        + [("b", "x\ty")] * 250
        + [("c", "x " * 65), ("d", None), ("d", " ")]
    )
    rows += [(None, "x y")] * 2000
    sources, texts = zip(*rows)
    write_table(
        tmp_path, "documents", doc_id=range(len(rows)), source=sources, text=texts
    )
    mixed_rows = source_mix(spark, str(tmp_path)).collect()

    word_counts = {"a": 2000, "b": 500, "c": 65, "d": 0, None: 2000}
    sampled_words = Counter()
    words_per_weight = (sum(word_counts.values()) - 195 - 1500) / 3
    targets = {
        "a": words_per_weight,
        "b": 1500,
        "c": 195,
        "d": 0,
        None: 2 * words_per_weight,
    }
    for row in mixed_rows:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            word_counts[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.size * row.copies <= 3 * row.size
        sampled_words[source] += row.taken
    assert len(mixed_rows) == len(rows) and sampled_words == pytest.approx(
        targets, rel=0.05
    )


def test_copy_counts_follow_integer_and_fractional_parts_of_sampling_rate(spark):
    rows = [(n, "ab"[n % 2]) for n in range(4000)] + [
        (None, None),
        (7, "unlisted"),
        (0, "a"),
    ]
    df = documents(spark, rows, "doc_id bigint, source string")
    rates_df = spark.sql(
        "VALUES ('a', 0, 0, 2.25D), ('b', 0, 0, 0.5D), (NULL, 0, 0, 3D)"
    )
    rates_df = rates_df.toDF("source", "source_size", "target", "rate").selectExpr(
        "*", "0 AS seed"
    )
    mixed_df = mix_sources(df, rates_df)
    assert mixed_df.columns == df.columns
    copy_counts = Counter(map(tuple, mixed_df.select("doc_id", "source").collect()))
    assert {copy_counts[row] for row in rows[2:4000:2]} == {2, 3} and copy_counts[
        None, None
    ] == 3
    source_counts = Counter(source for _, source in copy_counts.elements())
    assert source_counts == pytest.approx({"a": 4500, "b": 1000, None: 3}, rel=0.06)

    count_rows = count_copies(df.repartition(7), rates_df)[
        "doc_id", "source", "copies"
    ].collect()
    assert (
        Counter(row[:2] for row in count_rows for _ in range(row.copies)) == copy_counts
    )
    reseeded_df = rates_df.replace(0, 1, "seed")
    assert to_sorted_tuples(mix_sources(df, reseeded_df).collect()) != to_sorted_tuples(
        mixed_df.collect()
    )


def test_seed_search_keeps_small_sources_with_long_documents_near_target(spark):
    sizes_df = spark.range(500).selectExpr(
        "id AS doc_id", "id % 10 AS source", "id * id AS size"
    )

    def compute_max_relative_error(seeds) -> float:
        rates_df = compute_sampling_rates(
            sizes_df, assign_round_robin_weights(sizes_df), seeds=seeds
        )
        totals_df = (
            mix_sources(sizes_df, rates_df)
            .groupBy("source")
            .sum("size")
            .join(rates_df, "source")
        )
        return max(
            abs(row["sum(size)"] / row.target - 1) for row in totals_df.collect()
        )

    assert (
        compute_max_relative_error(range(16)) < 0.05 < compute_max_relative_error([0])
    )


def test_mixing_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [], "doc_id bigint, source string")
    rates_df = compute_sampling_rates(
        empty_df.selectExpr("doc_id", "source", "0L AS size"),
        assign_round_robin_weights(empty_df),
    )
    assert mix_sources(empty_df, rates_df).isEmpty()
