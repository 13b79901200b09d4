import random
from itertools import combinations

import numpy as np

from tallygrid.llm import arrays
from tallygrid.llm.jobs import superminhash_dedup
from tallygrid.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    superminhash,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    read_texts,
    find_connected_components,
    replace_random_words,
)


def brute_force_clusters(
    texts: dict, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return to_sorted_tuples(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def test_early_termination_matches_full_permutation_signature():
    num_slots, sizes = 16, [0, 1, 2, 7, 200]
    elements = np.random.default_rng(1).integers(0, 2**63, sum(sizes)).astype(np.uint64)
    expected = np.full((len(sizes), num_slots), np.iinfo(np.uint64).max)
    for set_index, seed in zip(
        np.repeat(range(len(sizes)), sizes), arrays.mix64(elements)
    ):
        permutation = list(range(num_slots))
        hashes = arrays.mix64(
            seed + np.arange(num_slots, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        for rank, hash_value in enumerate(hashes.tolist()):
            swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidate = rank << 32 | hash_value & 0xFFFFFFFF
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]], candidate
            )
    assert (
        superminhash(elements, arrays.lengths_to_offsets(sizes), num_slots) == expected
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**63, (500, 40)).astype(np.uint64)
    offsets = np.arange(501) * 30
    first, second = (
        superminhash(s.ravel(), offsets, 128) for s in (unions[:, :30], unions[:, 10:])
    )
    estimates = (first == second).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.25 / 128


def test_groups_near_threshold_match_brute_force(spark):
    rng = random.Random(3)
    original = random_text(rng, 120)
    shared_prefix = random_text(rng, 90)
    long_text = random_text(rng, 40_000)
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        replace_random_words(rng, original, 6),
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE ",
    ]
    texts += [
        "É",
        "é",
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
    ]
    texts += [replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(60)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        *[random_text(rng, 30)] * 50,
    ]
    for _ in range(15):
        texts.append(f"{texts[-1]} {random_text(rng, 4)}")
    texts = dict(enumerate(texts, start=-20))

    config = SimilarityConfig(shingle_words=3, percent=85, block_shingles=12_000)
    actual_df = near_duplicate_groups(documents(spark, texts.items()), config)
    assert to_sorted_tuples(actual_df.collect()) == brute_force_clusters(texts, 3, 85)


def test_keeps_one_row_per_group_and_doc_id(spark, as_if_large):
    rng = random.Random(4)
    first = random_text(rng, 200)
    second = random_text(rng, 200)
    rows = [
        (2, first),
        (2, first),
        (5, replace_random_words(rng, first, 1)),
        (None, first),
    ]
    rows += [(7, "a"), (7, second), (9, second), (10, None), (11, None)]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples([(2, first), (None, first), (7, "a"), (10, None), (11, None)])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    texts = read_texts(folder)
    assert to_sorted_tuples(
        superminhash_dedup(spark, str(folder)).collect()
    ) == brute_force_clusters(texts, 3, 85)
