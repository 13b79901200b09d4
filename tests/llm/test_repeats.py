import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.arrays import lengths_to_offsets
from tallygrid.llm.jobs import suffix_array_dedup
from tallygrid.llm.repeats import remove_repeated_spans
from tallygrid.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    read_texts,
    replace_random_words,
)


def brute_force_dedup(texts: dict, window: int) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def collect_results(rows) -> list:
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes), min_size=1
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_matches_brute_force_on_duplicates_quotes_runs_and_edge_cases(spark):
    rng = random.Random(1)
    original, quote, footer, long_text = (
        random_text(rng, word_count) for word_count in (150, 30, 10, 30_000)
    )
    texts = [
        None,
        "",
        "x" * 99,
        "y" * 100,
        "y" * 101,
        "é" * 4000,
        long_text + long_text[60_000:],
    ]
    texts += [original] * 70 + [
        replace_random_words(rng, original, 3) for _ in range(70)
    ]
    texts += [
        f"{random_text(rng, 20)} {quote} {random_text(rng, 9)} {footer} {random_text(rng, 9)}"
        for _ in range(150)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    # A window must not cross a document boundary.
    texts |= {600: "p" * 60, 601: "q" * 60, 602: "p" * 60 + "q" * 60, 2**62: original}
    duplicate_id = min(doc_id for doc_id, text in texts.items() if text == original)
    rows = [*texts.items(), *[(duplicate_id, original)] * 70, (None, original)]

    actual = remove_repeated_spans(documents(spark, rows)).collect()
    expected = brute_force_dedup(texts, 100) | {None: ([], original.encode())}
    assert collect_results(actual) == to_sorted_tuples(
        (doc_id, *expected[doc_id]) for doc_id, _ in rows
    )
    assert {row["a.b"] for row in actual} == {"extra"}


@pytest.mark.parametrize(("window", "lane_copies"), [(9, 8)])
def test_matches_brute_force_with_hot_keys_from_two_letter_alphabet(
    spark, as_if_large, window, lane_copies
):
    rng = random.Random(2)
    texts = {n: "".join(rng.choices("ab", k=rng.randint(0, 40))) for n in range(40)}
    actual = remove_repeated_spans(
        documents(spark, texts.items()), window, lane_copies
    ).collect()
    assert collect_results(actual) == to_sorted_tuples(
        (n, *expected) for n, expected in brute_force_dedup(texts, window).items()
    )


def test_deduplicates_shared_passage_across_texts_with_same_id(spark):
    passage = random_text(random.Random(3), 40)
    actual = remove_repeated_spans(
        documents(spark, [(1, f"A{passage}"), (1, f"B{passage}")])
    ).collect()
    assert sorted(len(row.kept) for row in actual) == [1, len(passage.encode()) + 1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_dedup_job_report_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    texts = read_texts(folder)
    expected = []
    for doc_id, (spans, remaining_bytes) in brute_force_dedup(texts, 100).items():
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        suffix_array_dedup(spark, str(folder)).collect()
    ) == to_sorted_tuples(expected)
