import random

import pyarrow.parquet as pq

from tallygrid.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tallygrid.llm.jobs import template_decontamination
from tests.llm.corpus import documents, to_sorted_tuples, random_text

# The questions and the people in them are fictional.
QUESTION_TEMPLATE = "{} walks {} {} to school and then {} cycles {} {} back. How far does {} travel today?"
ITEM = QUESTION_TEMPLATE.format("Mira", 3, "km", "Mira", 12, "km", "Mira")
SHORT_ITEM = "name the longest river in town"
ITEMS = [(1, ITEM), (5, ITEM), (2, SHORT_ITEM), (3, "yes or no"), (4, None), (None, "")]


def make_benchmark_df(spark, items=ITEMS):
    return documents(spark, items, "item_id bigint, text string")


def test_flags_quoted_and_consistently_reparameterised_items(spark):
    filler = random_text(random.Random(1), 100_000)
    clean = (False, False, [])
    quoted = (True, False, [1])
    reparameterised = (True, True, [1])
    cases = [
        (1, f"{filler} {ITEM}", quoted),
        (2, "“" + ITEM.upper().replace(" ", " \n") + "”", quoted),
        (
            3,
            QUESTION_TEMPLATE.format(
                "Élan", "seven", "miles", "Élan", "1,250.5", "miles", "Élan"
            ),
            reparameterised,
        ),
        (4, QUESTION_TEMPLATE.format("Tom", 5, "km", "Ana", 8, "km", "Joe"), clean),
        (5, QUESTION_TEMPLATE.format("Tom", 5, "km", "Tom", 5, "km", "Tom"), clean),
        (6, f"{SHORT_ITEM}: {ITEM}", (True, False, [1, 2])),
        (7, "yes or no, name the longest", clean),
        (8, "river in town", clean),
        (1, filler, clean),
        (None, ITEM, quoted),
        (None, ITEM, quoted),
        (None, None, clean),
        (9, "", clean),
    ]
    flagged_df = flag_contaminated(
        documents(spark, [case[:2] for case in cases]), make_benchmark_df(spark)
    )
    actual_df = flagged_df.select(
        "doc_id", "text", "contaminated", "reparameterised", "item_ids"
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        (*case[:2], *case[2]) for case in cases
    )


def test_match_reports_byte_offsets_of_item(spark, as_if_large):
    text = f"déjà vu: {ITEM} fin"
    (match,) = benchmark_matches(
        documents(spark, [(1, text)]), make_benchmark_df(spark)
    ).collect()
    assert text.encode()[match.start : match.stop].decode() == ITEM.rstrip("?")


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    df = documents(spark, [(1, ITEM)])
    assert drop_contaminated(df, make_benchmark_df(spark, [])).collect() == df.collect()
    assert drop_contaminated(documents(spark, []), make_benchmark_df(spark)).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, data_root):
    folder = data_root / "sf0.001"
    items = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    rows = pq.read_table(folder / "documents.parquet").to_pylist()
    expected = {
        row["doc_id"] for row in rows if any(item in row["text"] for item in items)
    }
    actual = (
        template_decontamination(spark, str(folder)).where("contaminated").collect()
    )
    assert expected and {row.doc_id for row in actual} == expected


def test_item_with_many_slots_requires_full_match(spark):
    # The questions and the people in them are fictional.
    format_question = "{} runs {} {} in {} minutes. How fast is {}?".format
    items = [
        format_question("Mira", 3, "km", 20, "Mira"),
        "Mira owes Tom 5 euros",
        "Ada Bo Cy Di Ed",
    ]
    cases = [
        (format_question("Tom", 5, "miles", 40, "Tom"), True, [0]),
        (items[0], False, [0]),
        (format_question("Tom", 5, "miles", 40, "Ana"), False, []),
        ("Tom runs 5 miles in 40 minutes. How fast is that?", False, []),
        ("so Ana owes Joe nine dollars now", True, [1]),
        ("Ana owes Ana nine dollars", False, []),
        (items[2], False, [2]),
        ("Tom Ana Joe Mira Lee", False, []),
    ] * 2
    df = documents(spark, [(1, case[0]) for case in cases])
    flagged_df = flag_contaminated(df, make_benchmark_df(spark, enumerate(items)))
    actual_df = flagged_df.select("text", "reparameterised", "item_ids")
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(cases)
