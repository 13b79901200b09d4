import random

from tallygrid.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    template_lines,
)
from tests.llm.corpus import documents, to_sorted_tuples, random_text

RULES = TemplateConfig(min_documents=3)


def test_variable_fields_become_wildcards(spark):
    # The names and addresses are fictional.
    authors = ["ada"] * 5 + ["bo", "cy"]
    texts = [f"This page was written by {author} for the archive" for author in authors]
    texts += [
        f"Page  {n}\tof 9, mail {name}@example.org" for n, name in enumerate("abc")
    ]
    texts += [
        "This page was lost in a flood last spring",
        "seen twice only",
        "seen twice only",
    ]
    actual_df = template_lines(documents(spark, enumerate(texts)), RULES)
    actual_df = actual_df.select("document.doc_id", "template", "n_documents")
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        [(n, "This page was written by <*> for the archive", 7) for n in range(7)]
        + [(n, "Page <*> of <*> mail <*>", 3) for n in range(7, 10)]
    )


def test_drops_only_template_lines_from_edge_case_rows(spark, as_if_large):
    rng = random.Random(1)
    body = [random_text(rng, 12) for _ in range(4)]
    long_body = "\n".join(random_text(rng, 8) for _ in range(20_000))
    cases = [
        (
            1,
            f"Copyright 2019\n{body[0]}\n\n{body[1]}\n",
            f"{body[0]}\n\n{body[1]}\n",
            5,
            1,
        ),
        (1, f"{body[2]}\nCopyright 2020\r", body[2], 2, 1),
        (None, "Copyright 2021", "", 1, 1),
        (2, f"{long_body}\nCopyright 2022", long_body, 20_001, 1),
        (3, None, None, 0, 0),
        (4, "", "", 0, 0),
        (5, "la la\n" * 4, "la la\n" * 4, 5, 0),
        (6, "x" * 300_000 + " 1", "x" * 300_000 + " 1", 1, 0),
        *[(7, body[3], body[3], 1, 0)] * 3,
    ]
    cleaned_df = drop_template_lines(
        documents(spark, [case[:2] for case in cases]), RULES
    )
    actual = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "lines"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (case[0], *case[2:], "extra") for case in cases
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()


def test_short_lines_may_differ_in_one_field(spark):
    # The names are fictional.
    prefixes = ["Article was written by", "Photo taken by"]
    names = ["Ada", "Bo", "Cy"]
    texts = [f"{prefix} {name}" for prefix in prefixes for name in names]
    texts += [f"We went to {place}" for place in ("the lake", "a fair", "bed early")]
    texts += [
        f"It was a very {suffix}" for suffix in ("cold day", "long road", "old house")
    ]
    actual_df = template_lines(documents(spark, enumerate(texts)), RULES)
    actual_df = actual_df.select("document.doc_id", "template", "n_documents")
    assert to_sorted_tuples(actual_df.collect()) == [
        (n, f"{prefixes[n // 3]} <*>", 3) for n in range(6)
    ]
