"""Tests for column expressions: key formatting, number parsing, grading and CSV parsing."""

import csv
import io
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tallygrid.functions.csv_text import csv_fields, parse_csv_header, split_csv_records
from tallygrid.functions.grades import assign_grade
from tallygrid.functions.keys import zero_pad_code, parse_integer
from tallygrid.warehouse.cells import SheetRules, parse_cells
from tests.tables import make_df, collect_sorted_rows

# (unit, whether the sheet stores numbers, raw cell, status, value); invalid inputs are synthetic.
PARSE_CASES = [
    ("%", False, "12,5", "ok", 12.5),
    ("Average", None, " 12.5 ", "ok", 12.5),
    ("%", False, ",5", "ok", 0.5),
    ("%", False, "-2e1", "ok", -20.0),
    ("Count", False, "1.234", "ok", 1234.0),
    ("Count", None, "12,5", "ok", 125.0),
    ("Count", True, "12.9", "ok", 12.0),
    ("Count", True, "-1.9", "ok", -1.0),
    ("Count", True, "1e30", "ok", 1e30),
    ("Rupiah", False, "1.500", "ok", 1.5),
    ("Rupiah", False, "5.", "ok", 5.0),
    ("Count", True, "1,234", "bad_number", None),
    ("Count", True, "1e999", "bad_number", None),
    ("Rupiah", False, "1.500.000", "bad_number", None),
    *(
        ("%", False, junk, "bad_number", None)
        for junk in ["12%", " - ", "1d", "inf", "1_0", "9\n"]
    ),
    *((unit, False, "5", "bad_unit", None) for unit in ["Index", "count", None]),
    *(("Index", False, blank, "missing", None) for blank in [None, "", "-", "NaN"]),
]


def test_cells_are_parsed_by_unit(spark):
    rows = [(row_id, *case[:3]) for row_id, case in enumerate(PARSE_CASES)]
    df = make_df(
        spark, "row_id long, unit string, numeric_cells boolean, y2030 string", rows
    )
    parsed = parse_cells(df, SheetRules(years=[2030]))
    actual = collect_sorted_rows(
        parsed, "row_id", "unit", "numeric_cells", "raw_cell", "status", "value"
    )
    assert [row[1:] for row in actual] == PARSE_CASES


def test_spreadsheet_numbers_convert_to_zero_padded_codes(spark):
    codes = {
        "0.0": "00",
        "5": "05",
        "123.0": "123",
        "-1.0": "-1",
        "1E3": "1000",
        "x": None,
    }
    codes["9007199254740993.0"] = "9007199254740993"
    cells = make_df(spark, "cell string", [(cell,) for cell in codes])
    padded = cells.withColumn("id", parse_integer("cell")).select(
        "cell", zero_pad_code("id")
    )
    assert dict(padded.collect()) == codes


def test_grade_thresholds_are_exclusive(spark):
    cases = [
        ("01", 41.0, 40.0, 20.0, 10.0, "A"),
        ("01", 40.0, 40.0, 20.0, 10.0, "B"),
        ("01", 10.0, 40.0, 20.0, 10.0, "D"),
        ("01", 30.0, math.nan, None, 10.0, "C"),
        ("01", 30.0, None, None, None, "D"),
        ("01", 15.0, 10.0, 20.0, 40.0, "A"),
        ("01", None, 40.0, 20.0, 10.0, None),
        ("00", 99.0, 40.0, 20.0, 10.0, None),
    ]
    schema = (
        "area_code string, value double, a double, b double, c double, expected string"
    )
    graded = make_df(spark, schema, cases).withColumn(
        "grade", assign_grade(["a", "b", "c"])
    )
    assert graded.where("NOT grade <=> expected").collect() == []


FIELDS = st.text(alphabet='ab,"\r\n \\\N{DECIDUOUS TREE}', max_size=6)
SHEETS = st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=4)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(SHEETS, min_size=20, max_size=20), st.sampled_from(["", "\r\n"]))
def test_csv_text_round_trips(spark, sheets, suffix_to_strip):
    texts = []
    for sheet in sheets:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(sheet)
        texts.append((buffer.getvalue().removesuffix(suffix_to_strip),))
    parsed = make_df(spark, "text string", texts).select(
        transform(split_csv_records(col("text")), csv_fields),
        parse_csv_header(col("text")),
    )
    assert [tuple(row) for row in parsed.collect()] == [
        (s, s[0] if s else []) for s in sheets
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a,"' + 'say ""hi"",\n' * 100_000 + '"'
    header = (
        make_df(spark, "text string", [(text,)])
        .select(parse_csv_header(col("text")))
        .first()[0]
    )
    assert header == ["a", 'say "hi",\n' * 100_000]
