"""Generate small, skewed tables of edge-case values, with a third of the rows on one hot key.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

from tallygrid.conventions import EMPTY_ATTRIBUTE_PLACEHOLDER, SHEET_YEARS
from tallygrid.sources.schemas import INDICATOR_ATTRIBUTES, SOURCE_ROWS

AREA_CODES = [
    0,
    1,
    2,
    5,
    9,
    10,
    11,
    12,
    13,
    14,
    99,
    100,
    123,
    -1,
    -20,
    2**53 + 1,
    2**63 - 1,
]
AREA_NAMES = [
    "Whole Country",
    "Alder",
    "Birch, North",
    'The "Narrows"',
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Two\nLines",
    "Two\r\nLines",
    "Back\\slash\\",
    " Padded ",
    "",
    "null",
    "\N{DECIDUOUS TREE}wood",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}ld",
    "Elder",
    "aaab",
    "x" * 300,
    "Far",
]
MISSPELT_NAMES = [
    "alder",
    "Alder  ",
    "lder",
    "Aledr",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "wood",
    "aab",
    "x" * 299 + "y",
    "Q",
    EMPTY_ATTRIBUTE_PLACEHOLDER,
    None,
]
UNITS = {
    "NET": "%",
    "AVG": "Average",
    "CNT": "Count",
    "PAY": "Rupiah",
    "IDX": "Index",
    "a/ =": "%",
}
INDICATORS = [*UNITS, "net", "", None]
CELLS = [
    *(
        "12,5",
        "12.50",
        "1.234",
        "2,466",
        "7",
        "7",
        "-3",
        "+7",
        ".5",
        "5.",
        " 8 ",
        "2e1",
        "-1.9",
    ),
    *(
        "0",
        "-0",
        "1.500.000",
        "1.234,5",
        "12%",
        "1d",
        "0x1p3",
        "1_000",
        "inf",
        "1e999",
        "9\n",
    ),
    *("-", " - ", "", "NaN", "nan", " nan", ".", "\t4", None, None),
]
YEARS = [2011, 2013, 2014, 2015, 2016, 2017, 2018]
INVALID_VALUES = [math.nan, math.inf, -math.inf, None]
VALUES = [0.0, -0.0, 1.0, 1.0, 2.5, 100.0, 101.0, -4.0, 1e-3, 1e6, *INVALID_VALUES]
THRESHOLDS = [1.0, 2.5, 12.5, 50.0, 50.0, 80.0, math.nan, math.inf, None]
LABELS = ["R1", "R1", "R2", "r1", "", EMPTY_ATTRIBUTE_PLACEHOLDER, None]
INCOME_LEVELS = ["L", "L", "H", "H", "LM", "UM", "l", EMPTY_ATTRIBUTE_PLACEHOLDER, None]
SHEET_NAMES = [
    "a_cleaned",
    "a_cleaned",
    "b +%cleaned",
    "uncleaned",
    "c_Cleaned",
    "d_cleaned_old",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "source_rows": generator.table("row_id", 450, generator.source_row),
        "staged_panel": generator.table("row_no", 1500, generator.staged_row),
        "master_area": generator.table("row_no", 36, generator.master_area_row),
        "master_income": generator.table("row_no", 30, generator.income_row),
        "master_indicator": generator.table("row_no", 24, generator.indicator_row),
        "master_year": generator.table("row_no", 12, generator.year_row),
        "dim_area": generator.table("id", 30, generator.stored_area_row),
        "dim_indicator": generator.table("id", 12, generator.stored_indicator_row),
        "dim_year": generator.table("id", 9, generator.stored_year_row),
        "inbox_files": generator.listing(40),
    }


class _RandomDataGenerator(random.Random):
    def table(self, id_column: str, num_rows: int, make_row) -> list[dict]:
        row_ids = self.sample(range(-num_rows, 4 * num_rows), num_rows)
        return [
            {id_column: row_id, **make_row(is_hot=i % 3 == 0)}
            for i, row_id in enumerate(row_ids)
        ]

    def listing(self, num_files: int) -> list[dict]:
        files = self.table("file_id", num_files, self.inbox_file)
        return files + self.choices(files, k=num_files // 2)

    def area(self, is_hot: bool) -> tuple[int | None, str | None]:
        index = 1 if is_hot else self.randrange(len(AREA_CODES))
        code, name = AREA_CODES[index], AREA_NAMES[index]
        if not is_hot and self.random() < 0.2:
            return self.choice(
                [(None, name), (code, None), (code, self.choice(AREA_NAMES[2:]))]
            )
        return code, name

    def sheet_keys(self, is_hot: bool) -> list[str | None]:
        if is_hot:
            return ["Alder", "NET"]
        return [self.choice(AREA_NAMES * 3 + MISSPELT_NAMES), self.choice(INDICATORS)]

    def source_row(self, is_hot: bool) -> dict:
        return {
            "sheet_name": self.choice(SHEET_NAMES),
            "entered_at": self.choice([None, *[self.moment()] * 9]),
            "numeric_cells": self.choice([True, False, None]),
            **dict(zip(["province", "indicator_id"], self.sheet_keys(is_hot))),
            **{
                f"y{year}": self.choice(CELLS[:2] if is_hot else CELLS)
                for year in SHEET_YEARS
            },
        }

    def moment(self) -> datetime:
        midnight = datetime(self.choice([1970, 2024]), 1, 1, tzinfo=UTC)
        return midnight + self.choice([-1, 0, 1]) * timedelta(
            microseconds=self.choice([1, 10**11])
        )

    def staged_row(self, is_hot: bool) -> dict:
        code, name = self.area(is_hot=False)
        indicator = "NET" if is_hot else self.choice(INDICATORS)
        typical_value = 7.0 if is_hot else self.randrange(1, 10_000) / 100
        return {
            "area_code": code,
            "area_name": name,
            "indicator_code": indicator,
            "unit": UNITS.get(indicator),
            "year": self.choice([*YEARS * 3, None]),
            "value": typical_value if self.random() < 0.7 else self.choice(VALUES),
        }

    def master_area_row(self, is_hot: bool) -> dict:
        code, name = self.area(is_hot)
        labels = self.labels("area_type", "region_group", "id_region")
        return {"id": code, "area_name": name, **labels}

    def income_row(self, is_hot: bool) -> dict:
        name = self.sheet_keys(is_hot)[0]
        level = self.choice(INCOME_LEVELS)
        return {
            "provinsi": name,
            "id_pendapatan": level,
            **self.labels("tingkat_pendapatan"),
        }

    def indicator_row(self, is_hot: bool) -> dict:
        code = "NET" if is_hot else self.choice(INDICATORS)
        return {
            "indicator_code": code,
            "indicator_name": self.choice([*AREA_NAMES[2:5], None]),
            "unit": (
                UNITS.get(code) if self.random() < 0.9 else self.choice(["count", None])
            ),
            **self.labels(
                "category_id", "category", "sub_category_id", "sub_category", "area_id"
            ),
            **{f"threshold_grade_{grade}": self.choice(THRESHOLDS) for grade in "abc"},
        }

    def year_row(self, is_hot: bool) -> dict:
        year = 2018 if is_hot else self.choice([*SHEET_YEARS, 2024, None])
        return {"year": year, **self.labels("notes", "survey_wave")}

    def stored_area_row(self, is_hot: bool) -> dict:
        code, name = self.area(is_hot)
        labels = self.labels(
            "area_type", "region_code", "region_name", "income_level_name"
        )
        level = self.choice(INCOME_LEVELS)
        return {
            "area_code": code,
            "area_name": name,
            "income_level_code": level,
            **labels,
        }

    def stored_indicator_row(self, is_hot: bool) -> dict:
        return {
            "indicator_code": self.sheet_keys(is_hot)[1],
            **self.labels(*INDICATOR_ATTRIBUTES),
        }

    def stored_year_row(self, is_hot: bool) -> dict:
        year = 2018 if is_hot else self.choice([*YEARS, 2019, None])
        return {"year": year, **self.labels("note")}

    def labels(self, *columns: str) -> dict:
        return {column: self.choice(LABELS) for column in columns}

    def inbox_file(self, is_hot: bool) -> dict:
        return {
            "folder": self.choice(["inbox"] * 8 + ["inbox/old", "Inbox"]),
            "file_name": SHEET_NAMES[0] if is_hot else self.choice(SHEET_NAMES),
            "kind": self.choice(["spreadsheet"] * 9 + ["document"]),
            "content": self.choice([None, "", "\n\n", *[self.sheet_text()] * 15]),
        }

    def sheet_text(self) -> str:
        header = [
            *SOURCE_ROWS.headers,
            *self.sample(["No", "2023", "a,b", ""], self.randrange(3)),
        ]
        self.shuffle(header)
        if self.random() < 0.2:
            header[0] += " "
        rows = [[]] * self.randrange(2) + [header]
        for _ in range(self.randrange(12)):
            keys = dict(
                zip(["Province", "Indicator ID"], self.sheet_keys(is_hot=False))
            )
            fields = [
                keys[name] if name in keys else self.choice(CELLS) for name in header
            ]
            rows.append(
                self.choice([fields] * 5 + [fields[:3], [*fields, "surplus"], [], [""]])
            )
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(rows)
        byte_order_mark = self.choice(["", "\N{BYTE ORDER MARK}"])
        return byte_order_mark + buffer.getvalue().removesuffix(
            self.choice(["", line_ending])
        )
