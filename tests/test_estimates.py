"""Test that sketches stay within their error bounds and number repairs recover intended values."""

import random

import numpy as np
import pytest

from tallygrid.analytics.number_repair import propose_repairs
from tallygrid.plans.quality import approx_distinct_areas, repair_misread_numbers
from tallygrid.plans.scoring import approx_percentile_positions, approx_thresholds
from tallygrid.warehouse.cells import SheetRules
from tests.comparison import load_expected_table
from tests.tables import make_df, collect_sorted_rows, write_tables


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_approx_thresholds_are_within_rank_error_bound(spark, folder):
    estimates = {
        row.indicator_code: row for row in approx_thresholds(spark, folder).collect()
    }
    groups = (
        load_expected_table("scorable_rows", folder)
        .to_pandas()
        .groupby("indicator_code")["value"]
    )
    assert set(estimates) == set(groups.groups)
    for code, values in groups:
        assert estimates[code].row_count == len(values)
        for quantile, estimate in zip(
            [0.7, 0.55, 0.4], estimates[code][2:], strict=True
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_percentile_ranks_are_monotonic_and_within_half_a_point(spark, folder):
    estimates_df = approx_percentile_positions(spark, folder).select(
        "row_no", "q_position"
    )
    exact_pdf = load_expected_table("scorable_rows", folder).to_pandas()
    joined_pdf = exact_pdf.merge(
        estimates_df.toArrow().to_pandas(), how="outer", validate="1:1"
    )
    assert len(joined_pdf) == len(exact_pdf)
    assert (joined_pdf["q_position"].isna() == (joined_pdf["n"] == 1)).all()
    joined_pdf = joined_pdf[joined_pdf["n"] > 1].sort_values(
        ["indicator_code", "value"]
    )
    error = (
        joined_pdf["q_position"] - 100 * joined_pdf["smaller"] / (joined_pdf["n"] - 1)
    ).abs()
    assert (error <= 0.5 + 100 / (joined_pdf["n"] - 1)).all()
    assert joined_pdf["q_position"].between(0, 100).all()
    assert joined_pdf.groupby("indicator_code")[
        "q_position"
    ].is_monotonic_increasing.all()
    assert (
        joined_pdf.groupby(["indicator_code", "value"])["q_position"].nunique().max()
        == 1
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    finished_pdf = load_expected_table("finished_rows", folder).to_pandas()
    estimates = approx_distinct_areas(spark, folder).collect()
    assert len(estimates) == finished_pdf["indicator_id"].nunique(dropna=False) + 1
    for is_total, indicator, row_count, *approx_counts in estimates:
        group_pdf = (
            finished_pdf
            if is_total
            else finished_pdf[finished_pdf["indicator_id"].isin([indicator])]
        )
        assert row_count == len(group_pdf)
        exact_counts = (
            group_pdf[["province", "sheet_name"]].nunique(dropna=False).tolist()
        )
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_distinct_counts_return_single_zero_total_for_empty_input(
    spark, tmp_path
):
    assert collect_sorted_rows(
        approx_distinct_areas(spark, write_tables(tmp_path))
    ) == [(True, None, 0, 0, 0)]


def test_proposes_repairs_for_each_evidence_type(spark):
    # Each row is (sheet_name, unit, y1, y2). The malformed numbers are synthetic.
    rows = [
        ("points", "Rupiah", "1.655.783", None),
        ("points", "Rupiah", "3.000.000", None),
        ("points", "Rupiah", "528.807", "-"),
        ("points", "Rupiah", "2.125", "2.4"),
        ("plain", "Rupiah", "723,643", "896001"),
        ("plain", "Rupiah", "Rp 291905", "270693"),
        ("plain", "Rupiah", "1.500", None),
        ("other", "Count", "12,5", "13"),
        ("other", "Count", "2.466", "#REF!"),
        ("other", "%", "12%", "85,06"),
    ]
    wide_df = make_df(
        spark,
        "row_id long, sheet_name string, unit string, y1 string, y2 string",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    ).selectExpr(
        "*", "'Alder' AS province", "'X' AS indicator_id", "false AS numeric_cells"
    )
    repairs_df = propose_repairs(wide_df, SheetRules(years=[1, 2]))
    assert collect_sorted_rows(
        repairs_df, "raw_cell", "repaired_value", "evidence", "is_plausible"
    ) == [
        ("#REF!", None, "none", None),
        ("1.500", None, "none", None),
        ("1.655.783", 1655783.0, "notation", None),
        ("12%", 12.0, "notation", False),
        ("12,5", 12.5, "notation", True),
        ("2.125", 2.125, "other_years", True),
        ("3.000.000", 3000000.0, "notation", None),
        ("528.807", 528807.0, "sheet_habit", None),
        ("723,643", 723643.0, "other_years", True),
        ("Rp 291905", 291905.0, "notation", True),
    ]


def test_recovers_amounts_with_thousands_separators(spark, tmp_path):
    rng, rows, expected = random.Random(2), [], {}
    for row_id in range(600):
        separator = ".,"[row_id % 2]
        base_amount = 10 ** rng.uniform(3.2, 7)
        row = {
            "row_id": row_id,
            "sheet_name": f"{row_id % 20}_cleaned",
            "indicator_id": "PAY",
        }
        for year in range(2018, 2024):
            amount = int(base_amount * rng.uniform(0.8, 1.2))
            row[f"y{year}"] = str(amount)
            if rng.random() < 0.7:
                row[f"y{year}"] = f"{amount:,}".replace(",", separator)
                expected[row_id, str(year)] = amount
        rows.append(row)
    master_rows = [{"indicator_code": "PAY", "unit": "Rupiah"}]
    folder = write_tables(tmp_path, source_rows=rows, master_indicator=master_rows)
    repairs = repair_misread_numbers(spark, folder).collect()
    actual = {(row.row_id, row.year): row.repaired_value for row in repairs}
    assert set(actual) == set(expected)
    assert (
        np.mean([actual[cell_key] == amount for cell_key, amount in expected.items()])
        >= 0.99
    )
