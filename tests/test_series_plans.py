"""Tests that time series jobs share a single shuffle with panel deduplication."""

from tallygrid.analytics.series import find_implausible_values
from tallygrid.conventions import CELL_KEY, SERIES_KEY
from tallygrid.operators.dedupe import keep_last_repartitioned
from tallygrid.operators.sizing import compute_task_count
from tallygrid.plans.quality import value_outliers
from tests.tables import (
    make_records,
    collect_sorted_rows,
    get_shuffled_columns,
    write_tables,
)


def test_value_outliers_uses_single_shuffle_on_large_panel(
    spark, tmp_path, as_if_large, capsys
):
    values = [(2013, 900.0), (2013, 2.0), (2014, 3.0), (2015, 400.0)]
    cells = make_records(
        "area_code indicator_code year value", *((1, "NET", *v) for v in values)
    )
    outliers_df = value_outliers(spark, write_tables(tmp_path, staged_panel=cells))
    assert len(get_shuffled_columns(outliers_df, capsys)) == 1
    assert collect_sorted_rows(outliers_df) == [
        (1, "NET", 2015, 400.0, 3.0, "too_large")
    ]


def test_series_partitions_stay_bounded_with_skewed_cell_key(spark, as_if_large):
    df = spark.range(12_000).selectExpr(
        "id AS row_no",
        "least(id, 6000) AS area_code",
        "string(id DIV 6000) AS indicator_code",
        "int(2013 + id DIV 6000) AS year",
        "double(11998 - id) AS value",
        "false AS is_percent",
    )
    outliers_df = find_implausible_values(
        keep_last_repartitioned(df, CELL_KEY, SERIES_KEY, rows_per_task=500)
    )
    assert outliers_df.rdd.getNumPartitions() == compute_task_count(spark, 12_000, 500)
    assert collect_sorted_rows(outliers_df) == [
        (6000, "1", 2014, -1.0, None, "negative")
    ]
