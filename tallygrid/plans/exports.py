"""Jobs that export files for users and downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallygrid.conventions import DEFAULT_CONVENTIONS, Conventions
from tallygrid.functions.keys import safe_directory_name
from tallygrid.operators.numbering import add_row_number_in_file_order, sort_for_write
from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.schemas import MASTER_INDICATOR
from tallygrid.sources.scratch import materialize
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import scoring, staged
from tallygrid.warehouse.dimensions import read_dimensions
from tallygrid.warehouse.surrogate_keys import SURROGATE_KEYS, with_surrogate_keys

STAGED_YEARS = (2013, 2014, 2015, 2016, 2017, 2018)


def export_threshold_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Export the indicator master as CSV with both manual and computed thresholds, and return it.

    The master's maintainers use this report to revise the manual thresholds.
    """
    tables = Tables(spark, data_dir)
    scorable_df = staged.scorable_rows(tables.staged_panel, conventions.aggregate_area)
    thresholds_df = scoring.compute_thresholds(scorable_df, conventions)
    master_df = tables.read_with_added_columns(MASTER_INDICATOR)
    report_df = materialize(scoring.threshold_report(master_df, thresholds_df))
    with resolve_output_folder(spark, output_dir, "thresholds").publishing() as release:
        release.write_csv("threshold_report", report_df.orderBy("row_no"))
    return report_df


def export_wide_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STAGED_YEARS,
) -> DataFrame:
    """Pivot the staged panel to one column per year, export it as CSV sheets, and return the rows.

    Output is partitioned by indicator so each folder can be sent to that indicator's reviewers.
    The `folders` table maps codes to folders, since codes that are not path-safe are hashed.
    """
    wide_df = materialize(
        staged.build_wide_series(Tables(spark, data_dir).staged_panel, years)
    )
    export_df = wide_df.withColumn("indicator", safe_directory_name("indicator_code"))
    with resolve_output_folder(spark, output_dir, "sheets").publishing() as release:
        # Including area in the sort key splits a large indicator across multiple tasks and files.
        release.write_csv(
            "sheets", export_df.orderBy("indicator", "area_code"), ["indicator"]
        )
        folders_df = export_df.selectExpr(
            "indicator_code", "concat('indicator=', indicator) AS folder"
        )
        release.write_csv("folders", folders_df.distinct())
    return wide_df


def sorted_fact_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staged panel with existing surrogate keys, sorted by value and indicator.

    The returned `sort_position` is the row number when the files are read in filename order.
    """
    tables = Tables(spark, data_dir)
    keyed_df = with_surrogate_keys(
        staged.select_staged_values(tables.staged_panel), read_dimensions(tables)
    )
    sort_cols = [asc_nulls_last("value"), "dim_indicator_id", "row_no"]
    fact_df = sort_for_write(
        keyed_df.select("row_no", *SURROGATE_KEYS, "value"), sort_cols
    )
    with resolve_output_folder(spark, output_dir, "fact").publishing() as release:
        exported_df = release.write("fact", fact_df)
    return add_row_number_in_file_order(exported_df, "sort_position").select(
        "row_no", "sort_position", *SURROGATE_KEYS, "value"
    )
