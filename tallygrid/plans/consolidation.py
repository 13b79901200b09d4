"""Jobs that transform sheet rows into cells, observations and the panel."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallygrid.conventions import CELL_KEY, SHEET_YEARS
from tallygrid.functions.numbers import UNIT_RULES, NumberRule, UnitRules
from tallygrid.operators.upsert import merge_values
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.schemas import STAGED_PANEL, build_source_layout
from tallygrid.sources.scratch import materialize
from tallygrid.sources.sheets import parse_sheet_records
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import cells, checks, inbox, observations, panel, staged
from tallygrid.warehouse.cells import finished_rows
from tallygrid.warehouse.masters import Axes

logger = logging.getLogger(__name__)

_ROW_IDS = ("row_id", "winning_row_id")

# Proposed rules: currency amounts use thousands separators, and `Index` is added as a unit.
PROPOSED_UNIT_RULES: UnitRules = {
    **UNIT_RULES,
    "Rupiah": NumberRule.WHOLE_NUMBER,
    "Index": NumberRule.DECIMAL_COMMA,
}


def unpivot_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SHEET_YEARS
) -> DataFrame:
    """Return one row per raw cell of the finished sheets, numbered by area, indicator and year.

    Nothing is parsed or dropped, so use this to audit the values an office actually submitted.
    """
    source_df = finished_rows(Tables(spark, data_dir).read(build_source_layout(years)))
    return cells.sort_raw_cells(source_df, years)


def convert_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each cell of a known indicator into a number, or a `status` explaining why it has none.

    Unparseable cells are also published as `rejects`, with their sheet and keys.
    """
    tables = Tables(spark, data_dir)
    source_df = cells.with_units(
        finished_rows(tables.source_rows), tables.master_indicator
    )
    parsed_df = cells.parse_cells(source_df)
    with resolve_output_folder(spark, output_dir, "rejects").publishing() as release:
        release.write("rejects", cells.get_rejected_cells(parsed_df))
    return parsed_df.select("row_id", "year", "unit", "raw_cell", "status", "value")


def reparse_with_unit_rules(
    spark: SparkSession, data_dir: str, unit_rules: UnitRules = PROPOSED_UNIT_RULES
) -> DataFrame:
    """Preview a parsing rule change by returning the affected cells with old and new results.

    Run this before passing different rules to a load job.
    """
    tables = Tables(spark, data_dir)
    source_df = cells.with_units(
        finished_rows(tables.source_rows), tables.master_indicator
    )
    return cells.compare_unit_rules(source_df, cells.STANDARD_RULES, unit_rules).select(
        "row_id",
        "year",
        "unit",
        "raw_cell",
        "old_status",
        "old_value",
        "new_status",
        "new_value",
    )


def quarantine_source_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sheet rows as `accepted_rows` and `quarantined_rows`, and return the latter.

    A row is quarantined if a key is null, unknown or ambiguous, or if a later row supersedes it.
    """
    tables = Tables(spark, data_dir)
    source_df = finished_rows(tables.source_rows)
    screened_df = observations.screen_rows(
        source_df, tables.master_area, tables.master_indicator
    )
    materialized_df = materialize(screened_df)
    with resolve_output_folder(spark, output_dir, "screening").publishing() as release:
        written_tables = release.write_all(
            {
                "accepted_rows": observations.accepted_rows(materialized_df),
                "quarantined_rows": observations.quarantined_rows(materialized_df),
            }
        )
    return written_tables["quarantined_rows"].select(
        "row_id", "sheet_name", "province", "indicator_id", "reason", "winning_row_id"
    )


def clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the valid value for each area, indicator and year.

    Each value comes from the latest row delivered for its series and keeps that row's `row_id`.
    The rest is quarantined.
    """
    with resolve_output_folder(
        spark, output_dir, "observations"
    ).publishing() as release:
        return _screen_source_rows(Tables(spark, data_dir)).write(release)


def consolidate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the dense panel of all areas, indicators and years, and return the written table.

    Cells without a valid observation have a null value. Data quality findings and the quarantine
    tables are published alongside it. Any job that reads `staged_panel` can use the output
    directory as input.
    """
    tables = Tables(spark, data_dir)
    source_df = finished_rows(tables.source_rows)
    axes = Axes.read(tables)
    key_usage_df = materialize(checks.count_key_usage(source_df))
    findings_df = checks.findings(
        {
            "domains": checks.find_unknown_keys(key_usage_df, axes),
            "grid_keys": checks.find_invalid_grid_keys(axes),
        }
    )
    with resolve_output_folder(spark, output_dir, "staging").publishing() as release:
        screening, _ = run_concurrently(
            spark,
            lambda: observations.screen_sheets(source_df, axes, usage=key_usage_df),
            lambda: release.write("findings", findings_df),
        )
        # Each cell is staged once, so row numbers must be unique but need not be ordered.
        row_no = monotonically_increasing_id().alias("row_no")
        panel_df = panel.build_dense_panel(screening.series, axes).select(row_no, "*")
        written_tables = release.write_all(
            {STAGED_PANEL.name: panel_df, **screening.quarantine}
        )
    return written_tables[STAGED_PANEL.name].drop("row_no")


def densify_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key grid left joined to the unparsed sheet cells.

    A cell delivered three times has three rows, and one never delivered has a row of nulls.
    """
    tables = Tables(spark, data_dir)
    return panel.build_raw_panel(finished_rows(tables.source_rows), Axes.read(tables))


def grid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell the offices are expected to fill, with names and units from master data.

    A key with two spellings in a master table appears under both.
    """
    return panel.build_key_grid(Axes.read(Tables(spark, data_dir)))


def grid_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid denormalized with all three master tables, for tools that cannot join.

    If a master row is duplicated, the attributes come from the first occurrence.
    """
    return panel.build_attribute_grid(Axes.read(Tables(spark, data_dir)))


def reload_with_late_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the observations, apply late-arriving inbox sheets, and return the changed cells.

    Earlier sheets are not revalidated: a late row replaces its entire series. The second release
    contains the quarantined records of both runs, and each row's ID identifies its source.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "observations")
    axes = Axes.read(tables)
    files_df = inbox.get_finished_files(tables.inbox_files)
    late_rows_df = inbox.to_source_rows(
        parse_sheet_records(files_df, inbox.SHEET_HEADERS)
    )

    def run_initial_load() -> tuple[observations.Screening, DataFrame]:
        source_df = finished_rows(tables.source_rows)
        screened_df = observations.screen_rows(source_df, axes.area, axes.indicator)
        delivery_ids = {
            name: inbox.build_delivery_id(False, col(name), lit(0)) for name in _ROW_IDS
        }
        screening = observations.Screening.of(
            screened_df.withColumns(delivery_ids), axes.year
        )
        with output.publishing() as initial_release:
            return screening, screening.write(initial_release, with_raw_cells=True)

    def screen_late_rows() -> observations.Screening:
        return observations.screen_sheets(materialize(late_rows_df), axes)

    (initial_screening, initial_df), late_screening = run_concurrently(
        spark, run_initial_load, screen_late_rows
    )
    with output.publishing() as release:
        run_concurrently(
            spark,
            lambda: initial_screening.followed_by(late_screening).write(
                release, with_raw_cells=True
            ),
            lambda: release.write("refused_files", inbox.refused_files(files_df)),
        )
    return observations.diff_late_cells(initial_df, late_screening.cells)


def account_source_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload with the late files and return the outcome of every non-empty source cell.

    The reconciliation uses only the published tables, so it verifies that they lose no data.
    """
    output = resolve_output_folder(spark, output_dir, "observations")
    reload_with_late_files(spark, data_dir, str(output.root))
    return observations.get_cell_outcomes(output.latest()).selectExpr(
        "IF(row_id.is_late, 'file', 'sheet') AS origin",
        "row_id.source_id",
        "row_id.record_no",
        "year",
        "raw_cell",
        "outcome",
        "area_code",
        "indicator_code",
        "value",
    )


def upsert_panel_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the sheet values into the stored panel, and return it with each cell's `outcome`.

    The stored panel is initialized from the staged panel. Years that the sheets do not cover are
    retained.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "panel")

    def initialize_from_staging() -> None:
        if output.latest() is None:
            with output.publishing() as initial_release:
                staged_df = staged.cast_keys_to_string(
                    staged.get_latest_staged_rows(tables.staged_panel)
                )
                initial_release.write("panel_values", staged_df.drop("row_no"))

    screening, _ = run_concurrently(
        spark, lambda: _screen_source_rows(tables), initialize_from_staging
    )
    with output.publishing() as release:
        is_sheet_year = col("year").isin([str(year) for year in screening.rules.years])
        target_df = output.read("panel_values")
        merged_df = merge_values(
            target_df, screening.observations, CELL_KEY, is_sheet_year
        )
        merged_df = release.write_all(
            {"panel_values": merged_df, **screening.quarantine}
        )["panel_values"]
        summary_df = release.write(
            "merge_summary", merged_df.groupBy("outcome").count()
        )
    logger.info("cells by outcome: %s", dict(summary_df.collect()))
    return merged_df


def _screen_source_rows(tables: Tables) -> observations.Screening:
    return observations.screen_sheets(
        finished_rows(tables.source_rows), Axes.read(tables)
    )
