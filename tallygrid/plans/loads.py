"""Jobs that load the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrid.conventions import CELL_KEY, DEFAULT_CONVENTIONS, Conventions
from tallygrid.functions.grades import THRESHOLD_COLUMNS
from tallygrid.operators.numbering import sort_for_write
from tallygrid.plans.consolidation import consolidate_panel
from tallygrid.plans.scoring import score_panel
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.schemas import MASTER_INDICATOR
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import contents, facts, scoring, staged
from tallygrid.warehouse.inputs import STRICT_CHECKS, LoadValidationError
from tallygrid.warehouse.load import LoadResult, run_load, run_staged_load

logger = logging.getLogger(__name__)


def load_graded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a star schema graded by the master's manual thresholds, and return the fact table.

    The fact table has a row for every area, indicator and year, so dashboards can show missing
    values as well as grades.
    """
    return _run_warehouse_load(spark, data_dir, output_dir, facts.GRADED).release.read(
        "fact"
    )


def load_percentile_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a star schema of percentile ranks, and return the fact table.

    Only reported cells get a row. Percentiles normalize indicators with different units to a
    common 0-100 scale.
    """
    return _run_warehouse_load(
        spark, data_dir, output_dir, facts.PERCENTILE
    ).release.read("fact")


def load_quantile_graded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a star schema graded by per-indicator quantiles, and return the fact table.

    No manual thresholds are needed: roughly the top 30% of an indicator's values are graded A.
    """
    return _run_warehouse_load(
        spark, data_dir, output_dir, facts.QUANTILE_GRADED
    ).release.read("fact")


def load_staged_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimensions and graded facts from a staged panel, and return the fact table.

    Use this when the source sheets are no longer available. Staged rows are loaded as is,
    including duplicates; rows with an unknown key are dropped.
    """
    warehouse_path = str(resolve_output_folder(spark, output_dir, "warehouse").root)
    release = run_staged_load(
        spark, data_dir, data_dir, warehouse_path, initial_dimensions=data_dir
    )
    return release.read("fact")


def load_in_two_halves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Stage the panel, then load and score it from staging, and return the results per cell.

    Downstream steps read the panel only from staging, so they can run later or on another cluster.
    """
    staging_path = str(resolve_output_folder(spark, staging_dir, "staging").root)
    warehouse_path = str(resolve_output_folder(spark, output_dir, "warehouse").root)
    consolidate_panel(spark, data_dir, staging_path)
    release, scores_df = run_concurrently(
        spark,
        lambda: run_staged_load(
            spark, staging_path, data_dir, warehouse_path, initial_dimensions=data_dir
        ),
        lambda: score_panel(spark, staging_path),
    )
    percentiles_df = staged.cast_keys_to_string(
        scores_df.where("q_position IS NOT NULL")
    )
    fact_df = contents.read_fact_with_business_keys(release)
    # Null cells have no percentile, so skipping them in the join avoids shuffling most of the grid.
    non_null_df = fact_df.where("value IS NOT NULL").join(
        percentiles_df.select(*CELL_KEY, "q_position").hint("merge"),
        list(CELL_KEY),
        "left",
    )
    return non_null_df.unionByName(
        fact_df.where("value IS NULL"), allowMissingColumns=True
    )


def adopt_computed_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    master_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Update the indicator master with computed thresholds, reload, and count the new grades.

    The revised master is published to `master_dir` with all its columns and original headers,
    then read back like any other master. Returns one row per master row.
    """
    tables = Tables(spark, data_dir)
    master_output = resolve_output_folder(spark, master_dir, "masters")
    scorable_df = staged.scorable_rows(tables.staged_panel, conventions.aggregate_area)
    revised_master_df = scoring.with_adopted_thresholds(
        tables.read_with_added_columns(MASTER_INDICATOR),
        scoring.compute_thresholds(scorable_df, conventions),
    )
    column_to_header = {
        name: header for header, name in MASTER_INDICATOR.headers.items()
    }
    with master_output.publishing() as master_release:
        export_df = (
            sort_for_write(revised_master_df, ["row_no"])
            .drop("row_no")
            .withColumnsRenamed(column_to_header)
        )
        master_release.write_csv(f"{MASTER_INDICATOR.name}.csv", export_df)

    release = run_staged_load(
        spark,
        data_dir,
        data_dir,
        str(resolve_output_folder(spark, output_dir, "warehouse").root),
        initial_dimensions=data_dir,
        revised_masters=str(master_output.root),
        conventions=conventions,
    )
    reloaded_master_df = Tables(
        spark, str(master_output.root)
    ).master_indicator.selectExpr(
        "row_no AS line_no",
        "indicator_code",
        "indicator_name",
        "unit",
        *THRESHOLD_COLUMNS,
    )
    return contents.with_grade_counts(reloaded_master_df, release)


def load_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the graded load and return one count per stage, from sheets read to grades assigned.

    A sharp change in a count between runs identifies the stage at which a delivery went wrong.
    """
    return _run_warehouse_load(spark, data_dir, output_dir, facts.GRADED).stage_sizes()


def strict_load_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Run the graded load only if all six validation checks pass, and return each check's result.

    On failure, the warehouse is unchanged and the offending keys are published to `report_dir`.
    """
    violations = dict.fromkeys(STRICT_CHECKS, 0)
    try:
        _run_warehouse_load(spark, data_dir, output_dir, facts.GRADED, strict=True)
    except LoadValidationError as exc:
        violations = exc.validation.violations
        with resolve_output_folder(spark, report_dir, "refusal").publishing() as report:
            report.write("findings", exc.validation.findings)
        logger.warning("%s; see %s", exc, report.path("findings"))
    published = not any(violations.values())
    return spark.createDataFrame(
        [(name, count, count == 0, published) for name, count in violations.items()],
        "check_name string, violations bigint, passed boolean, published boolean",
    )


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a percentile warehouse from scratch, and return each member's id and fact count.

    Existing dimensions in `data_dir` are ignored, so ids are assigned from 1 in master row order.
    """
    warehouse_path = str(resolve_output_folder(spark, output_dir, "warehouse").root)
    release = run_load(
        spark, data_dir, data_dir, warehouse_path, fact=facts.PERCENTILE
    ).release
    return contents.count_member_usage(release).select(
        "dimension", "member_key", "id", "fact_count"
    )


def _run_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    fact: facts.Fact,
    strict: bool = False,
) -> LoadResult:
    warehouse = resolve_output_folder(spark, output_dir, "warehouse")
    return run_load(
        spark,
        sources=data_dir,
        masters=data_dir,
        warehouse=str(warehouse.root),
        fact=fact,
        initial_dimensions=data_dir,
        strict=strict,
    )
