"""Jobs that verify load idempotency and failure recovery against real inputs and storage."""

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.differences import count_differences, count_grid_differences
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release, resolve_output_folder
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.contents import read_fact_with_business_keys
from tallygrid.warehouse.dimensions import read_dimensions
from tallygrid.warehouse.facts import PERCENTILE, FactSources
from tallygrid.warehouse.load import run_load
from tallygrid.warehouse.surrogate_keys import SURROGATE_KEYS

_AREA_ID = "dim_location_id"


class _SimulatedFailure(Exception):
    """Failure injected to test load recovery."""


def _fail_before_fact_write(_release: Release, _sources: FactSources) -> None:
    """Abort a load after it writes the dimensions but before it writes the fact table."""
    raise _SimulatedFailure


def rerun_load_unchanged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the same warehouse twice and count the rows that differ between runs, per table.

    A nonzero count means the load is not idempotent, so a scheduled rerun would affect readers.
    """
    warehouse_path = str(resolve_output_folder(spark, output_dir, "warehouse").root)
    first = run_load(
        spark, data_dir, data_dir, warehouse_path, initial_dimensions=data_dir
    ).release
    second = run_load(spark, data_dir, data_dir, warehouse_path).release
    comparisons = [
        partial(_compare_table_versions, table, first.read(table), second.read(table))
        for table in ("dim_year", "dim_area", "dim_indicator", "fact")
    ]
    return spark.createDataFrame(
        run_concurrently(spark, *comparisons),
        "table_name string, first_count bigint, second_count bigint, differing_count bigint, "
        "highest_id bigint",
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Abort a percentile load before the fact write, rerun it, and return the facts with their keys.

    Raises RuntimeError if the aborted run is visible to readers.
    """
    warehouse = resolve_output_folder(spark, output_dir, "warehouse")
    if warehouse.latest() is None:
        stored_dims = read_dimensions(Tables(spark, data_dir))
        with warehouse.publishing() as initial_release:
            initial_release.write_all(
                {f"dim_{name}": df for name, df in stored_dims.items()}
            )
    baseline_release_name = warehouse.latest().name

    load = partial(run_load, spark, data_dir, data_dir, str(warehouse.root))
    with suppress(_SimulatedFailure):
        load(fact=replace(PERCENTILE, write=_fail_before_fact_write))
    if warehouse.latest().name != baseline_release_name:
        raise RuntimeError(
            f"readers of {warehouse.root} can see a load that did not finish"
        )

    fact_df = read_fact_with_business_keys(load(fact=PERCENTILE).release)
    business_keys = ("year", "indicator_code", "area_code")
    return fact_df.select(*SURROGATE_KEYS, *business_keys, "value", "grade_index")


def _compare_table_versions(table: str, first: DataFrame, second: DataFrame) -> tuple:
    """Return the table name, both row counts, the differing row count and the max id in `second`."""
    if table == "fact":
        not_null = "value IS NOT NULL"
        is_null = "value IS NULL"
        counts = run_concurrently(
            first.sparkSession,
            partial(
                count_grid_differences,
                first.where(is_null),
                second.where(is_null),
                _AREA_ID,
            ),
            partial(count_differences, first.where(not_null), second.where(not_null)),
        )
        diff_count, max_id = sum(counts), None
    else:
        diff_count = count_differences(first, second)
        max_id = second.selectExpr("max(id)").first()[0]
    return table, first.count(), second.count(), diff_count, max_id
