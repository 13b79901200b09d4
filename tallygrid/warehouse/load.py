"""End-to-end load: validate, quarantine, refresh dimensions, rebuild the fact table, publish."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallygrid.conventions import DEFAULT_CONVENTIONS, Conventions
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.scratch import scratch_scope
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.cells import STANDARD_RULES, SheetRules
from tallygrid.warehouse.dimensions import (
    DIMENSION_LAYOUTS,
    Dimensions,
    write_dimensions,
)
from tallygrid.warehouse.facts import GRADED, Fact, FactSources, build_graded_fact
from tallygrid.warehouse.inputs import LoadInputs, read_stored_dimensions
from tallygrid.warehouse.masters import Masters
from tallygrid.warehouse.observations import screen_sheets
from tallygrid.warehouse.staged import select_staged_values

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's inputs and the release it published."""

    inputs: LoadInputs
    release: Release

    def stage_sizes(self) -> DataFrame:
        """Return (`stage`, `item_count`) for each stage of the load, from sheets to grades."""
        release, rows = self.release, self.inputs.rows
        source_counts = rows.selectExpr(
            "count(DISTINCT sheet_name) AS sheets",
            "count(*) AS wide_rows",
            f"count(*) * {len(self.inputs.rules.years)} AS long_rows",
        )
        tables = {
            f"master_{name}": table for name, table in vars(self.inputs.masters).items()
        }
        output_names = [
            "panel",
            *(layout.name for layout in DIMENSION_LAYOUTS.values()),
        ]
        tables |= {
            name: release.read(name) for name in output_names if release.has(name)
        }
        table_counts = [
            table.selectExpr(f"count(*) AS {name}") for name, table in tables.items()
        ]
        stage_counts = [
            df.unpivot([], None, "stage", "item_count")
            for df in (source_counts, *table_counts, fact_counts(release.read("fact")))
        ]
        return reduce(DataFrame.union, stage_counts)


def run_load(
    spark: SparkSession,
    sources: str,
    masters: str,
    warehouse: str,
    *,
    fact: Fact = GRADED,
    initial_dimensions: str | None = None,
    rules: SheetRules = STANDARD_RULES,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    strict: bool = False,
) -> LoadResult:
    """Load the sheets into the warehouse and publish the result atomically.

    `sources` and `masters` are input folders. A warehouse with no release is seeded from the
    `initial_dimensions` folder if given, and otherwise starts empty. Invalid rows and cells are
    published in quarantine tables. A `strict` load instead raises `LoadValidationError` and writes
    nothing if any check fails.
    """
    target = ReleaseFolder(spark, warehouse)
    with target.publishing() as release:
        inputs = LoadInputs.read(sources, masters, target, initial_dimensions, rules)
        if strict:
            inputs.validate(strict=True).require_pass()
        with scratch_scope(spark):
            _write_load(release, inputs, fact, conventions)
    logger.info("published %s", release.folder)
    return LoadResult(inputs, release)


def run_staged_load(
    spark: SparkSession,
    staging: str,
    masters: str,
    warehouse: str,
    *,
    initial_dimensions: str | None = None,
    revised_masters: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> Release:
    """Publish refreshed dimensions and the graded fact table from the `staged_panel` in `staging`.

    Tables in the `revised_masters` folder override those of the same name in `masters`.
    """
    overrides = Tables(spark, revised_masters) if revised_masters else None
    target = ReleaseFolder(spark, warehouse)
    with target.publishing() as release, scratch_scope(spark):
        panel, master_tables, stored_dims = run_concurrently(
            spark,
            lambda: Tables(spark, staging).staged_panel,
            lambda: Masters.read(Tables(spark, masters), overrides),
            lambda: read_stored_dimensions(target, initial_dimensions),
        )
        dimensions = write_dimensions(
            release, stored_dims, master_tables, blank=conventions.empty_attribute
        )
        graded = build_graded_fact(
            select_staged_values(panel),
            master_tables.indicator,
            dimensions,
            conventions,
        )
        fact = release.write("fact", graded)
        counts = release.write("fact_counts", fact_counts(fact))
    logger.info("published %s: %s", release.folder, counts.first().asDict())
    return release


def fact_counts(fact: DataFrame) -> DataFrame:
    """Count a fact table's rows, non-null values and non-null grades (its last column)."""
    return fact.agg(
        count("*").alias("fact"),
        count("value").alias("fact_values"),
        count(fact.columns[-1]).alias("fact_grades"),
    )


def _write_load(
    release: Release, inputs: LoadInputs, fact: Fact, conventions: Conventions
) -> None:
    spark, masters = release.spark, inputs.masters

    def validate_and_refresh() -> Dimensions:
        release.write("findings", inputs.validate().findings)
        return write_dimensions(
            release,
            inputs.stored,
            masters,
            fact.renamed_columns,
            conventions.empty_attribute,
        )

    dimensions, screening = run_concurrently(
        spark,
        validate_and_refresh,
        lambda: screen_sheets(inputs.rows, masters, inputs.rules, inputs.usage),
    )
    run_concurrently(
        spark,
        lambda: fact.write(
            release, FactSources(screening, masters, dimensions, conventions)
        ),
        lambda: release.write_all(screening.quarantine),
    )
