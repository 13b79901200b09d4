"""Read a load's inputs and validate them before writing."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygrid.conventions import CLEANED_SUFFIX
from tallygrid.session import run_concurrently
from tallygrid.sources.csv_tables import read_sheets
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.sources.schemas import Layout, LayoutError, build_source_layout
from tallygrid.sources.scratch import materialize
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import cells, checks
from tallygrid.warehouse.cells import STANDARD_RULES, SheetRules
from tallygrid.warehouse.dimensions import DIMENSION_LAYOUTS, Dimensions
from tallygrid.warehouse.masters import Masters

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Validation:
    """Validation results: the offending keys and the violation count per check."""

    findings: DataFrame
    violations: Mapping[str, int]

    def require_pass(self) -> None:
        if any(self.violations.values()):
            raise LoadValidationError(self)


class LoadValidationError(RuntimeError):
    """Raised when a strict load fails validation. `validation` holds the violations."""

    def __init__(self, validation: Validation) -> None:
        failed = [
            f"{name} ({count})"
            for name, count in validation.violations.items()
            if count
        ]
        super().__init__(f"the load was refused by the checks {', '.join(failed)}")
        self.validation = validation


@dataclass(frozen=True)
class LoadInputs:
    """The finished sheet rows, their key usage counts, the masters and the stored dimensions."""

    rows: DataFrame
    usage: DataFrame
    masters: Masters
    stored: Dimensions
    rules: SheetRules = STANDARD_RULES

    @classmethod
    def read(
        cls,
        sources: str,
        masters: str,
        warehouse: ReleaseFolder,
        initial_dimensions: str | None = None,
        rules: SheetRules = STANDARD_RULES,
    ) -> "LoadInputs":
        spark = warehouse.spark

        def read_rows_and_usage() -> tuple[DataFrame, DataFrame]:
            rows = read_finished_rows(spark, sources, build_source_layout(rules.years))
            return rows, materialize(checks.count_key_usage(rows, rules.years))

        rows_and_usage, *reference_data = run_concurrently(
            spark,
            read_rows_and_usage,
            lambda: Masters.read(Tables(spark, masters)),
            lambda: read_stored_dimensions(warehouse, initial_dimensions),
        )
        return cls(*rows_and_usage, *reference_data, rules)

    def validate(self, strict: bool = False) -> Validation:
        """Run all checks over the full input in a single job.

        Duplicate rows and unparseable cells are violations only when `strict`. A non-strict load
        deduplicates the rows and quarantines the cells.
        """
        enabled_checks = STRICT_CHECKS if strict else KEY_CHECKS
        results = {name: check(self) for name, check in enabled_checks.items()}
        findings = materialize(checks.findings(results))
        counts = findings.selectExpr(
            *(f"count_if(check_name = '{name}')" for name in results)
        )
        validation = Validation(findings, dict(zip(results, counts.first())))
        logger.info("violations by check: %s", validation.violations)
        return validation


def _find_unparseable_cells(inputs: LoadInputs) -> DataFrame:
    rows = cells.with_units(inputs.rows, inputs.masters.indicator)
    return cells.get_rejected_cells(cells.parse_cells(rows, inputs.rules))


Check = Callable[[LoadInputs], DataFrame]

KEY_CHECKS: Mapping[str, Check] = {
    "domains": lambda i: checks.find_unknown_keys(i.usage, i.masters),
    "income_provinces": lambda i: checks.find_unknown_income_names(
        i.masters.income, i.masters.area
    ),
    "grid_keys": lambda i: checks.find_invalid_grid_keys(i.masters),
    "stored_dimensions": lambda i: checks.find_invalid_dimension_keys(i.stored),
}
STRICT_CHECKS: Mapping[str, Check] = {
    **KEY_CHECKS,
    "repeated_observations": lambda i: checks.find_duplicate_deliveries(
        i.rows, i.rules.years
    ),
    "values": _find_unparseable_cells,
}


def read_finished_rows(spark: SparkSession, sources: str, layout: Layout) -> DataFrame:
    """Read the finished rows from a folder containing a `source_rows` table or CSV sheets."""
    tables = Tables(spark, sources)
    if not tables.has(layout):
        return read_sheets(spark, sources, layout, CLEANED_SUFFIX)
    return cells.finished_rows(tables.read(layout))


def read_stored_dimensions(
    warehouse: ReleaseFolder, initial_dimensions: str | None
) -> Dimensions:
    """Read the published dimensions or, before the first load, those in `initial_dimensions`.

    A missing dimension starts empty. A folder with no dimensions at all raises `LayoutError`,
    since continuing would reassign every surrogate key.
    """
    spark = warehouse.spark
    folder = str(warehouse.root) if warehouse.latest() else initial_dimensions
    stored = Tables(spark, folder) if folder else None
    if stored and not any(map(stored.has, DIMENSION_LAYOUTS.values())):
        raise LayoutError(f"{folder} holds no dimension")

    def read_or_empty(layout: Layout) -> DataFrame:
        if stored and stored.has(layout):
            return stored.read_dimension(layout)
        if stored:
            logger.warning(
                "%s has no %s, so its members are numbered from 1", folder, layout.name
            )
        return _create_empty_table(spark, layout)

    tables = run_concurrently(
        spark,
        *(partial(read_or_empty, layout) for layout in DIMENSION_LAYOUTS.values()),
    )
    return dict(zip(DIMENSION_LAYOUTS, tables))


def _create_empty_table(spark: SparkSession, layout: Layout) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in layout.schema
    ]
    return spark.range(0).select(*null_columns)
