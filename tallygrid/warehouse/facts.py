"""Builders and writers for the graded, quantile-graded and percentile fact tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, explode, isnull

from tallygrid.conventions import Conventions
from tallygrid.operators.folding import (
    BITMAP_SORT_COLUMNS,
    pack_bitmaps,
    unpack_bitmaps,
)
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import sort_for_write
from tallygrid.operators.sizing import compute_task_count
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release
from tallygrid.sources.schemas import COLUMN_ALIASES
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse import scoring
from tallygrid.warehouse.dimensions import Dimensions
from tallygrid.warehouse.masters import Masters, get_distinct_years
from tallygrid.warehouse.observations import Screening
from tallygrid.warehouse.panel import build_dense_panel
from tallygrid.warehouse.staged import is_scorable
from tallygrid.warehouse.surrogate_keys import (
    SURROGATE_KEYS,
    with_area_ids,
    with_surrogate_keys,
)

_CELLS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class FactSources:
    """Inputs for a fact table. The dimensions are already persisted, so their ids are stable."""

    screening: Screening
    masters: Masters
    dimensions: Dimensions
    conventions: Conventions

    def panel(self) -> DataFrame:
        """Build the dense panel, including each row's `dim_area_id`."""
        return build_dense_panel(
            self.screening.series, self.masters, self.dimensions["area"]
        )

    def observations(self) -> DataFrame:
        """Return the non-null cells, looking up `dim_area_id` once per series."""
        series = with_area_ids(self.screening.series, self.dimensions["area"])
        cells = series.select("*", explode("value_by_year").alias("year", "value"))
        non_null_cells = cells.drop("value_by_year").where("value IS NOT NULL")
        return lookup_join(
            non_null_cells, get_distinct_years(self.masters.year), ["year"], "semi"
        )


@dataclass(frozen=True)
class Fact:
    """A writer for a fact table and its side outputs, plus consumers' dimension column aliases."""

    write: Callable[[Release, FactSources], None]
    renamed_columns: Mapping[str, str] = field(default_factory=dict)


def build_graded_fact(
    panel: DataFrame,
    master_indicator: DataFrame,
    dimensions: Dimensions,
    conventions: Conventions,
) -> DataFrame:
    """Grade a persisted panel by the master's thresholds, add surrogate keys and sort by value.

    A series' null cells are adjacent in that order, so they are packed into one row for the sort.
    """
    graded = scoring.with_supplied_grades(panel, master_indicator, conventions)
    keyed = with_surrogate_keys(
        graded, {name: dimensions[name] for name in ("year", "indicator")}
    )
    area_key = "dim_area_id" if "dim_area_id" in panel.columns else "area_code"
    cells = keyed.select("dim_year_id", "dim_indicator_id", area_key, "value", "grade")
    packed = pack_bitmaps(cells, "dim_year_id", where=isnull("value"))
    packed_with_ids = with_surrogate_keys(packed, {"area": dimensions["area"]}).drop(
        "area_code"
    )
    # Most values are null; breaking ties by area and year avoids skewed sort partitions.
    sort_keys = [
        asc_nulls_last("value"),
        "dim_indicator_id",
        "dim_area_id",
        *BITMAP_SORT_COLUMNS,
    ]
    num_tasks = compute_task_count(panel.sparkSession, panel.count(), _CELLS_PER_FILE)
    ordered = unpack_bitmaps(
        sort_for_write(packed_with_ids, sort_keys, num_tasks), "dim_year_id"
    )
    fact = ordered.select(*SURROGATE_KEYS, "value", "grade")
    return fact.withColumnsRenamed(
        {"dim_area_id": "dim_location_id", "grade": "relative_value"}
    )


def _write_graded(release: Release, sources: FactSources) -> None:
    """Stage the `panel`, then write every grid cell graded by the master's thresholds."""
    panel = release.write("panel", sources.panel())
    fact = build_graded_fact(
        panel, sources.masters.indicator, sources.dimensions, sources.conventions
    )
    release.write("fact", fact)


def _write_quantile_graded(release: Release, sources: FactSources) -> None:
    """Write every grid cell, graded by `thresholds` computed from the observations."""
    conventions = sources.conventions
    scorable = sources.screening.observations.where(
        is_scorable(conventions.aggregate_area)
    )
    thresholds = scoring.compute_thresholds(scorable, conventions)
    floors = release.write("thresholds", thresholds).select(
        *scoring.INDICATOR_KEY, "floors"
    )
    keyed = with_surrogate_keys(sources.panel(), sources.dimensions)
    grade = scoring.compute_grade(conventions=conventions)
    fact = lookup_join(keyed, floors, scoring.INDICATOR_KEY).withColumn("grade", grade)
    release.write("fact", fact.select(*SURROGATE_KEYS, "value", "grade"))


def _write_percentile(release: Release, sources: FactSources) -> None:
    """Write the non-null cells with their percentile positions, and the `threshold_report`."""
    keyed = materialize(with_surrogate_keys(sources.observations(), sources.dimensions))
    scores = scoring.PanelScores(keyed, sources.conventions)
    fact = scores.rows().selectExpr(
        *SURROGATE_KEYS, "value", "q_position AS grade_index"
    )

    def export_thresholds() -> None:
        report = scoring.threshold_report(
            sources.masters.indicator, scores.thresholds()
        )
        release.write_csv("threshold_report", report)

    run_concurrently(
        release.spark, lambda: release.write("fact", fact), export_thresholds
    )


GRADED = Fact(_write_graded)
QUANTILE_GRADED = Fact(_write_quantile_graded)
PERCENTILE = Fact(_write_percentile, COLUMN_ALIASES)

FACTS = {"graded": GRADED, "quantile-graded": QUANTILE_GRADED, "percentile": PERCENTILE}
