"""Validate sheet rows against the masters and deduplicate by area, indicator and year."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from tallygrid.conventions import CELL_KEY, SERIES_KEY
from tallygrid.functions.keys import zero_pad_code
from tallygrid.functions.numbers import is_missing
from tallygrid.operators.joins import (
    lookup_join,
    large_lookup_join,
    with_bloom_filter_flag,
)
from tallygrid.operators.reshape import unpivot_years
from tallygrid.operators.sizing import is_small, repartition_small_input
from tallygrid.session import get_compression_codec
from tallygrid.sources.releases import Release
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.cells import (
    STANDARD_RULES,
    SheetRules,
    get_rejected_cells,
    explode_parsed_numbers,
    with_parsed_numbers,
)
from tallygrid.warehouse.masters import (
    Axes,
    build_area_id_lookup,
    build_unit_lookup,
    get_distinct_years,
)


@dataclass(frozen=True)
class Screening:
    """Sheet rows with their parsed `numbers` and quarantine `reason`, if any.

    The rows are materialized, so the derived views do not repeat validation or parsing.
    """

    rows: DataFrame
    master_year: DataFrame
    rules: SheetRules

    @classmethod
    def of(
        cls,
        screened: DataFrame,
        master_year: DataFrame,
        rules: SheetRules = STANDARD_RULES,
    ) -> "Screening":
        """Parse and materialize rows that already have `area_id`, `unit` and `reason`."""
        parsed = materialize(
            with_parsed_numbers(screened, rules),
            get_compression_codec(screened.sparkSession),
        )
        return cls(parsed, master_year, rules)

    @property
    def series(self) -> DataFrame:
        """(`area_code`, `indicator_code`, `value_by_year`) for each accepted row."""
        years = lit([str(year) for year in self.rules.years])
        value_by_year = map_from_arrays(years, "numbers").alias("value_by_year")
        return accepted_rows(self.rows).select(*_warehouse_key_columns(), value_by_year)

    @property
    def cells(self) -> DataFrame:
        """The accepted rows' cells for years in the year master; `value` may be null."""
        return self._listed_cells().drop("raw_cell")

    @property
    def observations(self) -> DataFrame:
        """The cells with a non-null value."""
        return self.cells.where("value IS NOT NULL")

    @property
    def quarantine(self) -> dict[str, DataFrame]:
        """Quarantined rows and cells by table name. All other non-empty cells are observations."""
        return {
            "quarantined_rows": quarantined_rows(self.rows).drop("numbers"),
            "quarantined_cells": get_rejected_cells(
                self._unfolded(accepted_rows(self.rows))
            ),
        }

    def sheet_outcomes(self) -> DataFrame:
        """Return each sheet's row counts by outcome and share of non-empty cells lost to errors.

        Superseded rows are not errors, so their cells count in neither `filled_cells` nor the share.
        """
        is_first_year = f"year = '{self.rules.years[0]}'"
        is_filled = "status != 'missing' AND NOT reason <=> 'superseded'"
        return (
            self._unfolded(self.rows)
            .groupBy("sheet_name")
            .agg(
                expr(f"count_if({is_first_year} AND reason IS NULL) AS accepted_rows"),
                expr(
                    f"count_if({is_first_year} AND reason = 'superseded') AS superseded_rows"
                ),
                expr(
                    f"count_if({is_first_year} AND reason != 'superseded') AS misfiled_rows"
                ),
                expr(f"count_if({is_filled}) AS filled_cells"),
                expr("count_if(status = 'ok' AND reason IS NULL) AS usable_cells"),
            )
            .withColumn(
                "lost_share", expr("1 - try_divide(usable_cells, filled_cells)")
            )
        )

    def followed_by(self, late: "Screening") -> "Screening":
        """Merge in late-arriving rows, which supersede earlier rows of the same series.

        Only rows that pass the Bloom filter are rewritten; the rest are read in place.
        """
        join_keys = ["area_id", "indicator_id"]
        late_ids = accepted_rows(late.rows).selectExpr(
            *join_keys, "row_id AS late_row_id"
        )
        is_superseded = (
            "late_row_id IS NOT NULL AND coalesce(reason = 'superseded', true)"
        )
        flagged = with_bloom_filter_flag(self.rows, late_ids, join_keys)
        updated = large_lookup_join(
            flagged.where("may_match"), late_ids, join_keys
        ).withColumns(
            {
                "reason": expr(f"IF({is_superseded}, 'superseded', reason)"),
                "winning_row_id": expr(
                    f"IF({is_superseded}, late_row_id, winning_row_id)"
                ),
            }
        )
        rewritten = materialize(
            updated.drop("late_row_id"), get_compression_codec(updated.sparkSession)
        )
        existing = flagged.where("NOT may_match").unionByName(rewritten)
        rows = existing.select(*self.rows.columns).unionByName(
            late.rows, allowMissingColumns=True
        )
        return replace(self, rows=rows)

    def write(self, release: Release, with_raw_cells: bool = False) -> DataFrame:
        """Write the observations and quarantine tables, and return the stored observations."""
        cells = self._listed_cells() if with_raw_cells else self.cells
        tables = {"observations": cells.where("value IS NOT NULL"), **self.quarantine}
        return release.write_all(tables)["observations"]

    def _listed_cells(self) -> DataFrame:
        cells = self._unfolded(accepted_rows(self.rows)).where("is_listed")
        return cells.select(
            *_warehouse_key_columns(), "year", "value", "row_id", "raw_cell"
        )

    def _unfolded(self, rows: DataFrame) -> DataFrame:
        """Explode rows into cells. Non-empty cells outside the year master get `unknown_year`."""
        years = get_distinct_years(self.master_year).withColumn("is_listed", lit(True))
        status = expr("IF(is_listed OR status = 'missing', status, 'unknown_year')")
        cells = lookup_join(explode_parsed_numbers(rows, self.rules), years, ["year"])
        return cells.withColumn("status", status)


def screen_sheets(
    rows: DataFrame,
    axes: Axes,
    rules: SheetRules = STANDARD_RULES,
    usage: DataFrame | None = None,
) -> Screening:
    """Validate the rows, parse their cells and materialize the result.

    Only quarantined rows keep their `remarks`, which can be long.
    """
    screened = screen_rows(rows, axes.area, axes.indicator, usage)
    if "remarks" in screened.columns:
        screened = screened.withColumn(
            "remarks", expr("IF(reason IS NULL, NULL, remarks)")
        )
    return Screening.of(screened, axes.year, rules)


def get_cell_outcomes(
    release: Release, rules: SheetRules = STANDARD_RULES
) -> DataFrame:
    """Return the outcome of each non-empty cell: `loaded` or its quarantine reason.

    The screening must have been written with `with_raw_cells=True`.
    """
    cell_columns = ["row_id", "year", "raw_cell"]
    unpivoted = unpivot_years(release.read("quarantined_rows"), rules.years)
    quarantined = unpivoted.where(~is_missing(col("raw_cell"))).selectExpr(
        *cell_columns, "reason AS outcome"
    )
    quarantined = quarantined.union(
        release.read("quarantined_cells").select(*cell_columns, "reason")
    )
    loaded = release.read("observations").withColumn("outcome", lit("loaded"))
    return quarantined.unionByName(loaded, allowMissingColumns=True)


def resolve_keys(
    rows: DataFrame,
    area_lookup: DataFrame,
    master_indicator: DataFrame,
    name_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the `area_lookup` columns, the `unit` and, for rows with invalid keys, a `reason`.

    `area_lookup` must include the columns returned by `build_area_id_lookup`.
    """
    unit_lookup = build_unit_lookup(master_indicator).withColumn("is_listed", lit(True))
    with_areas = lookup_join(rows, area_lookup, ["province"], key_counts=name_counts)
    return lookup_join(with_areas, unit_lookup, ["indicator_id"]).selectExpr(
        *rows.columns,
        *area_lookup.drop("province", "is_ambiguous").columns,
        "unit",
        """CASE WHEN province IS NULL OR indicator_id IS NULL THEN 'null_key'
                WHEN area_id IS NULL THEN 'unknown_area'
                WHEN is_ambiguous THEN 'ambiguous_area'
                WHEN is_listed IS NULL THEN 'unknown_indicator' END AS reason""",
    )


def screen_rows(
    rows: DataFrame,
    master_area: DataFrame,
    master_indicator: DataFrame,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Apply `resolve_keys` and mark older duplicates as `superseded`, with a `winning_row_id`.

    For each area and indicator, the row with the highest `row_id` (any sortable type) is kept in
    full. The latest ids are computed from the key columns alone and attached to the area lookup, so
    the wide rows go through only one join that scales with the data. Passing `usage` (from
    `count_key_usage`) avoids a separate scan for skewed area names.
    """
    area_lookup = build_area_id_lookup(master_area)
    if not is_small(area_lookup):
        area_lookup = materialize(area_lookup)
    name_counts = None
    if usage is not None:
        area_usage = usage.where("domain_name = 'area'")
        name_counts = area_usage.selectExpr(
            "used_key AS province", "row_count AS count"
        )
    latest_ids = _find_latest_duplicate_ids(rows, area_lookup, master_indicator)
    resolved = resolve_keys(
        repartition_small_input(rows, "row_id"),
        large_lookup_join(area_lookup, latest_ids, ["area_id"]),
        master_indicator,
        name_counts,
    )
    is_superseded = "reason IS NULL AND row_id < winners[indicator_id]"
    return resolved.selectExpr(
        *rows.columns,
        "area_id",
        "unit",
        f"IF({is_superseded}, 'superseded', reason) AS reason",
        f"IF({is_superseded}, winners[indicator_id], NULL) AS winning_row_id",
    )


def accepted_rows(screened: DataFrame) -> DataFrame:
    """Return the rows that passed screening."""
    return screened.where("reason IS NULL").drop("reason", "winning_row_id")


def quarantined_rows(screened: DataFrame) -> DataFrame:
    """Return the rows that failed screening, with their source columns and `reason`."""
    return screened.where("reason IS NOT NULL").drop("area_id", "unit")


def diff_late_cells(observations: DataFrame, late_cells: DataFrame) -> DataFrame:
    """Return the cells that late-arriving data `added`, `changed` or `removed` (set to null)."""
    candidates = with_bloom_filter_flag(observations, late_cells, SERIES_KEY).where(
        "may_match"
    )
    before = candidates.selectExpr(*CELL_KEY, "value AS old_value")
    after = late_cells.selectExpr(*CELL_KEY, "value AS new_value")
    changes = before.join(after, list(CELL_KEY), "right").where(
        "NOT old_value <=> new_value"
    )
    return changes.selectExpr(
        "*",
        """CASE WHEN old_value IS NULL THEN 'added'
                WHEN new_value IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind""",
    )


def _find_latest_duplicate_ids(
    rows: DataFrame, area_lookup: DataFrame, master_indicator: DataFrame
) -> DataFrame:
    """For each `area_id`, map every known indicator with duplicate rows to its latest `row_id`.

    A row can have a duplicate only if its area name and indicator repeat or its area has an alias,
    so all other rows can skip the area lookup.
    """
    keys = rows.select("row_id", "province", "indicator_id")
    known_indicators = master_indicator.selectExpr("indicator_code AS indicator_id")
    latest_by_name = (
        lookup_join(keys, known_indicators, ["indicator_id"], "semi")
        .groupBy("province", "indicator_id")
        .agg(expr("max(row_id) AS row_id"), expr("count(*) AS deliveries"))
    )
    unambiguous = area_lookup.where("NOT is_ambiguous")
    if not is_small(area_lookup):
        renamed_areas = unambiguous.groupBy("area_id").count().where("count > 1")
        aliases = lookup_join(unambiguous, renamed_areas, ["area_id"], "semi")
        alias_flags = aliases.selectExpr("province", "true AS has_alias")
        flagged = lookup_join(latest_by_name, alias_flags, ["province"], balanced=True)
        latest_by_name = flagged.where("deliveries > 1 OR has_alias")
    return (
        large_lookup_join(
            latest_by_name, unambiguous, ["province"], "inner", balanced=True
        )
        .groupBy("area_id", "indicator_id")
        .agg(expr("max(row_id) AS last_row_id"), expr("sum(deliveries) AS deliveries"))
        .where("deliveries > 1")
        .groupBy("area_id")
        .agg(
            expr(
                "map_from_entries(collect_list((indicator_id, last_row_id))) AS winners"
            )
        )
    )


def _warehouse_key_columns() -> list[Column]:
    return [
        zero_pad_code("area_id").alias("area_code"),
        expr("indicator_id AS indicator_code"),
    ]
