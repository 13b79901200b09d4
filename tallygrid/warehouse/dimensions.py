"""Upsert the area, indicator and year dimensions from their master tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from tallygrid.conventions import EMPTY_ATTRIBUTE_PLACEHOLDER
from tallygrid.functions.keys import quoted
from tallygrid.operators import upsert
from tallygrid.operators.dedupe import keep_first
from tallygrid.operators.joins import skewed_left_join, large_lookup_join
from tallygrid.operators.sizing import repartition_small_input
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release, ReleaseFolder
from tallygrid.sources.schemas import DIM_AREA, DIM_INDICATOR, DIM_YEAR
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.masters import Masters, get_latest_rows
from tallygrid.warehouse.staged import cast_keys_to_string

# Each dimension's business key and table schema.
DIMENSION_KEYS = {"year": "year", "area": "area_code", "indicator": "indicator_code"}
DIMENSION_LAYOUTS = {"year": DIM_YEAR, "area": DIM_AREA, "indicator": DIM_INDICATOR}

# Mappings from master column names to dimension column names.
_AREA_ALIASES = {
    "id": "area_code",
    "id_region": "region_code",
    "region_group": "region_name",
}
_INCOME_ALIASES = {
    "provinsi": "area_name",
    "id_pendapatan": "income_level_code",
    "tingkat_pendapatan": "income_level_name",
}
_INDICATOR_ALIASES = {
    "category": "category_name",
    "sub_category": "sub_category_name",
    "area_id": "area_type_id",
    "area_type": "area_type_name",
}
_YEAR_ALIASES = {"notes": "note"}

Dimensions = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DimensionUpdate:
    """A pending upsert: the stored dimension, its current master members and quarantined rows."""

    name: str
    stored: DataFrame
    members: DataFrame
    quarantine: Mapping[str, DataFrame]
    widen: bool = False

    @property
    def key(self) -> str:
        return DIMENSION_KEYS[self.name]

    @property
    def table(self) -> str:
        return DIMENSION_LAYOUTS[self.name].name

    def refreshed(self) -> DataFrame:
        return upsert.upsert_dimension(self.stored, self.members, self.key, self.widen)

    def write(
        self, release: Release, column_mapping: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write the refreshed dimension and quarantine tables, and return the written dimension."""
        refreshed_df = self.refreshed().withColumnsRenamed(dict(column_mapping or {}))
        return release.write_all({self.table: refreshed_df, **self.quarantine})[
            self.table
        ]

    def publish(self, output: ReleaseFolder) -> DataFrame:
        """Refresh the standalone dimension in `output`, seeding it from `stored` on first use."""
        if output.latest() is None:
            with output.publishing() as initial_release:
                initial_release.write(self.table, self.stored)
        with output.publishing() as release:
            return replace(self, stored=output.read(self.table)).write(release)


def read_dimensions(tables: Tables) -> Dimensions:
    """Read the three dimensions with their stored columns, keyed by dimension name."""
    readers = [
        partial(tables.read_dimension, layout) for layout in DIMENSION_LAYOUTS.values()
    ]
    return dict(zip(DIMENSION_LAYOUTS, run_concurrently(tables.spark, *readers)))


def build_area_update(
    dim_area: DataFrame,
    master_area: DataFrame,
    master_income: DataFrame,
    blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER,
) -> DimensionUpdate:
    """Build the area update with income levels, quarantining null ids and unknown area names."""
    quarantine = {
        "quarantined_master_area": _with_quarantine_reason(
            master_area.where("id IS NULL"), "null_key"
        ),
        "quarantined_master_income": _with_quarantine_reason(
            find_unknown_income_rows(master_income, master_area), "unknown_area"
        ),
    }
    members_df = build_area_members(master_area, master_income, blank)
    return DimensionUpdate(
        "area", cast_keys_to_string(dim_area), members_df, quarantine
    )


def build_indicator_update(
    dim_indicator: DataFrame,
    master_indicator: DataFrame,
    blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER,
) -> DimensionUpdate:
    """Build the indicator update. Only master columns that exist in the dimension are upserted."""
    members_df = get_latest_rows(
        _with_aliases(master_indicator, _INDICATOR_ALIASES), "indicator_code"
    )
    null_key_df = _with_quarantine_reason(
        master_indicator.where("indicator_code IS NULL"), "null_key"
    )
    quarantine = {"quarantined_master_indicator": null_key_df}
    return DimensionUpdate(
        "indicator", dim_indicator, _fill_blanks(members_df, blank), quarantine
    )


def build_year_update(
    dim_year: DataFrame,
    master_year: DataFrame,
    widen: bool = False,
    blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER,
) -> DimensionUpdate:
    """Build the year update with notes. If `widen` is set, add new master columns to the schema."""
    renamed_df = master_year.drop("id", *_YEAR_ALIASES.values()).withColumnsRenamed(
        _YEAR_ALIASES
    )
    members_df = _fill_blanks(get_latest_rows(renamed_df, "year"), blank)
    null_key_df = _with_quarantine_reason(master_year.where("year IS NULL"), "null_key")
    quarantine = {"quarantined_master_year": null_key_df}
    return DimensionUpdate(
        "year", cast_keys_to_string(dim_year), members_df, quarantine, widen
    )


def build_dimension_updates(
    dimensions: Dimensions, masters: Masters, blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER
) -> list[DimensionUpdate]:
    """Build updates for all three dimensions. `blank` is the placeholder for null attributes."""
    return [
        build_year_update(dimensions["year"], masters.year, blank=blank),
        build_area_update(dimensions["area"], masters.area, masters.income, blank),
        build_indicator_update(dimensions["indicator"], masters.indicator, blank),
    ]


def write_dimensions(
    release: Release,
    dimensions: Dimensions,
    masters: Masters,
    column_mapping: Mapping[str, str] | None = None,
    blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER,
) -> Dimensions:
    """Write the three refreshed dimensions concurrently and return the written tables."""
    updates = build_dimension_updates(dimensions, masters, blank)
    written_dfs = run_concurrently(
        release.spark, *(partial(u.write, release, column_mapping) for u in updates)
    )
    return {update.name: df for update, df in zip(updates, written_dfs)}


def build_area_members(
    master_area: DataFrame,
    master_income: DataFrame,
    blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER,
) -> DataFrame:
    """Join each area's latest master row to the latest income level for its name."""
    return with_income_levels(
        master_area, get_latest_income_levels(master_income), blank
    )


def get_latest_income_levels(master_income: DataFrame) -> DataFrame:
    """Return the latest income master row for each `area_name`."""
    return get_latest_rows(
        _with_aliases(master_income, _INCOME_ALIASES), "area_name"
    ).drop("row_no")


def with_income_levels(
    master_area: DataFrame,
    levels_df: DataFrame,
    blank: str = EMPTY_ATTRIBUTE_PLACEHOLDER,
) -> DataFrame:
    """Join latest area rows to `get_latest_income_levels` output. Area columns take precedence."""
    areas_df = get_latest_rows(
        _with_aliases(master_area, _AREA_ALIASES).drop("id"), "area_code"
    )
    levels_df = levels_df.drop(
        "id", *(name for name in areas_df.columns if name != "area_name")
    )
    return _fill_blanks(
        cast_keys_to_string(large_lookup_join(areas_df, levels_df, ["area_name"])),
        blank,
    )


def unpivot_attributes(dimensions: Dimensions) -> DataFrame:
    """Unpivot to one row per member and attribute, with `attribute_name` and `attribute_text`."""

    def unpivot_dimension(df: DataFrame, key: str) -> DataFrame:
        names = df.drop("id", key).columns
        values = array(*(col(quoted(name)).cast("string") for name in names))
        attributes = map_from_arrays(lit(names), values).cast("map<string, string>")
        return df.select(
            "id", explode(attributes).alias("attribute_name", "attribute_text")
        )

    return union_by_dimension(
        {
            name: unpivot_dimension(dimensions[name], key)
            for name, key in DIMENSION_KEYS.items()
        }
    )


def find_unknown_income_rows(
    master_income: DataFrame, master_area: DataFrame
) -> DataFrame:
    """Return the income rows whose area name is null or has no match in the area master."""
    names_df = master_area.selectExpr("area_name AS provinsi")
    return large_lookup_join(master_income, names_df, ["provinsi"], "anti").select(
        *master_income.columns
    )


def join_income_candidates(
    master_area: DataFrame, master_income: DataFrame
) -> DataFrame:
    """Left join area rows to income rows on area name, without deduplicating either side."""
    areas_df = master_area.withColumnsRenamed(
        {**_AREA_ALIASES, "row_no": "area_row_no"}
    )
    levels_df = master_income.withColumnsRenamed(
        {**_INCOME_ALIASES, "row_no": "income_row_no"}
    )
    normalized_df = cast_keys_to_string(
        repartition_small_input(areas_df, "area_row_no")
    )
    return skewed_left_join(normalized_df, levels_df, ["area_name"]).select(
        "area_row_no",
        "income_row_no",
        "area_code",
        "area_name",
        "income_level_code",
        "income_level_name",
    )


def summarize_changes(updates: list[DimensionUpdate]) -> DataFrame:
    """Count the inserted, updated, unchanged and retained rows for each dimension update."""
    return union_by_dimension(
        {u.name: upsert.count_changes(u.stored, u.members, u.key) for u in updates}
    )


def get_pending_members(
    dimensions: Dimensions, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each master's new business keys with the surrogate keys they will be assigned."""
    pending = {}
    for name, key in DIMENSION_KEYS.items():
        keys_df = (
            masters[name].withColumnRenamed("id", "area_code").select(key, "row_no")
        )
        new_members_df = cast_keys_to_string(
            upsert.get_new_members(dimensions[name], get_latest_rows(keys_df, key), key)
        )
        pending[name] = new_members_df.selectExpr(
            f"{key} AS member_key", "row_no AS last_row_no", "id AS new_id"
        )
    return union_by_dimension(pending)


def union_by_dimension(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-dimension DataFrames, adding a leading `dimension` column."""
    labelled_dfs = [
        df.select(lit(name).alias("dimension"), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def get_stored_attributes(
    dimension_df: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Return the attributes of each non-null key, deduplicating by keeping the lowest id."""
    keyed_df = dimension_df.where(f"{key} IS NOT NULL").select("id", key, *attributes)
    return keep_first(keyed_df, [key], "id").drop("id")


def _with_aliases(master_df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Copy master columns to their dimension column names, keeping the originals."""
    return master_df.withColumns({alias: col(name) for name, alias in aliases.items()})


def _fill_blanks(members_df: DataFrame, blank: str) -> DataFrame:
    """Cast member columns to string and fill nulls with `blank` so they overwrite stored values."""
    names = [name for name in members_df.columns if name != "row_no"]
    filled_cols = [
        coalesce(expr(f"string({quoted(name)})"), lit(blank)) for name in names
    ]
    return members_df.select("row_no", *filled_cols).toDF("row_no", *names)


def _with_quarantine_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("reason", lit(reason))
