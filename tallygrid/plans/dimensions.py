"""Jobs that refresh dimension tables or preview a refresh as a dry run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.operators.upsert import get_attribute_changes
from tallygrid.sources import schemas
from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import dimensions
from tallygrid.warehouse.inputs import read_stored_dimensions
from tallygrid.warehouse.masters import Masters


def load_dim_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh only the area dimension from the area and income masters, and return it.

    Retired areas are retained because historical facts reference them.
    """
    update = _build_area_update(Tables(spark, data_dir))
    return update.publish(resolve_output_folder(spark, output_dir, update.table))


def load_dim_indicator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh only the indicator dimension from its master, and return it.

    Thresholds stay in the master; the dimension holds only descriptive attributes.
    """
    tables = Tables(spark, data_dir)
    master_df = tables.read_with_added_columns(schemas.MASTER_INDICATOR)
    update = dimensions.build_indicator_update(
        tables.read_dimension(schemas.DIM_INDICATOR), master_df
    )
    return update.publish(resolve_output_folder(spark, output_dir, update.table))


def load_dim_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh only the year dimension from its master, and return it.

    Master columns missing from the dimension schema are dropped; use `widen_dim_year` to add them.
    """
    tables = Tables(spark, data_dir)
    master_df = tables.read_with_added_columns(schemas.MASTER_YEAR)
    update = dimensions.build_year_update(
        tables.read_dimension(schemas.DIM_YEAR), master_df
    )
    return update.publish(resolve_output_folder(spark, output_dir, update.table))


def widen_dim_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the year dimension, evolving its schema to include new master columns.

    The run that adds a column populates it only for new years.
    """
    tables = Tables(spark, data_dir)
    master_df = tables.read_with_added_columns(schemas.MASTER_YEAR)
    update = dimensions.build_year_update(
        tables.read_dimension(schemas.DIM_YEAR), master_df, widen=True
    )
    return update.publish(resolve_output_folder(spark, output_dir, update.table))


def refresh_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three dimensions without a fact table, and return their unpivoted attributes.

    Each dimension keeps its user-added columns, populated from master columns of the same name.
    """
    output = resolve_output_folder(spark, output_dir, "dimensions")
    stored_dims = read_stored_dimensions(output, data_dir)
    masters = Masters.read(Tables(spark, data_dir))
    with output.publishing() as release:
        return dimensions.unpivot_attributes(
            dimensions.write_dimensions(release, stored_dims, masters)
        )


def dimension_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three upserts and count inserted, changed, unchanged and retained rows.

    A large number of changed rows usually indicates a corrupt master.
    """
    tables = Tables(spark, data_dir)
    updates = dimensions.build_dimension_updates(
        dimensions.read_dimensions(tables), Masters.read(tables)
    )
    return dimensions.summarize_changes(updates)


def detect_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the inserts and return each new business key with the surrogate id it will get.

    Gaps in the id sequence are never filled, so an old id is not reused for a new member.
    """
    tables = Tables(spark, data_dir)
    masters = {
        "area": tables.master_area,
        "indicator": tables.master_indicator,
        "year": tables.master_year,
    }
    return dimensions.get_pending_members(dimensions.read_dimensions(tables), masters)


def overwritten_area_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the area upsert and return the old and new value of each changed attribute.

    Save the result if you need an audit trail, as the dimension holds only the latest values.
    """
    update = _build_area_update(Tables(spark, data_dir))
    return get_attribute_changes(update.stored, update.members, update.key).select(
        "id", "attribute_name", col("area_code").cast("bigint"), "old_text", "new_text"
    )


def enrich_area_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each area master row to all income rows with the same name.

    An area with no match has no income level; with multiple matches, a load uses the last one.
    """
    tables = Tables(spark, data_dir)
    return dimensions.join_income_candidates(tables.master_area, tables.master_income)


def _build_area_update(tables: Tables) -> dimensions.DimensionUpdate:
    return dimensions.build_area_update(
        tables.read_dimension(schemas.DIM_AREA),
        tables.read_with_added_columns(schemas.MASTER_AREA),
        tables.read_with_added_columns(schemas.MASTER_INCOME),
    )
