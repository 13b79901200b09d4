"""Parse wide sheet rows and unpivot them into cells."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, expr

from tallygrid.conventions import CLEANED_SUFFIX, SHEET_YEARS
from tallygrid.functions import numbers
from tallygrid.functions.numbers import UNIT_RULES, NumberRule, UnitRules
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import add_global_row_number
from tallygrid.operators.reshape import year_columns, unpivot_years
from tallygrid.operators.sizing import repartition_small_input
from tallygrid.warehouse.masters import build_unit_lookup


@dataclass(frozen=True)
class SheetRules:
    """Sheet parsing configuration: the year columns and the parsing rule for each unit."""

    years: Sequence[int] = SHEET_YEARS
    units: UnitRules = field(default_factory=lambda: UNIT_RULES)


STANDARD_RULES = SheetRules()


def finished_rows(df: DataFrame) -> DataFrame:
    """Keep rows from sheets that the submitting office has marked as finished."""
    return df.where(col("sheet_name").endswith(CLEANED_SUFFIX))


def count_filled_cells(years: Sequence[int] = SHEET_YEARS) -> Column:
    """Count the non-null cells in a wide row, including dashes and unparseable text."""
    return expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in year_columns(years))
    )


def sort_raw_cells(df: DataFrame, years: Sequence[int] = SHEET_YEARS) -> DataFrame:
    """Unpivot raw cells and add a `sort_position` ordered by area, indicator, year and row."""
    wide_df = df.selectExpr(
        "row_id",
        "province AS area_name",
        "indicator_id AS indicator_code",
        *year_columns(years),
    )
    cells_df = unpivot_years(repartition_small_input(wide_df, "row_id"), years).select(
        "row_id", "year", "area_name", "indicator_code", "raw_cell"
    )
    sort_cols = [
        asc_nulls_last("area_name"),
        asc_nulls_last("indicator_code"),
        "year",
        "row_id",
    ]
    return add_global_row_number(cells_df, sort_cols, "sort_position")


def with_units(df: DataFrame, master_indicator: DataFrame) -> DataFrame:
    """Add each indicator's `unit`, dropping rows with unknown indicators."""
    repartitioned_df = repartition_small_input(df, "row_id")
    return lookup_join(
        repartitioned_df, build_unit_lookup(master_indicator), ["indicator_id"], "inner"
    )


def with_parsed_numbers(
    df: DataFrame, rules: SheetRules, output_col: str = "numbers"
) -> DataFrame:
    """Parse year cells into an array of finite numbers or nulls, using `unit` and `numeric_cells`.

    Parsing happens before the unpivot so that predicate pushdown of later cell-level filters
    cannot duplicate the parsing expressions.
    """
    year_cols = year_columns(rules.years)
    unit = col("unit")
    is_numeric = col("numeric_cells")
    is_whole_number = numbers.unit_uses_rule(unit, NumberRule.WHOLE_NUMBER, rules.units)
    with_rule_df = df.select(
        "*",
        numbers.resolve_number_rule(unit, is_numeric, rules.units).alias("_rule"),
        (is_whole_number & is_numeric).alias("_truncate"),
    )
    normalized_df = with_rule_df.withColumns(
        {
            f"_{column}": numbers.normalize_separators(
                col(column), with_rule_df["_rule"]
            )
            for column in year_cols
        }
    )
    parsed_df = normalized_df.withColumns(
        {
            f"_{column}": numbers.parse_decimal(normalized_df[f"_{column}"])
            for column in year_cols
        }
    )
    values = [
        numbers.finite_or_null(
            expr(f"IF(_truncate, _{column} - _{column} % 1, _{column})")
        )
        for column in year_cols
    ]
    return parsed_df.select(*df.columns, array(*values).alias(output_col))


def parse_cells(df: DataFrame, rules: SheetRules = STANDARD_RULES) -> DataFrame:
    """Parse rows that have a `unit` into cells with `year`, `raw_cell`, `value` and `status`."""
    return explode_parsed_numbers(with_parsed_numbers(df, rules), rules)


def explode_parsed_numbers(df: DataFrame, rules: SheetRules) -> DataFrame:
    """Unpivot rows that already have a `numbers` array into the output schema of `parse_cells`."""
    cells_df = unpivot_years(df, rules.years, {"numbers": "value"})
    return cells_df.withColumn("status", _get_cell_status("value", rules))


def get_rejected_cells(parsed_df: DataFrame) -> DataFrame:
    """Return cells that failed parsing, with their source location and rejection `reason`."""
    return parsed_df.where("status NOT IN ('ok', 'missing')").selectExpr(
        "row_id",
        "sheet_name",
        "province",
        "indicator_id",
        "year",
        "unit",
        "raw_cell",
        "status AS reason",
    )


def compare_unit_rules(
    df: DataFrame, old_rules: SheetRules, new_units: UnitRules
) -> DataFrame:
    """Return cells that parse differently under `new_units`, with their old and new results."""
    new_rules = replace(old_rules, units=new_units)
    changed_units = {
        unit for unit, _ in old_rules.units.items() ^ new_rules.units.items()
    }
    candidates_df = df.where(col("unit").isin(sorted(changed_units)))
    parsed_df = with_parsed_numbers(
        with_parsed_numbers(candidates_df, old_rules, "old_numbers"),
        new_rules,
        "new_numbers",
    )
    return (
        unpivot_years(
            parsed_df,
            old_rules.years,
            {"old_numbers": "old_value", "new_numbers": "new_value"},
        )
        .withColumn("old_status", _get_cell_status("old_value", old_rules))
        .withColumn("new_status", _get_cell_status("new_value", new_rules))
        .where("old_status != new_status OR NOT old_value <=> new_value")
    )


def _get_cell_status(value_col: str, rules: SheetRules) -> Column:
    return numbers.get_parse_status(
        col("raw_cell"), col("unit"), col(value_col), rules.units
    )
