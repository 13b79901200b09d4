"""Parse sheet cells as numbers using the rule for each indicator's unit."""

import math
from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, when


class NumberRule(Enum):
    """How to interpret decimal and thousands separators in a cell."""

    DECIMAL_COMMA = "a comma is a decimal point"
    WHOLE_NUMBER = (
        "typed points and commas group thousands; a stored number is truncated"
    )
    PLAIN = "the text is a number as it stands"


UnitRules = Mapping[str, NumberRule]

# Supported indicator units and their parsing rules.
UNIT_RULES: UnitRules = {
    "%": NumberRule.DECIMAL_COMMA,
    "Average": NumberRule.DECIMAL_COMMA,
    "Count": NumberRule.WHOLE_NUMBER,
    "Rupiah": NumberRule.PLAIN,
}

# A cast alone would also accept `1d`, `0x1p3` and `inf`.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_MISSING_PATTERN = r"(?i)\A(?:|-|nan)\z"


def is_finite(column: str) -> Column:
    """Return false for NaN and infinity, and null for null. Supports predicate pushdown."""
    value = col(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(column) if isinstance(column, str) else column
    return when(F.abs(column) < math.inf, column)


def is_missing(cell: Column) -> Column:
    """Check whether a cell is a missing value: null, empty, a single dash, or `nan`."""
    return cell.isNull() | cell.rlike(_MISSING_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as a double, or return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def unit_uses_rule(unit: Column, rule: NumberRule, unit_rules: UnitRules) -> Column:
    """Check whether `unit_rules` maps the unit to `rule`."""
    return unit.isin(
        [name for name, unit_rule in unit_rules.items() if unit_rule is rule]
    )


def resolve_number_rule(
    unit: Column, is_stored_number: Column, unit_rules: UnitRules
) -> Column:
    """Return the name of the `NumberRule` for a row, or null if its unit has no rule.

    A whole number stored in a numeric cell has no thousands separators, so it uses `PLAIN`.
    """
    is_whole_number = unit_uses_rule(unit, NumberRule.WHOLE_NUMBER, unit_rules)
    rule_name = when(is_whole_number & is_stored_number, NumberRule.PLAIN.name)
    for rule in NumberRule:
        rule_name = rule_name.when(unit_uses_rule(unit, rule, unit_rules), rule.name)
    return rule_name


def normalize_separators(cell: Column, rule_name: Column) -> Column:
    """Normalize decimal and thousands separators using the rule from `resolve_number_rule`."""
    comma, period = lit(","), lit(".")
    return (
        when(rule_name == NumberRule.DECIMAL_COMMA.name, replace(cell, comma, period))
        .when(
            rule_name == NumberRule.WHOLE_NUMBER.name,
            replace(replace(cell, comma), period),
        )
        .when(rule_name == NumberRule.PLAIN.name, cell)
    )


def get_parse_status(
    cell: Column, unit: Column, value: Column, unit_rules: UnitRules
) -> Column:
    """Return `ok` if the cell parsed, otherwise the reason: `missing`, `bad_unit` or `bad_number`."""
    return (
        when(value.isNotNull(), "ok")
        .when(is_missing(cell), "missing")
        .when(unit.isin(list(unit_rules)), "bad_number")
        .otherwise("bad_unit")
    )
