"""Propose corrected values for manually entered cells that the load rejects or may misparse.

Every cell is parsed in both notations, `1,234.5` and `1.234,5`. Most cells are unambiguous, and
these establish each sheet's usual notation and each row's typical magnitude. That evidence is then
used to resolve ambiguous cells such as `528.807`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from tallygrid.functions.numbers import (
    NumberRule,
    get_parse_status,
    finite_or_null,
    unit_uses_rule,
)
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.reshape import year_columns
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.cells import STANDARD_RULES, SheetRules, with_parsed_numbers

# Formatting to strip: currency prefix, trailing percent sign, spaces, underscores and apostrophes.
_FORMATTING_PATTERN = r"(?i)\A\h*+(?:Rp\.?|IDR)|%\h*+\z|[\h_']"
_FULL_WIDTH_DIGITS = "".join(
    chr(ord("\N{FULLWIDTH DIGIT ZERO}") + digit) for digit in range(10)
)

# A repair that differs from the row's other years by more than this factor is flagged implausible.
PLAUSIBLE_FACTOR = 3.0


def propose_repairs(df: DataFrame, rules: SheetRules = STANDARD_RULES) -> DataFrame:
    """Return one row per suspect cell, with a `repaired_value` and its `evidence`.

    `df` must include a `unit` column. `evidence` is the first rule that applies: `notation` (the
    text is unambiguous), `other_years`, `sheet_habit` (the sheet's dominant notation), or `none`,
    which leaves the value null. `is_plausible` compares the repair with the row's other years, and
    is null if there are none.
    """
    classified_df = _add_parse_candidates(df, rules).selectExpr(
        "*",
        """filter(cells, c -> c.status != 'missing'
                  AND (c.status != 'ok' OR NOT c.parsed_value <=> c.only_reading)) AS doubtful""",
        """transform(filter(cells, c -> c.only_reading IS NOT NULL),
                     c -> struct(abs(c.only_reading) AS size, c.year)) AS settled""",
    )
    # For rows with no suspect cells, materialize only the sheet name and notation score.
    parsed_df = materialize(
        classified_df.selectExpr(
            "sheet_name",
            "aggregate(cells, 0, (total, c) -> total + c.notation) AS notation",
            """IF(size(doubtful) = 0, NULL,
                  struct(row_id, province, indicator_id, unit, doubtful, settled)) AS doubts""",
        )
    )
    sheet_notation_df = parsed_df.groupBy("sheet_name").agg(
        expr("sum(notation) AS habit")
    )
    is_point_closer = (
        "abs(ln(abs(point_reading) / typical)) <= abs(ln(abs(comma_reading) / typical))"
    )
    suspect_cells_df = parsed_df.select(
        "sheet_name", "doubts.*", inline("doubts.doubtful")
    )
    repairs_df = lookup_join(
        suspect_cells_df, sheet_notation_df, ["sheet_name"]
    ).selectExpr(
        "*",
        "sort_array(filter(settled, other -> other.year != year)) AS others",
        "get(others, int(size(others) / 2)).size AS typical",
        """CASE WHEN only_reading IS NOT NULL THEN 'notation'
                WHEN point_reading IS NULL THEN 'none'
                WHEN typical > 0 THEN 'other_years'
                WHEN habit != 0 THEN 'sheet_habit'
                ELSE 'none' END AS evidence""",
        f"""CASE evidence
                WHEN 'notation' THEN only_reading
                WHEN 'other_years' THEN IF({is_point_closer}, point_reading, comma_reading)
                WHEN 'sheet_habit' THEN IF(habit > 0, point_reading, comma_reading)
            END AS repaired_value""",
    )
    return repairs_df.selectExpr(
        "row_id",
        "year",
        "sheet_name",
        "province",
        "indicator_id",
        "unit",
        "raw_cell",
        "status",
        "parsed_value",
        "repaired_value",
        "evidence",
        f"""abs(repaired_value) BETWEEN typical / {PLAUSIBLE_FACTOR}
                                    AND typical * {PLAUSIBLE_FACTOR} AS is_plausible""",
    )


def _add_parse_candidates(df: DataFrame, rules: SheetRules) -> DataFrame:
    """Add a `cells` array with both parsed values, `only_reading` if unambiguous, and `notation`.

    `notation` is 1 if a cell parses only with a decimal point, -1 if only with a comma, else 0.
    """
    unit = col("unit")

    def strip_formatting(cell: Column) -> Column:
        stripped = regexp_replace(cell["raw_cell"], _FORMATTING_PATTERN, "")
        return cell.withField(
            "bare", translate(stripped, _FULL_WIDTH_DIGITS, "0123456789")
        )

    def parse_both_notations(cell: Column) -> Column:
        status = get_parse_status(
            cell["raw_cell"], unit, cell["parsed_value"], rules.units
        )
        return (
            cell.withField("status", status)
            .withField(
                "point_reading", _parse_number(cell["bare"], decimal=".", thousands=",")
            )
            .withField(
                "comma_reading", _parse_number(cell["bare"], decimal=",", thousands=".")
            )
        )

    def disambiguate(cell: Column) -> Column:
        value = cell["parsed_value"]
        point = cell["point_reading"]
        comma = cell["comma_reading"]
        larger = when(F.abs(point) > F.abs(comma), point).otherwise(comma)
        unambiguous_value = (
            when(col("numeric_cells") & value.isNotNull(), value)
            .when(coalesce(point == comma, lit(True)), coalesce(point, comma, value))
            .when(unit_uses_rule(unit, NumberRule.WHOLE_NUMBER, rules.units), larger)
        )
        notation = comma.isNull().cast("int") - point.isNull().cast("int")
        return cell.withField("only_reading", unambiguous_value).withField(
            "notation", notation
        )

    cells = arrays_zip(
        lit([str(year) for year in rules.years]).alias("year"),
        array(*year_columns(rules.years)).alias("raw_cell"),
        col("parsed_value"),
    )
    cells = F.filter(cells, lambda cell: cell["raw_cell"].isNotNull())
    for step in (strip_formatting, parse_both_notations, disambiguate):
        cells = transform(cells, step)
    return with_parsed_numbers(df, rules, "parsed_value").withColumn("cells", cells)


def _parse_number(text: Column, decimal: str, thousands: str) -> Column:
    """Parse text with the given separators; return null unless its digit groups are well formed."""
    grouped_digits = f"[1-9][0-9]{{0,2}}(?:[{thousands}][0-9]{{3}})++"
    pattern = rf"\A[+-]?(?=[{decimal}]?[0-9])(?:{grouped_digits}|[0-9]*+)(?:[{decimal}][0-9]*+)?\z"
    normalized = replace(replace(text, lit(thousands)), lit(decimal), lit("."))
    return when(text.rlike(pattern), finite_or_null(normalized.cast("double")))
