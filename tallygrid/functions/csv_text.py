"""Parse CSV text stored in a string column.

Spark's CSV reader and `from_csv` bind fields by position. Each sheet has its own header, so its
records are split into arrays here and the required fields are then selected by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers avoid backtracking and recursion on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_BOM_PATTERN = r"\A\x{FEFF}"
_RECORD_PATTERN = rf"(?!{_BOM_PATTERN}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping a leading byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    return when(record.contains('"'), _split_quoted_fields(record)).otherwise(
        split(record, ",")
    )


def parse_csv_header(text: Column) -> Column:
    """Return the fields of the first record, or an empty array for null or empty text."""
    first_record = regexp_substr(text, lit(_RECORD_PATTERN))
    return coalesce(_split_quoted_fields(first_record), array().cast("array<string>"))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends in an unterminated quoted field."""
    open_quote_pattern = r'"(?:[^"]++|"")*+'
    return line.rlike(
        rf'\A(?:(?:{open_quote_pattern}"|(?!"))[^,]*+,)*+{open_quote_pattern}\z'
    )


def _split_quoted_fields(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    stripped = regexp_replace(field, r'\A"|"\z', "")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
