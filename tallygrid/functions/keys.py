"""Normalize business keys to the warehouse's storage format."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, length, lit, lpad, md5, when

from tallygrid.conventions import AGGREGATE_AREA_CODE


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def zero_pad_code(column: str) -> Column:
    """Cast an area code to a string, zero-padded to at least two characters and never truncated."""
    text = col(column).cast("string")
    return when(length(text) < 2, lpad(text, 2, "0")).otherwise(text)


def parse_integer(column: str) -> Column:
    """Parse the integer part of a spreadsheet number such as `11.0`, or null if not numeric.

    Casts through decimal because a double would lose precision on long IDs.
    Text without a decimal point is first tried as an integer, which is much cheaper.
    """
    text = col(column)
    direct_cast = when(~text.contains("."), text.try_cast("bigint"))
    return coalesce(direct_cast, text.try_cast("decimal(38,18)").try_cast("bigint"))


def safe_directory_name(key_col: str) -> Column:
    """Return the key if it is a filesystem-safe name, otherwise its MD5 hash prefixed with `~`."""
    is_safe = col(key_col).rlike(r"\A[\w.-]{1,100}\z")
    return when(is_safe, col(key_col)).otherwise(concat(lit("~"), md5(key_col)))


def is_aggregate_area(aggregate_area: int = AGGREGATE_AREA_CODE) -> Column:
    """Check whether `area_code`, numeric or zero-padded, is the national aggregate."""
    return col("area_code").cast("bigint") == aggregate_area


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition
