"""String formatting of ids, id lists and numbers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    transform,
    when,
)


def format_comma_list(values: str | Column) -> Column:
    """Format an array as ``a,b,c``."""
    values = col(values) if isinstance(values, str) else values
    return array_join(values.cast("array<string>"), ",")


def format_quoted_list(ids: str | Column) -> Column:
    """Format an array of ids as ``'a', 'b'``, escaping single quotes and backslashes within each id."""

    def quote_id(id_: Column) -> Column:
        return concat(lit("'"), regexp_replace(id_, r"['\\]", r"\\$0"), lit("'"))

    return array_join(transform(ids, quote_id), ", ")


def format_one_decimal(value: Column) -> Column:
    """Format a number to exactly one decimal place, rounding half away from zero."""
    return format_string("%.1f", F.round(value, 1))


def format_plain_number(col_name: str) -> Column:
    """Format a double in its shortest form, avoiding scientific notation for magnitudes in [1e-4, 1e16)."""
    value = col(col_name)
    fixed_point = value.cast("decimal(38,21)").cast("string")
    in_range = (F.abs(value) >= 1e-4) & (F.abs(value) < 1e16)
    return when(
        in_range & value.cast("string").contains("E"),
        regexp_replace(fixed_point, r"(\.\d+?)0+$", "$1"),
    ).otherwise(value.cast("string"))
