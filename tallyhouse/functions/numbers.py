"""Parsers for the three spreadsheet number formats, from strictest to most lenient."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    NO_BREAK_SPACE,
    ColumnOrName,
    to_column,
    matches_pattern,
)

# Spark's cast is too permissive for cell values: it also accepts "1d", "5f", "inf" and hexadecimal.
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null.

    A number modulo infinity is unchanged if it is finite and NaN otherwise. Unlike a
    comparison, this evaluates the argument only once.
    """
    return F.nanvl(F.try_mod(number, F.lit(math.inf)), F.lit(None))


def plain_number(cell: ColumnOrName) -> Column:
    """Parse a number such as ``1234.56``, returning null for any other format."""
    # The cast already ignores all other surrounding whitespace.
    cleaned = F.replace(cell, F.lit(NO_BREAK_SPACE))
    return finite_or_null(
        F.when(matches_pattern(cell, NUMBER_PATTERN), cleaned).cast("double")
    )


def _replace_decimal_comma(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def comma_number(cell: ColumnOrName) -> Column:
    """Parse a number with either decimal separator: ``1234.56`` or ``1234,56``."""
    return plain_number(_replace_decimal_comma(cell))


def local_number(cell: ColumnOrName) -> Column:
    """Parse a number, also accepting the Brazilian format ``1.234,56``.

    When a decimal comma is present, dots are treated as thousands separators.
    """
    normalized = _replace_decimal_comma(F.replace(cell, F.lit(".")))
    return plain_number(
        F.when(F.contains(cell, F.lit(",")), normalized).otherwise(to_column(cell))
    )


def format_decimal(col_name: str) -> Column:
    """Format a double column as a round-trippable string without scientific notation."""
    text = f"string(`{col_name}`)"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    point_pos = f"(int(substring_index({text}, 'E', -1)) + 1)"
    fraction = f"nvl(nullif(substr({digits}, {point_pos} + 1), ''), '0')"
    large_expr = f"rpad({digits}, {point_pos}, '0') || '.' || {fraction}"
    small_expr = f"'0.' || repeat('0', -{point_pos}) || {digits}"
    expanded = f"if(`{col_name}` < 0, '-', '') || if({point_pos} > 0, {large_expr}, {small_expr})"
    return F.expr(f"if(contains({text}, 'E'), {expanded}, {text})")
