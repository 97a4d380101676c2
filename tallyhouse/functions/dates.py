"""Parse dates and timezone-naive timestamps from strings.

Each parser validates the format, reorders the fields to ISO format and casts the result. The cast
rejects invalid dates and times and, unlike a format pattern, ignores the session time zone.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    ColumnOrName,
    is_filled,
    matches_pattern,
    build_padded_pattern,
)

_YEAR = r"(?:19|20|21)\d\d"
_DAY_AND_MONTH = r"(\d\d?)/(\d\d?)/"

# Day-first timestamp formats used in count sheets.
TIMESTAMP_PATTERNS = {
    "seconds": rf"{_DAY_AND_MONTH}\d{{4}} \d\d?:\d\d:\d\d",
    "minutes": rf"{_DAY_AND_MONTH}\d{{4}} \d\d?:\d\d",
    "date": rf"{_DAY_AND_MONTH}\d{{4}}",
    "short_year": rf"{_DAY_AND_MONTH}(\d\d)",
}
_FULL_YEAR_PATTERN = rf"{_DAY_AND_MONTH}({_YEAR})((?: \d\d?:\d\d(?::\d\d)?)?)"
_FIXED_WIDTH_PATTERN = rf"\A\d\d/\d\d/{_YEAR} \d\d:\d\d:\d\d\z"
_ISO_PATTERN = rf"\A{_YEAR}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:\+00:00)?)?\z"


def count_time(cell: ColumnOrName) -> Column:
    """Parse a day-first timestamp (``TIMESTAMP_PATTERNS``); null if invalid or outside 1900-2199."""
    # Fast path: most cells are fixed-width, where substring is twice as fast as regexp_replace.
    day, month, year = (F.substring(cell, *span) for span in ((1, 2), (4, 2), (7, 4)))
    fixed_width_iso = F.concat(
        F.concat_ws("-", year, month, day), F.substring(cell, 11, 9)
    )
    iso = F.when(F.rlike(cell, F.lit(_FIXED_WIDTH_PATTERN)), fixed_width_iso)
    for pattern, replacement in (
        (_FULL_YEAR_PATTERN, "$3-$2-$1$4"),
        (TIMESTAMP_PATTERNS["short_year"], "20$3-$2-$1"),
    ):
        iso = iso.when(
            matches_pattern(cell, pattern),
            F.regexp_replace(cell, build_padded_pattern(pattern), replacement),
        )
    return iso.try_cast("timestamp_ntz")


def detect_timestamp_format(
    cell: ColumnOrName, parsed_timestamp: ColumnOrName
) -> Column:
    """Return the cell's timestamp format name, ``blank``, or ``invalid`` if parsing failed."""
    format_name = F.when(~is_filled(cell), "blank").when(
        F.isnull(parsed_timestamp), "invalid"
    )
    for name, pattern in TIMESTAMP_PATTERNS.items():
        format_name = format_name.when(matches_pattern(cell, pattern), name)
    return format_name


def iso_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.SSSSSS][+00:00]]``; null if invalid or outside 1900-2199."""
    without_offset = F.substring_index(text, "+", 1)
    return F.when(F.rlike(text, F.lit(_ISO_PATTERN)), without_offset).try_cast(
        "timestamp_ntz"
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("timestamp_ntz").cast("string"), ".", 1)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    _, days_in_month = calendar.monthrange(year, month_index + 1)
    return date(year, month_index + 1, min(day.day, days_in_month))
