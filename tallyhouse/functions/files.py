"""Column expressions that derive file metadata from ``file_name`` and ``mime_type``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_time
from tallyhouse.functions.text import ColumnOrName

# MIME types of the three spreadsheet formats.
GOOGLE_SHEET_MIME_TYPE = "application/vnd.google-apps.spreadsheet"
XLSX_MIME_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
XLS_MIME_TYPE = "application/vnd.ms-excel"

# Patterns for file names such as Contagem031125_loja-ABC.xlsx and saldos_2025-11-03_loja-ABC.xlsx.
SHORT_DATE_PATTERN = r"(\d\d)(\d\d)(\d\d)"
ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
STORE_PATTERN = r"loja-([A-Za-z0-9_-]+)"


def _contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


def has_extension(extension: str, name: ColumnOrName = "file_name") -> Column:
    """Check whether the file name has the given extension, ignoring case."""
    return _contains_pattern(name, rf"(?i)\.{extension}\z")


def detect_file_format(
    name: ColumnOrName = "file_name", mime_type: ColumnOrName = "mime_type"
) -> Column:
    """Classify a count file: ``gsheet`` by MIME type, then ``xlsx`` by name, else ``unknown``."""
    return (
        F.when(
            _contains_pattern(
                mime_type, rf"(?i)\A{re.escape(GOOGLE_SHEET_MIME_TYPE)}\z"
            ),
            "gsheet",
        )
        .when(has_extension("xlsx", name), "xlsx")
        .otherwise("unknown")
    )


def is_legacy_xls(
    name: ColumnOrName = "file_name", mime_type: ColumnOrName = "mime_type"
) -> Column:
    """Check whether the file is a legacy ``.xls`` export, by MIME type or extension."""
    return F.equal_null(mime_type, F.lit(XLS_MIME_TYPE)) | has_extension("xls", name)


def has_xlsx_mime_type(mime_type: ColumnOrName = "mime_type") -> Column:
    """Check for an exact match on the XLSX MIME type."""
    return F.equal_null(mime_type, F.lit(XLSX_MIME_TYPE))


def short_day(name: ColumnOrName = "file_name") -> Column:
    """Parse the file name's first six consecutive digits as ddMMyy; null if missing or invalid."""
    digits = F.regexp_substr(name, F.lit(SHORT_DATE_PATTERN))
    return F.regexp_replace(digits, SHORT_DATE_PATTERN, "20$3-$2-$1").try_cast("date")


def extract_iso_date(
    name: ColumnOrName = "file_name", *, if_absent: Column | None = None
) -> Column:
    """Parse the file name's first yyyy-MM-dd date; null if invalid, ``if_absent`` if missing."""
    date_str = F.regexp_substr(name, F.lit(ISO_DATE_PATTERN))
    parsed_date = F.to_date(iso_time(date_str))
    return (
        parsed_date if if_absent is None else F.nvl2(date_str, parsed_date, if_absent)
    )


def store(name: ColumnOrName = "file_name", *, any_case: bool = True) -> Column:
    """Extract the upper-cased store code after ``loja-`` in the file name; null if missing."""
    pattern = f"(?i){STORE_PATTERN}" if any_case else STORE_PATTERN
    return F.upper(F.nullif(F.regexp_extract(name, pattern, 1), F.lit("")))
