"""String helpers for trimming, null marker handling and ASCII slugs."""

import functools
import json
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Exports pad cells with spaces, tabs, line breaks and no-break spaces.
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WHITESPACE_CHARS = f" \t\n\r{NO_BREAK_SPACE}"

# Placeholders that spreadsheet and data tools write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "nan", "NaN")
_NULL_MARKER_FIRST_CHARS = WHITESPACE_CHARS + "".join(
    marker[:1] for marker in NULL_MARKERS
)

# No code point beyond Unicode's first two planes decomposes into ASCII.
_FOLDABLE_CODE_POINTS = range(0x80, 0x20000)


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"\A[{WHITESPACE_CHARS}]*(?:{pattern})[{WHITESPACE_CHARS}]*\z"


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the trimmed text fully matches ``pattern``; null for null input."""
    return F.rlike(text, F.lit(build_padded_pattern(pattern)))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def _is_null_marker(cell: ColumnOrName) -> Column:
    # Trimming scans the whole string, so short-circuit on the first character where possible.
    may_be_marker = F.contains(
        F.lit(_NULL_MARKER_FIRST_CHARS), F.substring(F.ltrim(cell), 1, 1)
    )
    return may_be_marker & (
        F.find_in_set(trim_whitespace(cell), F.lit(",".join(NULL_MARKERS))) > 0
    )


def as_text(cell: ColumnOrName) -> Column:
    """Replace blanks and null markers with null, leaving other values unchanged."""
    return F.when(_is_null_marker(cell), None).otherwise(to_column(cell))


def as_code(cell: ColumnOrName) -> Column:
    """Trim a code, preserving case and leading zeros; blanks and null markers become null."""
    return trim_whitespace(as_text(cell))


def is_filled(cell: ColumnOrName) -> Column:
    """Check whether the cell has a non-missing value. Never returns null."""
    return F.isnotnull(as_text(cell))


@functools.cache
def any_filled(columns: tuple[str, ...]) -> Column:
    """Check whether any of the given string columns has a non-missing value."""
    return F.isnotnull(F.coalesce(*map(as_text, columns)))


@functools.cache
def _build_ascii_folding_json() -> str:
    """Build a JSON map from lower-case non-ASCII characters to their NFKD ASCII equivalents."""
    decomposable = filter(unicodedata.decomposition, map(chr, _FOLDABLE_CODE_POINTS))
    folding_map = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in decomposable
        if char == char.lower()
    }
    return json.dumps({char: folded for char, folded in folding_map.items() if folded})


def fold_to_ascii(text: ColumnOrName) -> Column:
    """Lower-case the text, apply NFKD decomposition and drop non-ASCII characters.

    Spark has no Unicode normalization. A per-character lookup is still exact, because the ASCII
    part of a decomposition doesn't depend on adjacent characters.
    """
    folding_map = F.from_json(F.lit(_build_ascii_folding_json()), "map<string, string>")
    segments = F.regexp_extract_all(F.lower(text), F.lit(r"\p{ASCII}++|\P{ASCII}"), 0)
    folded = F.transform(
        segments,
        lambda segment: F.when(F.ascii(segment) < 128, segment).otherwise(
            F.try_element_at(folding_map, segment)
        ),
    )
    return F.array_join(folded, "")


def slug(text: ColumnOrName) -> Column:
    """Slugify text by folding it to lower-case ASCII and joining alphanumeric runs with ``_``."""
    return F.array_join(
        F.regexp_extract_all(fold_to_ascii(text), F.lit("[a-z0-9]+"), 0), "_"
    )


def slugify_or_null(cell: ColumnOrName) -> Column:
    """Slugify a free-text cell, returning null if the value is missing or the slug is empty."""
    return F.nullif(slug(as_text(cell)), F.lit(""))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Compute a 128-bit hash of the exact column values, as ``digest_a`` and ``digest_b``.

    Spark's hash skips nulls, so each column's null flag is hashed too. Without it, moving a value
    to a previously null column could leave the hash unchanged.
    """
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return [
        F.expr(f"xxhash64('{salt}', {hash_args}) AS digest_{salt}") for salt in "ab"
    ]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
