"""Detect headers in raw cell grids and map cells to named columns.

A grid has the columns ``file_id, row_idx, cells``. Headers are stored as data rather than schema:
a header table has one row per file with its ``header_row``, raw ``headings`` and normalized column
``names``. This lets one scan and one join handle any number of files with different layouts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import RejectedFileError
from tallyhouse.functions.text import (
    ColumnOrName,
    as_text,
    fold_to_ascii,
    is_filled,
    matches_pattern,
    slug,
    trim_whitespace,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.listing import filter_by_files
from tallyhouse.operators.records import parse_once
from tallyhouse.schemas import ROW_ID, SHEET_MAX_COLUMNS

HEADER_SEARCH_ROWS = 30
FIXED_HEADER_ROW = 1

# Accented characters that header detection treats as their ASCII equivalents.
SEARCH_ACCENTS = {"a": "ãáàâ", "c": "ç", "e": "éê", "i": "í", "o": "óô", "u": "ú"}

# Regex for each column of the ISO-dated sheets, matched against ASCII-folded headings.
HEADING_PATTERNS = {
    "qtd_erp": "qtd._erp?",
    "qtd_wms": "qtd._wms?",
    "qtd_dif": "qtd._dif.?",
    "valor_dif": "valor_dif.?",
    "item_id": "item",
    "status": "status",
    "id": "id",
    "descricao": "descricao",
    "motivo": "motivo",
}

# Columns added by the jobs. Sheet columns with a conflicting name get a trailing underscore.
RESERVED_NAMES = (*ROW_ID, "data_contagem_raw", "last_update")

_HEADER_COLUMNS = ("header_row", "headings", "names")


def word_matcher(word: str) -> Callable[[Column], Column]:
    """Build a predicate for cells matching ``word``, ignoring case and ``SEARCH_ACCENTS``."""
    variants = (letter + SEARCH_ACCENTS.get(letter, "") for letter in word)
    pattern = "".join(f"[{letters}{letters.upper()}]" for letters in variants)
    return lambda cell: matches_pattern(cell, pattern)


def slug_names(headings: ColumnOrName) -> Column:
    """Slugify headings into column names. Blank and placeholder headings become null."""
    return F.transform(
        F.transform(headings, lambda heading: slug(as_text(heading))),
        lambda name: F.when(name == "item", "item_id").when(
            name.rlike(r"\A(?!unnamed)."), name
        ),
    )


def folded_heading(heading: ColumnOrName) -> Column:
    """Trim and ASCII-fold a heading for matching, preserving inner spaces and punctuation."""
    return fold_to_ascii(trim_whitespace(heading))


def pattern_name(folded: Column) -> Column:
    """Return the first column name whose pattern fully matches the folded heading, or null."""
    return F.coalesce(
        *(
            F.when(F.rlike(folded, F.lit(rf"(?d)\A{pattern}\z")), name)
            for name, pattern in HEADING_PATTERNS.items()
        )
    )


def pattern_names(headings: ColumnOrName) -> Column:
    """Map headings to column names using ``HEADING_PATTERNS``."""
    return F.transform(F.transform(headings, folded_heading), pattern_name)


def _with_column_names(
    headers: DataFrame, naming: Callable[[str], Column]
) -> DataFrame:
    """Derive column ``names`` from the headings, nulling all but the first of any duplicates."""
    dedup_expr = "transform(names, (name, i) -> if(array_position(names, name) = i + 1, name, null))"
    return parse_once(headers, {"names": naming("headings")}).withColumn(
        "names", F.expr(dedup_expr)
    )


def is_header_row() -> Column:
    """Check whether a row is in the header search range and has item and description headings."""
    return (
        (F.col("row_idx") < HEADER_SEARCH_ROWS)
        & F.exists("cells", word_matcher("item"))
        & F.exists("cells", word_matcher("descricao"))
    )


def _to_headers(header_rows: DataFrame, naming: Callable[[str], Column]) -> DataFrame:
    headers = header_rows.selectExpr(
        "file_id", "row_idx AS header_row", "cells AS headings"
    )
    return _with_column_names(headers, naming)


def detect_headers(grids: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Build the header table for grids whose header row can be detected from its content.

    If ``files`` is given, only those files are processed.
    """
    header_rows = grids.filter(is_header_row())
    # Derive names before the shuffle: headers compress so well that few tasks remain after it.
    candidates = _to_headers(
        header_rows if files is None else filter_by_files(header_rows, files),
        slug_names,
    )
    return candidates.groupBy("file_id").agg(
        *(F.min_by(name, "header_row").alias(name) for name in _HEADER_COLUMNS)
    )


def extract_fixed_headers(
    grids: DataFrame,
    row: int = FIXED_HEADER_ROW,
    naming: Callable[[str], Column] = slug_names,
) -> DataFrame:
    """Build the header table for grids whose header is at a known row index."""
    return _to_headers(grids.filter(F.col("row_idx") == row), naming)


def missing_columns(names: ColumnOrName, expected_columns: Sequence[str]) -> Column:
    """Return the sorted ``expected_columns`` missing from a header, or all if it is null."""
    return F.array_except(F.lit(sorted(expected_columns)), F.coalesce(names, F.array()))


def column_names(headers: DataFrame, standard_columns: Sequence[str]) -> list[str]:
    """Return column names across all files: ``standard_columns`` first, then the rest by frequency.

    Raises ``RejectedFileError`` if the result would be too wide to export as a sheet, so the job
    fails before writing.
    """
    extra_names_expr = (
        f"array_except(names, array(null, {', '.join(map(repr, standard_columns))}))"
    )
    name_counts = (
        headers.selectExpr(f"explode({extra_names_expr}) AS name")
        .groupBy("name")
        .count()
    )
    max_extra_columns = SHEET_MAX_COLUMNS - len(standard_columns) - len(RESERVED_NAMES)
    names = [
        row.name
        for row in name_counts.orderBy(F.desc("count"), "name").take(
            max_extra_columns + 1
        )
    ]
    if len(names) > max_extra_columns:
        raise RejectedFileError(
            f"the files have more column names than the {SHEET_MAX_COLUMNS} that a sheet can hold;"
            f" look for files with headings such as {names[-1]!r}"
        )
    return [*standard_columns, *names]


def unreserved(name: str) -> str:
    """Append an underscore to a sheet column name if it is reserved."""
    return f"{name}_" if name in RESERVED_NAMES else name


def has_values() -> Column:
    """Check whether a grid row has any non-blank cell. Never evaluates to null."""
    return F.coalesce(F.exists("cells", is_filled), F.lit(False))


def promote_headers(
    grids: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Project the non-blank rows below each header onto string ``columns``.

    Columns missing from a file are null. Extra header table columns are passed through to its rows.
    """
    passthrough_columns = [
        name for name in headers.columns if name not in ("file_id", *_HEADER_COLUMNS)
    ]
    index_exprs = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in columns
    )
    layouts = headers.drop("headings").selectExpr(
        "*", f"array({index_exprs}) AS places"
    )
    data_rows = join_lookup(
        grids.filter(has_values()),
        layouts,
        ["file_id"],
        condition="row_idx > header_row",
    )
    cell_exprs = (
        f"get(cells, places[{i}]) AS `{unreserved(name)}`"
        for i, name in enumerate(columns)
    )
    return data_rows.selectExpr(*ROW_ID, *cell_exprs, *passthrough_columns)


def explode_named_cells(grids: DataFrame, headers: DataFrame) -> DataFrame:
    """Unpivot named columns to one row per non-blank cell, with column index, name and heading.

    The header row is included with a null ``cell_text``, so empty columns still appear in
    per-column aggregates.
    """
    return (
        join_lookup(grids, headers, ["file_id"], condition="row_idx >= header_row")
        .selectExpr("*", "posexplode(names) AS (col_idx, column_name)")
        .filter(F.isnotnull("column_name") & is_filled(F.expr("get(cells, col_idx)")))
        .selectExpr(
            *ROW_ID,
            "col_idx",
            "column_name",
            "headings[col_idx] AS heading",
            "if(row_idx > header_row, get(cells, col_idx), null) AS cell_text",
        )
    )
