"""Executor-side parsers that extract text values from the raw bytes of a single file.

Each module's ``read_rows`` validates the whole file first, so a corrupt file never yields rows.
"""

from collections.abc import Iterator

# A sheet's non-empty cells, keyed by zero-based row and column index.
Sheet = dict[int, dict[int, str]]

# Pairs of (row index, cell values starting at column 0).
Rows = Iterator[tuple[int, list[str | None]]]


class UnreadableFileError(ValueError):
    """The file content is incomplete or not in the expected format."""


def to_dense_rows(sheet: Sheet) -> Rows:
    """Convert a sparse sheet to dense rows, filling missing cells with ``None``."""
    for row_idx, cells in sheet.items():
        yield row_idx, list(map(cells.get, range(max(cells, default=-1) + 1)))
