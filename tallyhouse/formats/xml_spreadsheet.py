"""Parser for XML Spreadsheet 2003, the format of the warehouse system's ``.xls`` exports."""

import io
from collections.abc import Iterator
from contextlib import suppress
from xml.etree import ElementTree

from tallyhouse.formats import Rows, Sheet, UnreadableFileError, to_dense_rows

# Indices at or above this value far exceed any spreadsheet's limits and indicate a corrupt file.
_INDEX_LIMIT = 2**24


def read_sheets(content: bytes | None) -> list[tuple[str, Sheet]]:
    """Read the name and cells of every worksheet, in workbook order."""
    return list(iter_worksheets(content))


def read_rows(content: bytes | None) -> Rows:
    """Read the rows of the first sheet."""
    return to_dense_rows(read_first_sheet(content))


def read_first_sheet(content: bytes | None) -> Sheet:
    """Read the cells of the first worksheet, ignoring invalid data in later worksheets."""
    _, sheet = next(iter_worksheets(content))
    return sheet


def iter_worksheets(content: bytes | None) -> Iterator[tuple[str, Sheet]]:
    """Yield the worksheets of a well-formed file; an invalid worksheet raises only when reached."""
    if content is None:
        raise UnreadableFileError("no content")
    try:
        root, cells_by_row = _parse(content)
        worksheets = root.findall(".//{*}Worksheet")
        for worksheet in worksheets:
            yield _get_attribute(worksheet, "Name") or "", _parse_sheet(
                worksheet, cells_by_row
            )
    except (ElementTree.ParseError, ValueError, LookupError) as error:
        raise UnreadableFileError(f"not a well-formed XML workbook: {error}") from error
    if not worksheets:
        raise UnreadableFileError("no worksheet")


def _parse(content: bytes) -> tuple[ElementTree.Element, dict]:
    """Return the document root and a mapping from each valid row element to its cells."""
    # Free each row's child elements once parsed: they take ten times the memory of their text.
    cells_by_row = {}
    events = ElementTree.iterparse(io.BytesIO(content))
    for _, element in events:
        if element.tag.endswith("Row"):
            with suppress(ValueError):
                cells_by_row[element] = _parse_cells(element)
                del element[:]
    return events.root, cells_by_row


def _parse_sheet(worksheet: ElementTree.Element, cells_by_row: dict) -> Sheet:
    sheet, row_idx = {}, 0
    for table in _find_children(worksheet, "Table")[:1]:
        for row in _find_children(table, "Row"):
            row_idx = _resolve_index(row, row_idx)
            sheet[row_idx] = (
                cells_by_row[row] if row in cells_by_row else _parse_cells(row)
            )
            row_idx += 1
    return sheet


def _parse_cells(row: ElementTree.Element) -> dict[int, str]:
    cells, col_idx = {}, 0
    for cell in _find_children(row, "Cell"):
        col_idx = _resolve_index(cell, col_idx)
        for data in _find_children(cell, "Data")[:1]:
            if text := "".join(data.itertext()):
                cells[col_idx] = text
        col_idx += 1 + max(0, int(_get_attribute(cell, "MergeAcross") or 0))
    return cells


def _resolve_index(element: ElementTree.Element, default_idx: int) -> int:
    index_attr = _get_attribute(element, "Index")
    idx = default_idx if index_attr is None else int(index_attr) - 1
    if not 0 <= idx < _INDEX_LIMIT:
        raise ValueError(f"Index {idx + 1} is out of range")
    return idx


def _find_children(element: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    return [child for child in element if child.tag.rpartition("}")[2] == tag]


def _get_attribute(element: ElementTree.Element, name: str) -> str | None:
    for key, value in element.items():
        if key.rpartition("}")[2] == name:
            return value
    return None
