"""Read and write XLSX workbooks, which are ZIP archives of XML parts (ECMA-376)."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from tallyhouse.formats import Rows, Sheet, UnreadableFileError, to_dense_rows
from tallyhouse.schemas import SHEET_MAX_COLUMNS, SHEET_MAX_ROWS

# Built-in date and time format IDs, and the epoch for Excel serial dates.
DATE_FORMAT_IDS = range(14, 23)
DATE_EPOCH = datetime(1899, 12, 30)

# Namespaces and media types defined by the standard.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PART_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

_CELL_REFERENCE_PATTERN = re.compile(r"([A-Z]{1,3})([1-9][0-9]{0,8})")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_rows(content: bytes | None) -> Rows:
    """Read the rows of the first sheet."""
    return to_dense_rows(read_first_sheet(content))


def read_first_sheet(content: bytes | None) -> Sheet:
    """Read the cells of the first sheet in workbook order as text."""
    if content is None:
        raise UnreadableFileError("no content")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_path = _read_relationships(archive, "")["officeDocument"]
            parts = _read_relationships(archive, workbook_path)
            sheet_rel_ids = [
                rel_id
                for sheet in _iter_elements(archive, workbook_path, "sheet")
                for key, rel_id in sheet.items()
                if key.endswith("}id")
            ]
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
            ]
            date_styles = {
                str(style_idx)
                for styles in _iter_elements(archive, parts.get("styles"), "cellXfs")
                for style_idx, style in enumerate(styles)
                if int(style.get("numFmtId", 0)) in DATE_FORMAT_IDS
            }
            return _read_rows(
                _iter_elements(archive, parts[sheet_rel_ids[0]], "row"),
                shared_strings,
                date_styles,
            )
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"not a complete XLSX workbook: {error}") from error


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream elements with the given tag from an XML part, clearing each after use."""
    if part is None:
        return
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that a part references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = path
    return parts


def _extract_text(element: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _extract_text(child)
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _read_rows(
    rows: Iterator[ElementTree.Element],
    shared_strings: list[str],
    date_styles: set[str],
) -> Sheet:
    sheet, row_idx = {}, -1
    for row in rows:
        row_idx, _ = _parse_cell_reference(f"A{row.get('r', row_idx + 2)}")
        col_idx = -1
        for cell in row:
            row_idx, col_idx = (
                _parse_cell_reference(cell.get("r"))
                if cell.get("r")
                else (row_idx, col_idx + 1)
            )
            if text := _read_cell_text(cell, shared_strings, date_styles):
                sheet.setdefault(row_idx, {})[col_idx] = text
    return sheet


def _read_cell_text(
    cell: ElementTree.Element, shared_strings: list[str], date_styles: set[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            is_date = cell_type == "n" and cell.get("s", "0") in date_styles
            return _format_serial_date(child.text) if is_date else child.text
    return None


def _format_serial_date(serial_date: str) -> str:
    try:
        timestamp = DATE_EPOCH + timedelta(
            seconds=math.floor(float(serial_date) * 86_400 + 0.5)
        )
    except (OverflowError, ValueError):
        return serial_date
    return f"{timestamp:%d/%m/%Y %H:%M:%S}"


def _parse_cell_reference(reference: str) -> tuple[int, int]:
    """Parse a cell reference such as ``B3`` into zero-based row and column indices."""
    match = _CELL_REFERENCE_PATTERN.fullmatch(reference)
    if match is None:
        raise ValueError(f"{reference!r} is no cell reference")
    column_number = 0
    for letter in match[1]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return int(match[2]) - 1, column_number - 1


def _column_letters(col_idx: int) -> str:
    quotient, remainder = divmod(col_idx, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def validate_sheet_limits(sheet: Sheet) -> None:
    """Raise ``ValueError`` if the sheet exceeds the XLSX row or column limit."""
    for row_idx, cells in sheet.items():
        if row_idx >= SHEET_MAX_ROWS or max(cells, default=0) >= SHEET_MAX_COLUMNS:
            raise ValueError(
                "a cell lies beyond the last row or column of an XLSX sheet"
            )


def write_workbook(sheets: Sequence[tuple[str, Sheet]]) -> bytes:
    """Serialize named sheets to XLSX bytes deterministically, writing every cell as text."""
    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(sheets) + 1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(
            _sanitize_sheet_names([name for name, _ in sheets]), start=1
        )
    )
    part_types = {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(sheet_paths, "worksheet"),
    }
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_PART_TYPE}.{part_type}+xml"/>'
        for path, part_type in part_types.items()
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_TYPE}"/>{overrides_xml}</Types>',
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", sheet_paths
        ),
        **{
            f"xl/{path}": _build_sheet_xml(sheet)
            for path, (_, sheet) in zip(sheet_paths, sheets)
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            document = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n' + xml
            archive.writestr(zipfile.ZipInfo(name), document, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _sanitize_sheet_names(names: Sequence[str]) -> list[str]:
    """Return unique sheet names of at most 31 characters, with reserved characters replaced."""
    cleaned = [
        re.sub(r"[\[\]:*?/\\]", "_", name)[:31].strip("'") or "Sheet" for name in names
    ]
    if len({name.lower() for name in cleaned}) == len(cleaned):
        return cleaned
    return [f"{number} {name}"[:31] for number, name in enumerate(cleaned, start=1)]


def _build_relationships_xml(rel_type: str, targets: Sequence[str]) -> str:
    rels_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, target in enumerate(targets, start=1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'
    )


def _build_sheet_xml(sheet: Sheet) -> str:
    validate_sheet_limits(sheet)
    # Escape carriage returns, which XML parsers would otherwise normalize to line feeds.
    entities = {"\r": "&#13;"}
    rows = []
    for row_idx, cells in sorted(sheet.items()):
        cells_xml = "".join(
            f'<c r="{_column_letters(col_idx)}{row_idx + 1}" t="inlineStr">'
            f'<is><t xml:space="preserve">{escape(text, entities)}</t></is></c>'
            for col_idx, text in sorted(cells.items())
        )
        rows.append(f'<row r="{row_idx + 1}">{cells_xml}</row>')
    return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{"".join(rows)}</sheetData></worksheet>'
