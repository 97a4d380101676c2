"""Build minimal workbook and CSV files for tests, independently of the library's own writer."""

import csv
import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
LEGACY_NS = "urn:schemas-microsoft-com:office:spreadsheet"


def _escape_xml(text):
    return escape(text, {"\r": "&#13;"})


def make_legacy_xml(*tables):
    """Build an XML workbook with one worksheet for each table body."""
    sheets = "".join(
        f'<Worksheet ss:Name="Tab {sheet_idx}"><Table>{table}</Table></Worksheet>'
        for sheet_idx, table in enumerate(tables)
    )
    workbook = (
        f'<Workbook xmlns="{LEGACY_NS}" xmlns:ss="{LEGACY_NS}">{sheets}</Workbook>'
    )
    return f'<?xml version="1.0"?>{workbook}'.encode("utf-8-sig")


def make_legacy_bytes(rows):
    """Build an XML workbook from rows, omitting null cells."""

    def render_cells(row):
        return "".join(
            f'<Cell ss:Index="{column_no}"><Data ss:Type="String">{_escape_xml(text)}</Data></Cell>'
            for column_no, text in enumerate(row or [], start=1)
            if text is not None
        )

    return make_legacy_xml("".join(f"<Row>{render_cells(row)}</Row>" for row in rows))


def make_xlsx_archive(sheet_data, shared_strings="", leave_out=None):
    """Build an XLSX workbook with its first sheet in ``sheet2.xml``. Style 1 is a date format."""

    def render_relationships(*relationships):
        elements = "".join(
            f'<Relationship Id="r{idx}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for idx, (rel_type, target) in enumerate(relationships)
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'

    def render_worksheet(rows_xml):
        return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="First" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_worksheet(
            '<row r="1"><c r="A1"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_worksheet(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}"><cellStyleXfs><xf numFmtId="14"/>'
        '</cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            if name != leave_out:
                archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def make_xlsx_bytes(rows):
    """Build an XLSX workbook from rows, omitting null cells."""

    def render_cells(row_no, row):
        return "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{_escape_xml(text)}</t></is></c>'
            for letter, text in zip(ascii_uppercase, row or [])
            if text is not None
        )

    numbered_rows = enumerate(rows, start=1)
    return make_xlsx_archive(
        "".join(
            f'<row r="{i}">{render_cells(i, row)}</row>' for i, row in numbered_rows
        )
    )


def make_csv_bytes(records):
    """Serialize dicts with identical keys as UTF-8 CSV with a byte-order mark."""
    records = list(records)
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]))
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode("utf-8-sig")
