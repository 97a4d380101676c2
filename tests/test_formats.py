"""Tests for parsing individual files. The corrupt files are synthetic."""

import io
import zipfile

import pytest

from tallyhouse.formats import UnreadableFileError, csv_text, xlsx, xml_spreadsheet
from tests.workbooks import LEGACY_NS, make_legacy_xml, make_xlsx_archive


def test_legacy_reader_respects_explicit_indexes_and_merged_cells():
    table_xml = (
        '<Row><Cell ss:MergeAcross="2"><Data>title</Data></Cell><Cell><Data>d</Data></Cell></Row>'
        '<Row ss:Index="4"><Cell/><Cell><Data> 007 </Data></Cell>'
        '<Cell ss:Index="6"><Data>a &amp; <B>b</B></Data></Cell></Row>'
        "<Row><Cell><Comment><Data>note</Data></Comment></Cell><Cell><Data>NA</Data></Cell></Row>"
    )
    assert xml_spreadsheet.read_first_sheet(
        make_legacy_xml(table_xml, "<Row><Cell/></Row>")
    ) == {
        0: {0: "title", 3: "d"},
        3: {1: " 007 ", 5: "a & b"},
        4: {1: "NA"},
    }


@pytest.mark.parametrize(
    "prefix, declaration", [("x:", f'xmlns:x="{LEGACY_NS}"'), ("", "")]
)
def test_legacy_reader_ignores_namespace_prefixes(prefix, declaration):
    template = '<@Workbook #><@Worksheet><@Table><@Row><@Cell @Index="2"><@Data>a</@Data></@Cell>'
    template += "</@Row></@Table></@Worksheet></@Workbook>"
    content = template.replace("@", prefix).replace("#", declaration).encode()
    assert xml_spreadsheet.read_first_sheet(content) == {0: {1: "a"}}


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"\xd0\xcf\x11\xe0",
        b"<html><body/></html>",
        make_legacy_xml("<Row/>")[:-5],
    ],
)
def test_unreadable_legacy_files(content):
    with pytest.raises(UnreadableFileError):
        xml_spreadsheet.read_first_sheet(content)


def test_xlsx_strings_numbers_and_dates():
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    sheet_data = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c></row>'
        '<row r="5"><c r="A5"><v>1.50</v></c><c r="B5" s="1"><v>45962.4187037</v></c>'
        '<c r="C5" s="1" t="str"><v>45962</v></c><c r="D5"/><c r="E5" s="1"><v>1e99</v></c></row>'
        '<row><c t="inlineStr"><is><t>x &lt; y</t></is></c><c s="1"><v>45962.9999999</v></c></row>'
    )
    assert xlsx.read_first_sheet(make_xlsx_archive(sheet_data, shared_strings)) == {
        1: {1: " a ", 26: "rich"},
        4: {0: "1.50", 1: "01/11/2025 10:02:56", 2: "45962", 4: "1e99"},
        5: {0: "x < y", 1: "02/11/2025 00:00:00"},
    }


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        make_xlsx_archive("")[:-30],
        make_xlsx_archive("<row>"),
        make_xlsx_archive('<row><c t="s"><v>3</v></c></row>'),
        make_xlsx_archive("", leave_out="xl/workbook.xml"),
        make_xlsx_archive("", leave_out="xl/worksheets/sheet2.xml"),
    ],
    ids=[
        "null",
        "empty",
        "cut-off",
        "bad-xml",
        "bad-string",
        "no-workbook",
        "no-sheet",
    ],
)
def test_unreadable_xlsx_files(content):
    with pytest.raises(UnreadableFileError):
        xlsx.read_first_sheet(content)


def test_corrupted_workbook_reads_correctly_or_raises_unreadable_file_error():
    content = xlsx.write_workbook([("a", {0: {0: "text"}})])
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x5A]) + content[offset + 1 :]
        )
        try:
            assert xlsx.read_first_sheet(corrupted) == {0: {0: "text"}}
        except UnreadableFileError:
            continue


def test_written_workbook_round_trips_and_contains_all_sheets():
    sheet = {0: {0: " <a> & 'b' ", 27: "007"}, 9: {702: "line\r\nbreak\t📦"}}
    content = xlsx.write_workbook([("a/b", sheet), ("A?B", {}), ("", {1: {1: "x"}})])
    assert xlsx.read_first_sheet(content) == sheet
    archive = zipfile.ZipFile(io.BytesIO(content))
    assert sum(name.startswith("xl/worksheets/") for name in archive.namelist()) == 3
    assert b'name="2 A_B"' in archive.read("xl/workbook.xml")


def test_csv_reader_handles_quotes_line_endings_and_empty_lines():
    long_text = "x" * 200_000
    content = f'a,b\r\n\r\n"1,""2""\n3",\n{long_text}'.encode("utf-8-sig")
    assert list(csv_text.read_rows(content)) == [
        (0, ["a", "b"]),
        (1, ['1,"2"\n3', ""]),
        (2, [long_text]),
    ]


@pytest.mark.parametrize("content", [None, b"a\n\xff", b'a\n"open', b'a\n"', b"a\n1,2"])
def test_malformed_csv_is_rejected_entirely(content):
    with pytest.raises(UnreadableFileError):
        csv_text.read_rows(content)
