"""Test the binary file queries against in-memory reference parsers."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pytest

from tallyhouse.functions.files import XLS_MIME_TYPE
from tallyhouse.queries import consolidation, files, history
from tallyhouse.queries.catalog import load_reference_sql
from tallyhouse.schemas import BASE_COLUMNS, RECON_NUMBERS
from tests.support import (
    assert_same_rows,
    make_listing_row,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)
from tests.workbooks import LEGACY_NS, RELATIONSHIPS_NS

PADDING = " \t\n\r\N{NO-BREAK SPACE}"


def legacy_cells(content):
    """Parse an XML workbook's first sheet into ``{(row, column): text}``, or None if unreadable."""
    try:
        table = ElementTree.fromstring(content or b"").find("{*}Worksheet/{*}Table")
    except ElementTree.ParseError:
        return None
    if table is None:
        return None
    cells, row_no = {}, 0
    for row in table.findall("{*}Row"):
        row_no = int(row.get(f"{{{LEGACY_NS}}}Index", row_no + 1))
        column_no = 0
        for cell in row:
            column_no = int(cell.get(f"{{{LEGACY_NS}}}Index", column_no + 1))
            cells[row_no - 1, column_no - 1] = cell.findtext("{*}Data")
            column_no += int(cell.get(f"{{{LEGACY_NS}}}MergeAcross", 0))
    return {position: text for position, text in cells.items() if text}


def xlsx_cells(content):
    """Parse an XLSX file's first sheet into ``{(row, column): text}``, or None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name):
        return ElementTree.fromstring(archive.read("xl/" + name.removeprefix("/xl/")))

    rel_id = (
        read_part("workbook.xml").find(".//{*}sheet").get(f"{{{RELATIONSHIPS_NS}}}id")
    )
    sheet = read_part(
        read_part("_rels/workbook.xml.rels").find(f"*[@Id='{rel_id}']").get("Target")
    )
    shared_strings = [
        "".join(item.itertext()) for item in read_part("sharedStrings.xml")
    ]
    format_ids = [
        int(style.get("numFmtId"))
        for style in read_part("styles.xml").find("{*}cellXfs")
    ]
    cells = {}
    for cell in sheet.iterfind(".//{*}c"):
        text = "".join(cell.itertext())
        if cell.get("t") == "s":
            text = shared_strings[int(text)]
        elif 14 <= format_ids[int(cell.get("s", 0))] <= 22:
            timestamp = datetime(1899, 12, 30) + timedelta(
                days=float(text), seconds=0.5
            )
            text = timestamp.strftime("%d/%m/%Y %H:%M:%S")
        cells[int(cell.get("r")[1:]) - 1, ord(cell.get("r")[0]) - ord("A")] = text
    return {position: text for position, text in cells.items() if text}


def read_all(data_dir, table):
    reader = {"legacy_workbooks": legacy_cells, "xlsx_workbooks": xlsx_cells}[table]
    return {
        row["file_id"]: reader(row["content"])
        for row in read_table_rows(data_dir, table)
    }


def list_active_files(data_dir, folder):
    listing = read_table_rows(data_dir, "folder_files")
    return [
        file for file in listing if file["folder"] == folder and not file["trashed"]
    ]


def is_legacy(file):
    return file["mime_type"] == XLS_MIME_TYPE or (
        file["file_name"] or ""
    ).lower().endswith(".xls")


def write_as_count_folder(root, sheets):
    """Write parsed sheets as count folder tables so the reference SQL can query them."""
    rows = {}
    for file_id, cells in sheets.items():
        for (row_idx, col_idx), text in (cells or {}).items():
            rows.setdefault((file_id, row_idx), [None] * 30)[col_idx] = text
    return write_tables(
        root,
        folder_files=[make_listing_row(file_id, "sheet.xlsx") for file_id in sheets],
        sheet_rows=[
            {"file_id": f, "row_idx": r, "cells": cells}
            for (f, r), cells in rows.items()
        ],
    )


def consolidate_with_sql(root, sheets):
    reference_sql = load_reference_sql()["consolidate_count_folder"]
    input_dir = write_as_count_folder(root, sheets)
    return run_sql(
        input_dir, f"SELECT * EXCLUDE (qtd_erp, valor_dif) FROM ({reference_sql})"
    )


@pytest.mark.parametrize("table", ["legacy_workbooks", "xlsx_workbooks"])
def test_workbook_cells_match_reference_parser(spark, data_dir, table):
    expected = [
        {"file_id": file_id, "row_idx": row_idx, "col_idx": col_idx, "cell_text": text}
        for file_id, cells in read_all(data_dir, table).items()
        for (row_idx, col_idx), text in (cells or {}).items()
    ]
    assert_same_rows(
        collect_rows(getattr(files, f"read_{table}")(spark, data_dir)), expected
    )


def test_xlsx_consolidation_matches_reference_sql(spark, data_dir, tmp_path):
    sheets = read_all(data_dir, "xlsx_workbooks")
    selected_sheets = {
        file["file_id"]: sheets.get(file["file_id"])
        for file in list_active_files(data_dir, "converted")
        if (file["file_name"] or "").lower().endswith(".xlsx")
        and not (file["mime_type"] or "").lower().endswith("apps.spreadsheet")
    }
    base_df = consolidation.consolidate_xlsx_folder(spark, data_dir)
    assert_same_rows(
        collect_rows(base_df), consolidate_with_sql(tmp_path, selected_sheets)
    )


def test_legacy_backfill_matches_reference_sql(spark, data_dir, tmp_path):
    sheets = read_all(data_dir, "legacy_workbooks")
    ids = [
        file["file_id"]
        for file in list_active_files(data_dir, "legacy")
        if is_legacy(file)
    ]
    base_df = consolidation.backfill_legacy_counts(spark, data_dir)
    assert_same_rows(
        collect_rows(base_df),
        consolidate_with_sql(tmp_path, {i: sheets.get(i) for i in ids}),
    )


def test_legacy_conversion_reports_status_per_file(spark, data_dir):
    sheets = read_all(data_dir, "legacy_workbooks")

    def build_expected_row(file):
        cells = sheets.get(file["file_id"])
        if not is_legacy(file) or cells is None:
            return (
                file["file_id"],
                "failed" if is_legacy(file) else "skipped",
                None,
                None,
                None,
            )
        name = re.sub(r"\.[^.]*$", "", file["file_name"] or "") + ".xlsx"
        return (
            file["file_id"],
            "converted",
            name,
            len({row for row, _ in cells}),
            len(cells),
        )

    actual = files.convert_legacy_workbooks(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(build_expected_row, list_active_files(data_dir, "legacy"))
    )


def exported_value(column, raw_value):
    null_markers = "NA N/A n/a #N/A NULL null None nan NaN".split()
    if raw_value is None or raw_value.strip(PADDING) in ("", *null_markers):
        return None
    if column in RECON_NUMBERS:
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw_value.strip(PADDING)
        )
        return float(raw_value) if is_number else None
    if column in ("dt_inventario", "ingestion_ts"):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?(\+00:00)?)?", raw_value
        ):
            return None
        timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
        return timestamp.date() if column == "dt_inventario" else timestamp
    return raw_value


def test_history_csv_import_matches_reference_parser(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "history_exports"):
        try:
            buffer = io.StringIO(
                (file["content"] or b"").decode("utf-8-sig"), newline=""
            )
            records = list(csv.DictReader(buffer, strict=True))
        except (csv.Error, UnicodeDecodeError):
            continue
        if all("ingestion_ts" in record and None not in record for record in records):
            expected += [
                {"file_id": file["file_id"], "record_no": record_no}
                | {
                    column: exported_value(column, record.get(column))
                    for column in BASE_COLUMNS
                }
                for record_no, record in enumerate(records, start=1)
            ]
    assert_same_rows(
        collect_rows(history.import_history_csv(spark, data_dir)), expected
    )
