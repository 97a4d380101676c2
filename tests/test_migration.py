"""Tests for each kind of data loss in the legacy job and its comparison with the current base."""

from datetime import datetime

import pandas as pd
from pandas.io.parsers import TextParser

from tallyhouse.functions.files import GOOGLE_SHEET_MIME_TYPE
from tallyhouse.plans import migration
from tallyhouse.plans.ingestion import workbook_headers
from tallyhouse.plans.migration import build_old_count_base
from tallyhouse.queries.consolidation import (
    compare_old_consolidation,
    reproduce_old_consolidation,
)
from tallyhouse.sources.landed import LandedTables
from tests.support import (
    append_rows,
    make_grid_rows,
    make_listing_row,
    collect_rows,
    read_table_rows,
    values,
    write_tables,
)

HEADER = ["Item", "Descrição", "Qtd. WMS", "Lote", "Data contagem"]
NOON = "01/11/2025 12:00:00"


def write_count_folder(root, *workbooks, online=()):
    """Write landed tables for workbooks uploaded in the given order, plus one online sheet."""
    files = [
        make_listing_row(i, "c.xlsx", uploaded=datetime(2025, 11, 1 + i))
        for i in range(len(workbooks))
    ]
    return write_tables(
        root,
        folder_files=[
            *files,
            make_listing_row(99, "c", mime_type=GOOGLE_SHEET_MIME_TYPE),
        ],
        sheet_rows=[
            row for i, rows in enumerate(workbooks) for row in make_grid_rows(i, *rows)
        ],
        count_lines=[
            {"file_id": 99, "row_idx": i} | record for i, record in enumerate(online)
        ],
    )


def test_only_first_populated_header_variant_keeps_values(spark, tmp_path):
    variant_header = ["Item", "Descrição", "QTD WMS", "LOTE", "Data contagem"]
    data_dir = write_count_folder(
        tmp_path,
        [HEADER, ["a", "x", "1,5", None, NOON]],
        [variant_header, ["b", "x", "2", "L2", NOON]],
        [["Item", "Descrição", "DATA CONTAGEM"], ["c", "x", NOON]],
        online=[{"item_id": "d", "qtd_wms": "4", "lote": "L4", "data_contagem": NOON}],
    )
    legacy_df = reproduce_old_consolidation(spark, data_dir)
    assert values(legacy_df, "item_id", "qtd_wms", "lote") == [
        ("a", 1.5, None),
        ("b", None, "L2"),
        ("d", 4, None),
    ]
    quantity_outcomes_df = compare_old_consolidation(spark, data_dir).where(
        "column_name = 'qtd_wms'"
    )
    assert values(quantity_outcomes_df, "outcome", "row_count") == [
        ("row_lost", 1),
        ("same", 2),
        ("value_lost", 1),
    ]


def test_type_inference_strips_leading_zeros_from_codes(spark, tmp_path):
    data_dir = write_count_folder(
        tmp_path,
        [HEADER, ["0048", "a", "1", "016", NOON], ["7", "b", "1", "NA", NOON]],
        [HEADER, ["0048", "c", "1", "016", NOON], [" M12", "d", "1", "M12", NOON]],
        online=[
            {"item_id": "0048", "descricao": "e", "lote": "M1", "data_contagem": NOON}
        ],
    )
    assert values(
        reproduce_old_consolidation(spark, data_dir), "descricao", "item_id", "lote"
    ) == [
        ("a", "48", "16.0"),
        ("b", "7", None),
        ("c", "0048", "016"),
        ("d", " M12", "M12"),
        ("e", "48", "M1"),
    ]


def test_timestamp_format_is_inferred_from_first_non_null_value(spark, tmp_path):
    timestamps = [
        None,
        "01/11/2025 12:00",
        "2/3/2025 1:02",
        NOON,
        "01/11/2025",
        "31/10/2024 23:59",
    ]
    data_dir = write_count_folder(
        tmp_path, [HEADER, *(["a", "x", "1", "L", ts] for ts in timestamps)]
    )
    assert values(reproduce_old_consolidation(spark, data_dir), "data_contagem") == [
        datetime(2025, 3, 2, 1, 2),
        datetime(2025, 11, 1, 12),
    ]


def to_text_rows(pdf):
    """Return a pandas DataFrame's rows as tuples of strings, with None for empty cells."""
    rows = pdf.mask(pdf == "").itertuples(index=False)
    return [
        tuple(None if pd.isna(value) else str(value) for value in row) for row in rows
    ]


def test_long_codes_nulls_and_extra_columns_match_pandas_concat(spark, tmp_path):
    workbooks = [
        [
            [*HEADER, "Turno", "Nota", "Lote"],
            ["0048", "a", "1", "20251101", NOON, "1", "01", "07"],
            ["12345678901", "b", "1", "", NOON, "2", "", "08"],
            [
                "9",
                "c",
                "1",
                "12000000000000000",
                NOON,
                "3",
                "12345678901234567890",
                "09",
            ],
        ],
        [
            [*HEADER, "Nota"],
            ["7", "d", "1", "016", NOON, "06"],
            ["8", "e", "1", "3", NOON, "7"],
        ],
        [HEADER, ["5", "f", "1", "0.00002", NOON]],
    ]
    combined_pdf = pd.concat([TextParser(rows, header=0).read() for rows in workbooks])
    expected = to_text_rows(
        combined_pdf[["Descrição", "Item", "Lote", "Turno", "Nota", "Lote.1"]]
    )
    legacy_df = reproduce_old_consolidation(
        spark, write_count_folder(tmp_path, *workbooks)
    )
    assert (
        values(legacy_df, "descricao", "item_id", "lote", "turno", "nota", "lote_1")
        == expected
    )
    assert (expected[0][2], expected[3][2]) == ("20251101.0", "16.0")


def test_online_sheet_header_variant_loses_values(spark, tmp_path):
    record = {"item_id": "b", "lote": "L2", "data_contagem": NOON}
    data_dir = write_count_folder(
        tmp_path, [HEADER, ["a", "x", "1", "L1", NOON]], online=[record]
    )
    append_rows(tmp_path, "online_headings", [{"file_id": 99, "lote": "LOTE"}])
    legacy_df = reproduce_old_consolidation(spark, data_dir)
    assert values(legacy_df, "item_id", "lote") == [("a", "L1"), ("b", None)]


def test_workbook_data_loss_matches_pandas(spark, sample_dir, tmp_path):
    tables = {
        name: read_table_rows(sample_dir, name)
        for name in ("folder_files", "sheet_rows")
    }
    delivery = LandedTables(spark, write_tables(tmp_path, **tables)).count_sheets()
    headers_df = workbook_headers(delivery).join(delivery.files, "file_id")
    pdfs_by_file, name_by_heading = {}, {}
    for header in collect_rows(headers_df.orderBy("modified_at", "file_id")):
        name_by_heading |= dict(zip(header["headings"][::-1], header["names"][::-1]))
        cells_by_row = {
            row["row_idx"]: [cell or "" for cell in row["cells"]]
            for row in tables["sheet_rows"]
            if row["file_id"] == header["file_id"] and any(row["cells"] or [])
        }
        row_indices = range(header["header_row"], max(cells_by_row) + 1)
        rows = [
            (cells_by_row.get(row_idx, []) + [""] * 20)[:20] for row_idx in row_indices
        ]
        pdf = (
            TextParser(rows, header=0, skip_blank_lines=False)
            .read()
            .set_axis(row_indices[1:])
        )
        pdfs_by_file[header["file_id"]] = pdf.loc[:, pdf.count() > 0]
    combined_pdf = pd.concat(pdfs_by_file)
    first_heading_by_name = {
        name_by_heading.get(heading): heading for heading in combined_pdf.columns[::-1]
    }

    timestamps = pd.to_datetime(
        combined_pdf[first_heading_by_name["data_contagem"]],
        dayfirst=True,
        errors="coerce",
    )
    retained_pdf = combined_pdf[
        timestamps >= timestamps.max().floor("D") - pd.DateOffset(years=1)
    ]
    text_columns = ["almox", "endereco", "item_id", "descricao", "lote"]
    expected = [
        (*row_key, *(None if pd.isna(value) else str(value) for value in row))
        for row_key, *row in retained_pdf[
            [first_heading_by_name[name] for name in text_columns]
        ].itertuples()
    ]
    assert values(
        build_old_count_base(delivery), "file_id", "row_idx", *text_columns
    ) == sorted(expected)


def test_each_cell_is_extracted_once_for_formatting(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_stage(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(migration, "stage", explain_stage)
    data_dir = write_count_folder(tmp_path, [HEADER, ["07", "x", "1", "-0.0", NOON]])
    legacy_df = reproduce_old_consolidation(spark, data_dir)
    formatting_lines = [
        line for line in capsys.readouterr().out.splitlines() if "decimal(38" in line
    ]
    assert formatting_lines and not any(
        "cells#" in line.partition("Input")[0] for line in formatting_lines
    )
    assert values(legacy_df, "item_id", "lote") == [("7", "-0.0")]


def test_short_rows_are_null_padded_and_signed_zeros_are_preserved(spark, tmp_path):
    header = ["Data contagem", "Item", "Descrição", "Lote"]
    data_dir = write_count_folder(
        tmp_path, [header, [NOON, "-0.0", "a", "5"], [NOON, "0.0", "b"]]
    )
    assert values(
        reproduce_old_consolidation(spark, data_dir), "descricao", "item_id", "lote"
    ) == [
        ("a", "-0.0", "5.0"),
        ("b", "0.0", None),
    ]


def test_outcomes_are_aggregated_before_unpivot(spark, capsys):
    column_exprs = [f"'x' AS {name}" for name in migration.SHEET_COLUMNS]
    base_df = spark.range(5).selectExpr("1L AS file_id", "id AS row_idx", *column_exprs)
    comparison_df = migration.compare_bases(base_df.where("row_idx > 1"), base_df)
    comparison_df.explain()
    plan_below_expand = capsys.readouterr().out.partition("Expand")[2]
    assert "Aggregate" in plan_below_expand
    lot_outcomes_df = comparison_df.where("column_name = 'lote'")
    assert values(lot_outcomes_df, "outcome", "row_count") == [
        ("row_lost", 2),
        ("same", 3),
    ]
