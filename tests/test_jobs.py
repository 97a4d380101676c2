"""End-to-end tests that run the jobs through the CLI against files on disk.

All sheets, including the corrupt ones, are synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import RejectedFileError
from tallyhouse.formats import xlsx, xml_spreadsheet
from tallyhouse.operators.headers import column_names
from tallyhouse.plans.history import history_table
from tallyhouse.schemas import SHEET_MAX_COLUMNS
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.sources.folders import FolderSource
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    make_listing_row,
    collect_rows,
    values,
    write_tables,
)
from tests.workbooks import (
    make_csv_bytes,
    make_legacy_bytes,
    make_legacy_xml,
    make_xlsx_bytes,
)

RUN_TIME = "2026-01-01T06:00:00"
COUNT_SHEET = [
    ["Relatório"],
    [
        "Item",
        "Descrição",
        "Qtd. WMS",
        "Data contagem",
        "Observação",
        "Vazia",
        "File ID",
    ],
    ["048", "Piso ", "1.234,5", "01/11/2025 10:02:56", "conferir", None, "f1"],
    ["49", "Telha", "2", "31/10/2024 23:59"],
    [None, "NA"],
    ["50", "Lona", "3", "ontem"],
]
RECON_HEADER = ["ID", "Item", "Qtd. ERP", "Qtd. WMS", "Qtd. Dif."]


@pytest.fixture
def folder(tmp_path):
    """Return a helper that writes files to an input directory and returns its path."""

    def write_files(files, dir_name="in"):
        for file_name, content in files.items():
            (tmp_path / dir_name / file_name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / dir_name / file_name).write_bytes(content)
        return tmp_path / dir_name

    return write_files


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and returns its summary, or None on failure."""

    def invoke(command, **options):
        argv = [command]
        for name, value in options.items():
            argv += [
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        exit_code = main(argv)
        stdout = capsys.readouterr().out
        return None if exit_code else json.loads(stdout)

    return invoke


@pytest.fixture
def table(spark):
    return lambda path: StoredTable(spark, str(path)).read()


def test_list_files_does_not_read_file_contents(spark, run, folder):
    source = folder({"a.XLSX": b"1", "old/b.xls": b"2", "c.csv": b"3"})
    assert run("list-files", source=source)["files"] == {
        "gsheet": 1,
        "unknown": 1,
        "xlsx": 1,
    }
    plan = (
        FolderSource(spark, str(source))
        .files()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "content" not in plan


def test_blank_source_path_is_rejected(spark, run):
    with pytest.raises(SystemExit):
        run("list-files", source=" ")
    with pytest.raises(ValueError, match="blank"):
        FolderSource(spark, "")


def test_unpack_reports_unreadable_files(run, folder, tmp_path):
    source = folder({"good.xls": make_legacy_bytes(COUNT_SHEET), "bad.xls": b"<html/>"})
    summary = run("unpack", source=source, extension="xls", output=tmp_path / "grids")
    assert summary == {"rows": len(COUNT_SHEET), "unreadable_files": 1}


def test_consolidate_accounts_for_every_file_and_row(run, folder, table, tmp_path):
    gsheet_rows = [
        {"ITEM": "7", "Qtd WMS": "2,5", "Data Contagem": "1/11/24", "Turno": "B"}
    ]
    source = folder(
        {
            "good.xlsx": make_xlsx_bytes(COUNT_SHEET),
            "online.csv": make_csv_bytes(gsheet_rows),
            "empty.xlsx": make_xlsx_bytes([["Item", "Descrição"]]),
            "headless.xlsx": make_xlsx_bytes([["a"]]),
            "cut.xlsx": make_xlsx_bytes(COUNT_SHEET)[:99],
            "photo.jpg": b"x",
        }
    )
    out_dir = tmp_path / "out"
    for _ in range(2):
        assert run("consolidate", source=source, output=out_dir, run_time=RUN_TIME) == {
            "files": {
                "empty": 1,
                "loaded": 2,
                "no_header": 1,
                "unknown_kind": 1,
                "unreadable": 1,
            },
            "arquivos_lidos": 2,
            "linhas_iniciais": 4,
            "apos_normalizacao": 4,
            "removidas_data_invalida": 1,
            "removidas_fora_janela": 1,
            "linhas_finais": 2,
            "data_min": "2024-11-01 00:00:00",
            "data_max": "2025-11-01 10:02:56",
        }
    export_df = table(out_dir / "counts_csv")
    assert values(
        export_df, "item_id", "qtd_wms", "observacao", "turno", "file_id_"
    ) == [
        ("048", 1234.5, "conferir", None, "f1"),
        ("7", 2.5, None, "B", None),
    ]
    assert "vazia" not in export_df.columns
    assert (
        values(table(out_dir / "published"), "last_update")
        == ["2026-01-01 06:00:00"] * 2
    )
    assert values(table(out_dir / "structure"), "conforms") == [False, True]

    assert run("consolidate", source=source, output=out_dir, fail_fast=True) is None
    assert (
        run("consolidate", source=folder({"photo.jpg": b"x"}, "other"), output=out_dir)
        is None
    )
    assert (
        values(table(out_dir / "published"), "last_update")
        == ["2026-01-01 06:00:00"] * 2
    )


def test_ingest_overwrites_raw_table(run, folder, table, tmp_path):
    source = folder({"good.xlsx": make_xlsx_bytes(COUNT_SHEET)})
    summaries = [
        run("ingest", source=source, output=tmp_path / "out") for _ in range(2)
    ]
    assert summaries[0] == summaries[1]
    assert summaries[0]["filled_cells"]["observacao"] == 1
    assert values(table(tmp_path / "out/raw_rows"), "qtd_wms") == ["1.234,5", "2", "3"]


def make_wide_sheet(headers):
    rows = [["Item", "Descrição", *headers], ["7", "Piso", *headers]]
    return xlsx.write_workbook(
        [("wide", {i: dict(enumerate(row)) for i, row in enumerate(rows)})]
    )


def test_ingest_preserves_all_columns_of_wide_sheet(run, folder, table, tmp_path):
    headers = [f"Nota {i:03}" for i in range(250)]
    source = folder({"wide.xlsx": make_wide_sheet(headers)})
    assert (
        len(run("ingest", source=source, output=tmp_path / "out")["filled_cells"])
        == 252
    )
    raw_row = table(tmp_path / "out/raw_rows").first()
    assert [raw_row[f"nota_{i:03}"] for i in range(250)] == headers


def test_merged_schema_exceeding_sheet_column_limit_is_rejected(spark):
    headers_df = spark.range(SHEET_MAX_COLUMNS).selectExpr(
        "array('nota_' || id) AS names"
    )
    with pytest.raises(RejectedFileError, match="more column names"):
        column_names(headers_df, ["item_id"])


def test_empty_and_hidden_files_are_reported(run, folder, table, tmp_path):
    sheet = make_legacy_bytes(COUNT_SHEET)
    source = folder(
        {"a.xls": sheet, "_b.xls": sheet, "_c/.d.xls": sheet, "e.xls": b"", "f": b""}
    )
    totals = run("convert", source=source, output=tmp_path / "out")
    assert totals == {"converted": 3, "skipped": 1, "failed": 1}
    assert run("land", source=source, output=tmp_path / "raw") == {"files": 4}
    assert values(table(tmp_path / "raw/manifest"), "size_bytes")[0] == 0


def test_malformed_later_worksheet_does_not_block_first_worksheet(
    run, folder, table, tmp_path
):
    make_row_xml = "<Row><Cell {}><Data>a</Data></Cell></Row>".format
    source = folder(
        {
            "second.xls": make_legacy_xml(
                make_row_xml(""), make_row_xml('ss:MergeAcross="1.0"')
            ),
            "far.xls": make_legacy_xml(make_row_xml('ss:Index="20000"')),
        }
    )
    summary = run("unpack", source=source, extension="xls", output=tmp_path / "grids")
    assert summary == {"rows": 2, "unreadable_files": 0}
    run("convert", source=source, output=tmp_path / "out")
    out_of_range, bad_second_sheet = values(
        table(tmp_path / "out/files"), "file_name", "status", "error"
    )
    assert out_of_range[1] == "failed" and "last row or column" in out_of_range[2]
    assert bad_second_sheet[1] == "converted" and bad_second_sheet[2].startswith(
        "worksheet 2"
    )


def test_convert_is_resumable_and_consolidated_output_matches_backfill(
    run, folder, table, tmp_path
):
    sheet = make_legacy_bytes(COUNT_SHEET)
    source = folder(
        {"a/c.xls": sheet, "b/c.xls": sheet, "cut.XLS": sheet[:99], "new.xlsx": b"x"}
    )
    out_dir = tmp_path / "out folder"
    expected_totals = {"converted": 2, "skipped": 1, "failed": 1}
    assert run("convert", source=source, output=out_dir) == expected_totals
    deleted_file, intact_file = (out_dir / "xlsx").glob("*/c.xlsx")
    original_mtime = intact_file.stat().st_mtime_ns
    deleted_file.unlink()
    assert run("convert", source=source, output=out_dir) == expected_totals

    assert {path for path in (out_dir / "xlsx").rglob("*") if path.is_file()} == {
        deleted_file,
        intact_file,
    }
    assert intact_file.stat().st_mtime_ns == original_mtime
    assert xlsx.read_first_sheet(
        deleted_file.read_bytes()
    ) == xml_spreadsheet.read_first_sheet(sheet)
    raw_contents = sorted(
        path.read_bytes() for path in (out_dir / "raw").rglob("*") if path.is_file()
    )
    assert raw_contents == [sheet[:99], sheet, sheet]

    run("consolidate", source=out_dir / "xlsx", output=tmp_path / "via_xlsx")
    run("backfill", source=source, output=tmp_path / "direct")
    assert_same_rows(
        collect_rows(table(tmp_path / "direct/counts").drop("file_id")),
        collect_rows(table(tmp_path / "via_xlsx/counts_csv").drop("file_id")),
    )


def test_land_stores_duplicate_files_separately(run, folder, table, tmp_path):
    source = folder({"a/c.xls": b"same", "b/c.xls": b"same", "d.xls": b"other"})
    for _ in range(2):
        assert run("land", source=source, output=tmp_path / "out") == {"files": 3}
    manifest_df = table(tmp_path / "out/manifest")
    copies = [
        tmp_path / "out/raw" / raw_path for raw_path in values(manifest_df, "raw_path")
    ]
    assert sorted(copy.read_bytes() for copy in copies) == [b"other", b"same", b"same"]
    assert len(list((tmp_path / "out/raw").glob("*/*"))) == 3
    assert len(set(values(manifest_df, "first_file_id"))) == 2


def test_watch_loads_new_files_incrementally(run, folder, table, tmp_path):
    for n_files, name in enumerate(("first.xls", "second.xls"), start=1):
        source = folder({name: make_legacy_bytes(COUNT_SHEET)})
        run("watch-legacy", source=source, output=tmp_path / "out")
        assert run("repack", table=tmp_path / "out/files") == {"rows": n_files}
        assert len(get_data_file_mtimes(tmp_path / "out/files")) == 1
    assert values(table(tmp_path / "out/files"), "data_rows", "loaded_rows") == [
        (3, 2),
        (3, 2),
    ]


def test_watch_logs_failed_files_and_retries_on_reupload(run, folder, table, tmp_path):
    def run_watch(files):
        run("watch-legacy", source=folder(files), output=tmp_path / "out")
        log = values(table(tmp_path / "out/files"), "path", "status")
        return [(Path(path).name, status) for path, status in log]

    sheet = make_legacy_bytes(COUNT_SHEET)
    expected_log = [("_b.xls", "loaded"), ("a.xls", "unreadable")]
    assert run_watch({"a.xls": b"", "_b.xls": sheet}) == expected_log
    assert run_watch({}) == expected_log
    assert run_watch({"a.xls": sheet, "_b.xls": sheet}) == sorted(
        [*expected_log, ("a.xls", "loaded")]
    )
    assert table(tmp_path / "out/counts").count() == 4


def test_watch_replays_interrupted_batch_with_same_content(
    run, folder, table, tmp_path
):
    original_append = StoredTable.append

    def fail_on_log_append(stored_table, df, batch_id):
        if stored_table.path.endswith("/files"):
            raise RuntimeError("stopped on purpose")
        return original_append(stored_table, df, batch_id)

    source = folder({"a.xls": make_legacy_bytes(COUNT_SHEET), "b.xls": b""})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(StoredTable, "append", fail_on_log_append)
        run("watch-legacy", source=source, output=tmp_path / "out")
    folder(dict.fromkeys(["b.xls", "c.xls"], make_legacy_bytes(COUNT_SHEET)))
    run("watch-legacy", source=source, output=tmp_path / "out")
    assert values(table(tmp_path / "out/files"), "loaded_rows") == [0, 2, 2, 2]
    assert table(tmp_path / "out/counts").count() == 6


def test_file_deleted_after_listing_has_null_content(spark, folder):
    source = folder({"a.xls": b"1", "b.xls": b"2"})
    contents_df = FolderSource(spark, str(source)).contents("xls")
    (source / "a.xls").unlink()
    assert values(contents_df, "content") == [b"2", None]


def make_recon_sheet(*rows, header=RECON_HEADER):
    return make_xlsx_bytes([["Saldos"], header, *rows])


def test_refresh_updates_history_incrementally(run, folder, table, tmp_path):
    output_paths = {
        "history": tmp_path / "history",
        "published": tmp_path / "published",
    }

    def run_refresh(dir_name, files, **options):
        source = folder(files, dir_name)
        return run(
            "refresh-base", source=source, run_time=RUN_TIME, **output_paths, **options
        )

    invalid_files = {
        "Contagem051125.xlsx": make_recon_sheet(["1"], header=["Item", "Saldo"])
    }
    assert run_refresh("bad", invalid_files)["arquivos_processados"] == 0
    assert [path.name for path in tmp_path.iterdir()] == ["bad"]

    first_batch = {
        "Contagem031125_loja-a.xlsx": make_recon_sheet(
            ["1", "007", None, "10", "-2,5"]
        ),
        "Contagem041125_loja-a.xlsx": make_recon_sheet(["1", "8", "1", "1", "0"]),
    }
    assert run_refresh("first", first_batch | invalid_files)["linhas_finais"] == 2
    rejected_file = (
        table(tmp_path / "history_files").filter("status != 'accepted'").first()
    )
    assert rejected_file.missing_required == ["qtd_dif", "qtd_erp", "qtd_wms"]
    assert rejected_file.found_columns == ["item_id", "saldo"]

    second_batch = {
        "Contagem041125_loja-b.xlsx": make_recon_sheet(["1", "9", "4", "4", "0"])
    }
    for _ in range(2):
        assert (
            run_refresh("second", second_batch, destination="csv")["replaced_rows"] == 1
        )
        assert values(
            table(output_paths["history"]), "item_id", "loja", "qtd_erp", "acuracia"
        ) == [
            ("007", "A", 12.5, 0.75),
            ("9", "B", 4, 1),
        ]
    assert values(table(output_paths["published"]), "item_id", "motivo") == [
        ("007", ""),
        ("8", ""),
    ]


def test_corrupt_history_is_reported_and_backed_up(run, folder, table, tmp_path):
    source = folder(
        {"Contagem031125.xlsx": make_recon_sheet(["1", "7", "1", "1", "0"])}
    )
    options = {"source": source, "history": tmp_path / "history", "run_time": RUN_TIME}
    assert run("refresh-base", **options) is None
    assert table(tmp_path / "history").count() == 1

    location = run("show", table=tmp_path / "history")["location"]
    Path(location, "edited.csv").write_text("header\nnot a day,1\n")
    assert run("refresh-base", destination="csv", **options) is None
    assert Path(location, "edited.csv").exists()
    summary = run("refresh-base", destination="csv", ignore_unreadable=True, **options)
    assert summary["replaced_rows"] == 0
    (backup,) = tmp_path.glob("history_damaged/*/edited.csv")
    assert backup.read_text() == "header\nnot a day,1\n"


@pytest.mark.parametrize("place", ["old", "old/base.csv"])
def test_plain_csv_history_is_migrated_and_extended(
    spark, run, folder, tmp_path, place
):
    existing_row = {
        "dt_inventario": "2025-10-01",
        "item_id": "007",
        "ingestion_ts": "2025-10-02",
    }
    csv_dir = folder(
        {"base.csv": make_csv_bytes([existing_row]), "bad.csv": b"a;b"}, "old"
    )
    options = {"history": tmp_path / place, "destination": "csv", "run_time": RUN_TIME}
    for day in ("03", "04"):
        source = folder(
            {f"Contagem{day}1125.xlsx": make_recon_sheet(["1", day, "1", "1", "0"])},
            day,
        )
        run("refresh-base", source=source, **options)
    history = history_table(spark, str(tmp_path / place))
    assert values(spark.read.csv(history.location, header=True), "item_id") == [
        "007",
        "03",
        "04",
    ]
    assert (csv_dir / "base.csv").read_bytes() == make_csv_bytes([existing_row])


def test_directory_with_unrelated_files_is_not_treated_as_missing_history(run, folder):
    source = folder(
        {"Contagem031125.xlsx": make_recon_sheet(["1", "7", "1", "1", "0"])}
    )
    history = folder({"2025/base.parquet": b"PAR1"}, "history")
    assert (
        run("refresh-base", source=source, history=history, destination="csv") is None
    )
    assert [path.name for path in history.iterdir()] == ["2025"]


def test_history_maintenance_preserves_csv_format_and_measures(
    run, folder, table, tmp_path
):
    source = folder(
        {"Contagem031125.xlsx": make_recon_sheet(["1", "7", "1", "1", "0"])}
    )
    history = tmp_path / "history"
    run(
        "refresh-base",
        source=source,
        history=history,
        destination="csv",
        run_time=RUN_TIME,
    )
    original_columns = table(history).columns
    landed_dir = write_tables(
        tmp_path / "landed",
        folder_files=[make_listing_row(1, "s_2025-11-04.xlsx", "recon_iso")],
        recon_lines=[
            {
                "file_id": 1,
                "row_idx": 1,
                "item_id": "8",
                "qtd_wms": "4",
                "qtd_dif": "-1",
            }
        ],
    )
    run("replace-days", source=landed_dir, history=history)
    run("compact-history", history=history)
    run("expire-history", history=history, run_time=RUN_TIME)
    run("repack", table=history)
    assert {path.suffix for path, _ in get_data_file_mtimes(history)} == {".csv"}
    assert table(history).columns == original_columns
    assert values(table(history), "item_id", "dif_abs", "acuracia") == [
        ("7", 0, 1),
        ("8", 1, 0.75),
    ]


def test_upsert_matches_headers_by_pattern(run, folder, table, tmp_path):
    header = [
        "ID",
        "Item",
        "Qtd._ERP",
        "Qtd._WMS",
        "Descrição",
        "Status",
        "Valor_Dif.",
        "Motivo",
    ]
    base_row = {
        "dt_inventario": "2025-11-03",
        "id": "1",
        "loja": "A",
        "ingestion_ts": "2025-11-04",
    }
    exports = {
        "base.csv": make_csv_bytes(base_row | {"item_id": item} for item in "78"),
        "bad.csv": b"a;b",
    }
    history = tmp_path / "history"
    summary = run("import-history", source=folder(exports, "exports"), history=history)
    assert summary == {"rows": 2, "rejected_files": 1}
    assert (
        run(
            "import-history", source=folder({"bad.csv": b"a;b"}, "bad"), history=history
        )
        is None
    )

    source = folder(
        {
            "s_2025-11-03_loja-a.xlsx": make_recon_sheet(
                ["1", "7", "2,5", "4"], header=header
            ),
            "s_2025-02-30_loja-a.xlsx": make_recon_sheet(
                ["1", "9", "1", "1"], header=header
            ),
            "s_2025-11-04_loja-a.xlsx": make_recon_sheet(["1", "9", "1", "1", "0"]),
        }
    )
    for _ in range(2):
        run(
            "upsert-base",
            source=source,
            history=history,
            destination="csv",
            run_time=RUN_TIME,
        )
        assert values(table(history), "item_id", "qtd_dif") == [("7", 4), ("8", None)]
    statuses = values(table(tmp_path / "history_files"), "status")
    assert statuses == ["accepted", "impossible_day", "unreadable"]


def test_history_maintenance_is_idempotent(run, table, awkward_dir, tmp_path):
    history = tmp_path / "history"
    run("import-history", source=awkward_dir, landed=True, history=history)
    run("replace-days", source=awkward_dir, history=history)
    first_run_rows = collect_rows(table(history))
    run("replace-days", source=awkward_dir, history=history)
    assert_same_rows(collect_rows(table(history)), first_run_rows)

    removed_counts = [
        run("compact-history", history=history)["removed_rows"] for _ in range(2)
    ]
    expiry_summaries = [
        run("expire-history", history=history, run_time=RUN_TIME) for _ in range(2)
    ]
    assert removed_counts[0] > 0 == removed_counts[1]
    assert (
        expiry_summaries[0]["expired_rows"] > 0 == expiry_summaries[1]["expired_rows"]
    )
    dates = values(table(history), "dt_inventario")
    assert (
        len(dates)
        == len(first_run_rows) - removed_counts[0] - expiry_summaries[0]["expired_rows"]
    )
    assert min(dates) == date(2025, 1, 1)


def test_quarantine_routes_each_non_blank_row_to_exactly_one_table(
    run, table, awkward_dir, tmp_path
):
    totals = run("quarantine-counts", source=awkward_dir, output=tmp_path)
    run(
        "query",
        name="count_file_quality",
        source=awkward_dir,
        output=tmp_path / "quality",
    )
    (n_non_blank_rows,) = (
        table(tmp_path / "quality/result")
        .selectExpr("sum(row_count - blank_rows)")
        .first()
    )
    row_keys = [
        values(table(tmp_path / name), "file_id", "row_idx")
        for name in ("sound", "faulty")
    ]
    assert (
        len({*row_keys[0], *row_keys[1]})
        == len(row_keys[0]) + len(row_keys[1])
        == n_non_blank_rows
    )
    assert sum(totals.values()) == sum(
        map(len, values(table(tmp_path / "faulty"), "reasons"))
    )
