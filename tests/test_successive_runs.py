"""Tests for incremental jobs that build on the output of previous runs."""

from datetime import date, datetime

import pytest

from tallyhouse.plans import refresh
from tallyhouse.plans.history import Destination
from tallyhouse.plans.versions import merge_runs, base_as_of
from tallyhouse.queries import RUN_TIME
from tallyhouse.queries.accounting import (
    close_monthly_differences,
    post_stock_adjustments,
)
from tallyhouse.queries.catalog import load_reference_sql
from tallyhouse.queries.history import import_history_csv
from tallyhouse.queries.refresh import (
    refresh_from_csv_history,
    refresh_rolling_base,
    upsert_rolling_base,
)
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.sources.landed import LandedTables
from tests.support import (
    assert_same_rows,
    make_grid_rows,
    make_listing_row,
    collect_rows,
    run_sql,
    read_table_rows,
    values,
    write_tables,
)

HEADER = ["Item", "Qtd. ERP", "Qtd. WMS", "Qtd. Dif."]


def write_daily_delivery(root, day):
    """Write landed tables with one row per reconciliation folder for the given November day."""
    return write_tables(
        root / day,
        folder_files=[
            make_listing_row(1, f"Contagem{day}1125.xlsx", "recon"),
            make_listing_row(2, f"saldos_2025-11-{day}.xlsx", "recon_iso"),
        ],
        sheet_rows=make_grid_rows(1, ["Saldos"], HEADER, ["7", "1", "1", "0"]),
        recon_lines=[{"file_id": 2, "row_idx": 1, "item_id": "7"}],
    )


@pytest.mark.parametrize(
    "run", [refresh_rolling_base, upsert_rolling_base, refresh_from_csv_history]
)
def test_successive_runs_to_same_output_retain_both_days(spark, tmp_path, run):
    for day in ("03", "04"):
        base_df = run(spark, write_daily_delivery(tmp_path, day), str(tmp_path / "out"))
    assert values(base_df, "dt_inventario") == [date(2025, 11, 3), date(2025, 11, 4)]


def test_refresh_collects_row_counts_during_write(spark, awkward_dir, tmp_path):
    header_only_dir = write_tables(
        tmp_path / "in",
        folder_files=[make_listing_row(1, "Contagem031125.xlsx", "recon")],
        sheet_rows=make_grid_rows(1, ["Saldos"], HEADER),
    )
    for i, data_dir in enumerate([awkward_dir, header_only_dir]):
        tables = LandedTables(spark, data_dir)
        destination = Destination.within(f"{tmp_path}/{i}")
        result = refresh.refresh(
            tables.recon_sheets(), tables.history(), destination, run_time=RUN_TIME
        )
        assert [result.summary] == run_sql(
            data_dir, load_reference_sql()["refresh_run_summary"]
        )


def test_refresh_from_csv_history_matches_import_then_refresh(
    spark, awkward_dir, tmp_path
):
    imported_rows = collect_rows(
        import_history_csv(spark, awkward_dir).orderBy("file_id", "record_no")
    )
    landed_dir = write_tables(
        tmp_path / "in",
        base_history=[
            row | {"line_no": line_no} for line_no, row in enumerate(imported_rows)
        ],
        **{
            name: read_table_rows(awkward_dir, name)
            for name in ("folder_files", "sheet_rows")
        },
    )
    reference_sql = load_reference_sql()["refresh_rolling_base"]
    expected = run_sql(
        landed_dir, f"SELECT * EXCLUDE (dif_abs, acuracia) FROM ({reference_sql})"
    )
    for _ in range(2):
        base_df = refresh_from_csv_history(spark, awkward_dir, str(tmp_path / "out"))
        assert_same_rows(collect_rows(base_df), expected)


def test_incremental_version_merge_matches_full_rebuild(spark, awkward_dir, tmp_path):
    delivered_df = LandedTables(spark, awkward_dir).dated_recon_rows()
    _, split_day, *_ = sorted(
        {ts.date() for ts in values(delivered_df, "modified_at") if ts}
    )
    earlier_filter, later_filter = (
        f"date(modified_at) {op} '{split_day}'" for op in ("<", ">=")
    )
    for run_filter in (earlier_filter, later_filter, earlier_filter, "true"):
        versions_df = merge_runs(delivered_df.filter(run_filter), str(tmp_path))
    expected = run_sql(awkward_dir, load_reference_sql()["version_rolling_base"])
    assert_same_rows(collect_rows(versions_df), expected)


def test_base_as_of_returns_point_in_time_snapshot(spark, tmp_path):
    upload_times = {1: datetime(2025, 11, 4), 2: datetime(2025, 11, 9)}
    data_dir = write_tables(
        tmp_path,
        folder_files=[
            make_listing_row(i, "s_2025-11-03", "recon_iso", uploaded=upload_times[i])
            for i in upload_times
        ],
        recon_lines=[
            {"file_id": i, "row_idx": 1, "item_id": f"item {i}"} for i in upload_times
        ],
    )
    merge_runs(LandedTables(spark, data_dir).dated_recon_rows(), f"{tmp_path}/out")
    snapshots = [
        base_as_of(spark, f"{tmp_path}/out", date(2025, 11, day)) for day in (3, 8, 9)
    ]
    assert [values(snapshot_df, "item_id") for snapshot_df in snapshots] == [
        [],
        ["item 1"],
        ["item 2"],
    ]


def test_rerunning_monthly_close_overwrites_only_that_month(
    spark, awkward_dir, tmp_path
):
    full_year_df = close_monthly_differences(spark, awkward_dir, str(tmp_path))
    close_monthly_differences(
        spark, awkward_dir, str(tmp_path), date(2025, 11, 1), n_months=1
    )
    stored_counts_df = (
        StoredTable(spark, str(tmp_path)).read().groupBy("loja", "month_start").count()
    )
    expected = values(
        full_year_df.filter("closing_items > 0"), "loja", "month_start", "closing_items"
    )
    assert values(stored_counts_df, "loja", "month_start", "count") == expected


def test_posting_stock_adjustments_is_idempotent(spark, awkward_dir, tmp_path):
    journals = [
        collect_rows(post_stock_adjustments(spark, awkward_dir, tmp_path))
        for _ in range(2)
    ]
    assert_same_rows(*journals)
    unvalued_entries = collect_rows(StoredTable(spark, f"{tmp_path}/unvalued").read())
    assert_same_rows(
        unvalued_entries, [entry for entry in journals[0] if entry["price_day"] is None]
    )
