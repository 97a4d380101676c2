"""Tests that streams match batch results for any micro-batch split and recover from failures."""

import random

import pytest

from tallyhouse.commands import STREAMS
from tallyhouse.queries.catalog import load_reference_sql
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.sources.landed import LandedTables
from tests.support import (
    append_rows,
    make_listing_row,
    values,
    write_tables,
)


def run_until_caught_up(spark, job, root):
    start_stream, *table_names = STREAMS[job]
    input_streams = LandedTables(spark, str(root)).streams(
        *table_names, files_per_batch=1
    )
    start_stream(*input_streams, f"{root}/out").awaitTermination()


def stop_after_next_commit(spark, job, root):
    """Run the job and fail it after a table commits a batch, before Spark checkpoints it."""
    original_commit = StoredTable._commit

    def commit_then_fail(table, **changes):
        if original_commit(table, **changes).exists() and not table.path.endswith(
            "/listing"
        ):
            raise RuntimeError("stopped on purpose")
        return table

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        run_until_caught_up(spark, job, root)


def count(row_idx, counted_at, qty_diff="0"):
    # The employee name is fictitious.
    defaults = {
        "almox": "1",
        "endereco": "A-1-1",
        "item_id": "7",
        "colaborador": "ZUL (1)",
    }
    return defaults | {
        "file_id": 1,
        "row_idx": row_idx,
        "data_contagem": counted_at,
        "qtd_dif": qty_diff,
    }


@pytest.mark.parametrize(
    "job, kept", [("recon-upsert", "base"), ("delivery-ledger", "rows")]
)
def test_running_stream_buffers_rows_until_their_file_is_listed(
    spark, tmp_path, job, kept
):
    write_tables(tmp_path, recon_lines=[{"file_id": 5, "row_idx": 1, "item_id": "7"}])
    start_stream, *table_names = STREAMS[job]
    input_streams = LandedTables(spark, str(tmp_path)).streams(*table_names)
    query = start_stream(*input_streams, f"{tmp_path}/out", every="1 second")
    try:
        query.processAllAvailable()
        assert StoredTable(spark, f"{tmp_path}/out/{kept}").read().isEmpty()
        append_rows(
            tmp_path,
            "folder_files",
            [make_listing_row(5, "s_2025-11-03_loja-a.xlsx", "recon_iso")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    loaded_df = StoredTable(spark, f"{tmp_path}/out/{kept}").read()
    assert values(loaded_df, "item_id", "loja") == [("7", "A")]
    assert StoredTable(spark, f"{tmp_path}/out/waiting").read().isEmpty()
