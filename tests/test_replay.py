"""Tests comparing the closed-form replay with applying each run sequentially."""

from datetime import date, timedelta

import pandas as pd

from tallyhouse.plans.history import history_table
from tallyhouse.plans.replay import replay
from tallyhouse.queries.refresh import replay_refresh_runs
from tallyhouse.schemas import BASE_KEY
from tallyhouse.sources.landed import LandedTables
from tests.support import make_listing_row, collect_rows, values, write_tables


def replay_sequentially(delivered_rows):
    base_keys, ledger = set(), []
    for run_day in sorted({row["modified_at"].date() for row in delivered_rows}):
        run_rows = [
            row for row in delivered_rows if row["modified_at"].date() == run_day
        ]
        added_keys = {tuple(row[name] for name in BASE_KEY) for row in run_rows}
        delivered_days = {day for day, *_ in added_keys}
        replaced_keys = {key for key in base_keys if key[0] in delivered_days}
        base_keys = base_keys - replaced_keys | added_keys
        cutoff = (run_day - pd.DateOffset(months=12)).date()
        expired_keys = {key for key in base_keys if key[0] < cutoff}
        base_keys -= expired_keys
        file_count = len({row["file_id"] for row in run_rows})
        ledger.append(
            (
                run_day,
                file_count,
                len(replaced_keys),
                len(added_keys),
                len(expired_keys),
                len(base_keys),
            )
        )
    return ledger, base_keys


def test_ledger_and_final_base_match_sequential_replay(spark, data_dir, tmp_path):
    delivered_df = LandedTables(spark, data_dir).dated_recon_rows()
    expected_ledger, expected_keys = replay_sequentially(collect_rows(delivered_df))
    assert (
        sorted(map(tuple, replay(delivered_df, str(tmp_path)).collect()))
        == expected_ledger
    )
    stored_keys = values(history_table(spark, str(tmp_path)).read(), *BASE_KEY)
    assert len(stored_keys) == len(expected_keys) and set(stored_keys) == expected_keys


def test_replay_handles_redelivery_around_retention_cutoff(spark, tmp_path):
    day = date(2023, 2, 28)
    upload_times = [
        pd.Timestamp(day + timedelta(age)) for age in (0, 365, 366, 367, 400)
    ]
    data_dir = write_tables(
        tmp_path,
        folder_files=[
            make_listing_row(i, f"s_{day}", uploaded=ts)
            for i, ts in enumerate(upload_times)
        ],
        recon_lines=[
            {"file_id": i, "row_idx": row_idx, "id": str(row_idx)}
            for i in range(5)
            for row_idx in range(i + 1)
        ],
    )
    expected_ledger, _ = replay_sequentially(
        collect_rows(LandedTables(spark, data_dir).dated_recon_rows())
    )
    assert (
        sorted(map(tuple, replay_refresh_runs(spark, data_dir).collect()))
        == expected_ledger
    )
    assert [run[-1] for run in expected_ledger] == [1, 2, 3, 0, 0]
