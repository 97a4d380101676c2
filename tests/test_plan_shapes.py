"""Tests for the physical plan properties that the jobs need in order to scale."""

import random
import re
from datetime import date

import pytest

from tallyhouse.operators.records import parse_count_lines, parse_valid_counts
from tallyhouse.plans.consolidation import day_statistics, build_row_audit
from tallyhouse.plans.ingestion import file_outcomes, workbook_headers
from tallyhouse.plans.refresh import merge_by_key
from tallyhouse.queries.catalog import get_queries
from tallyhouse.sources.landed import LandedTables
from tests.support import append_rows


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    """Provide a function that returns the formatted plan of a DataFrame or named query."""

    def explain(query):
        df = (
            get_queries()[query](spark, awkward_dir)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_unused_columns_are_pruned_and_values_are_parsed_once(spark, awkward_dir, plan):
    counts_df = parse_valid_counts(LandedTables(spark, awkward_dir).read("count_lines"))
    plan_text = plan(
        counts_df.where("qtd_dif != 0 AND qtd_dif < 5").groupBy("almox").sum("qtd_dif")
    )
    assert (
        "ReadSchema: struct<almox:string,qtd_dif:string,data_contagem:string>"
        in plan_text
    )
    assert plan_text.count("as timestamp_ntz") == plan_text.count("nanvl") == 1


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parse_count_quantities", 0),
        ("parse_count_times", 0),
        ("file_name_day_store", 0),
        ("detect_header_rows", 1),
        ("promote_sheet_headers", 1),
        ("latest_count_per_day", 1),
        ("daily_store_accuracy", 1),
        ("approx_frequent_off_items", 1),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(plan, name, shuffles):
    operators = extract_plan_operators(plan(name))
    assert operators.count("Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(operators)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(plan):
    plan_text = plan("latest_count_per_day")
    assert "partial_max_by" in plan_text
    assert "Window" not in extract_plan_operators(plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "top_items_by_value_gap",
        "sample_counts_for_audit",
        "sheet_column_profile",
        "preview_folder_files",
    ],
)
def test_top_n_uses_partial_window_group_limit(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_retention_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(dt_inventario,2025-01-01)" in plan(
        "preview_rolling_base"
    )


def test_table_scan_does_not_shuffle_regardless_of_size(spark, plan, tmp_path):
    for size in (10, 400_000, 4_000_000):
        append_rows(
            tmp_path,
            "recon_lines",
            [{"motivo": random.Random(0).randbytes(size).hex()}],
        )
        assert "Exchange" not in extract_plan_operators(
            plan(LandedTables(spark, str(tmp_path)).read("recon_lines"))
        )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("match_history_to_counts", "Not(EqualTo(qtd_dif,0.0))"),
        ("match_history_to_counts", "IsNotNull(loja)"),
        ("top_items_by_value_gap", "Not(EqualTo(valor_dif,0.0))"),
        ("value_gap_outliers", "Not(EqualTo(valor_dif,0.0))"),
        ("discrepancy_streaks", "IsNotNull(qtd_dif)"),
    ],
)
def test_history_filters_are_pushed_down(plan, settings, name, pushed):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert any(pushed in line for line in re.findall("PushedFilters: .*", plan(name)))


def test_file_status_scans_each_table_once(plan):
    assert extract_plan_operators(plan("count_file_status")).count("Scan") == 3


def test_refresh_merge_shuffles_once(spark, awkward_dir, plan):
    history_df = LandedTables(spark, awkward_dir).history()
    merged_df = merge_by_key(
        history_df, history_df.where("loja = 'A'"), date(2026, 1, 1)
    )
    assert extract_plan_operators(plan(merged_df)).count("Exchange") == 1


def test_consolidation_metrics_do_not_rescan_count_lines(spark, awkward_dir, plan):
    delivery = LandedTables(spark, awkward_dir).count_sheets()
    daily_stats_df = day_statistics(parse_count_lines(delivery.lines))
    for metrics_df in (
        build_row_audit(daily_stats_df),
        file_outcomes(delivery, workbook_headers(delivery), daily_stats_df),
    ):
        assert "count_lines" not in plan(metrics_df)
