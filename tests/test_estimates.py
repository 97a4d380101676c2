"""Tests that sketches and samples match exact results within their error bounds."""

import math

import numpy as np
import pytest

from tallyhouse.queries import counts as queries
from tallyhouse.reports import estimates
from tallyhouse.sources.landed import LandedTables
from tests.support import values


@pytest.fixture(scope="module")
def counts(spark, data_dir):
    counts_pdf = LandedTables(spark, data_dir).counts().toArrow().to_pandas()
    return counts_pdf.assign(
        month_start=[day.replace(day=1) for day in counts_pdf.count_day]
    )


@pytest.fixture(scope="module")
def off_counts(counts):
    return counts[counts.qtd_dif.fillna(0) != 0]


def filter_by_warehouse(pdf, warehouse):
    return pdf[pdf.almox.isna() if warehouse is None else pdf.almox == warehouse]


def test_coverage(spark, data_dir, counts):
    with_warehouse = counts.dropna(subset="almox")
    rows = queries.approx_count_coverage(spark, data_dir).collect()
    n_warehouse_months = with_warehouse.groupby(["almox", "month_start"]).ngroups
    assert len(rows) == n_warehouse_months + with_warehouse.month_start.nunique()
    for row in rows:
        group = with_warehouse[with_warehouse.month_start == row.month_start]
        group = group if row.almox is None else filter_by_warehouse(group, row.almox)
        n_addresses = len(group[["almox", "endereco"]].dropna().drop_duplicates())
        assert row.row_count == len(group)
        assert row.item_estimate == pytest.approx(group.item_id.nunique(), rel=0.05)
        assert row.address_estimate == pytest.approx(n_addresses, rel=0.05)


def test_quantiles(spark, data_dir, off_counts):
    rows = queries.approx_difference_quantiles(spark, data_dir).collect()
    assert sum(row.off_rows for row in rows) == len(off_counts)
    for row in rows:
        abs_diffs = filter_by_warehouse(off_counts, row.almox).qtd_dif.abs()
        assert row.p50 <= row.p90 <= row.p99 <= row.max_dif == abs_diffs.max()
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in set(abs_diffs)
            assert (
                (abs_diffs < estimate).mean() - 0.01
                <= q
                <= (abs_diffs <= estimate).mean() + 0.01
            )


def test_frequent_items(spark, data_dir, off_counts):
    exact = off_counts.groupby(["almox", "item_id"]).size()
    totals = exact.groupby("almox").sum()
    rows = queries.approx_frequent_off_items(spark, data_dir).collect()
    reported = {(row.almox, row.item_id) for row in rows}
    support = exact / totals
    assert (
        set(support[support > 0.01].index)
        <= reported
        <= set(support[support >= 0.005].index)
    )
    for row in rows:
        assert row.warehouse_off_rows == totals[row.almox]
        assert (
            abs(row.off_estimate - exact[row.almox, row.item_id])
            <= 0.005 * totals[row.almox]
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    counts_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "'1' AS almox",
        "DATE '2025-01-01' AS count_day",
        "if(id % 95 = 0, 'often', if(id % 210 = 1, 'seldom', string(id))) AS item_id",
        "string(id % 50000) AS endereco",
        "double(id + 1) AS qtd_dif",
    )
    (frequent_item,) = estimates.frequent_discrepancy_items(counts_df).collect()
    assert frequent_item.item_id == "often"
    assert frequent_item.off_estimate == pytest.approx(400_000 / 95, abs=2_000)
    assert estimates.coverage(counts_df).first().address_estimate == pytest.approx(
        50_000, rel=0.05
    )
    assert estimates.difference_quantiles(counts_df).first().p90 == pytest.approx(
        360_000, abs=4_000
    )


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, data_dir, counts):
    sample_df = queries.sample_counts_for_audit(spark, data_dir)
    population = counts.sort_values(["data_contagem", "file_id", "row_idx"])
    strata = population.groupby(["almox", "month_start"], dropna=False)
    population = population.assign(
        size=strata.file_id.transform("size"), rank=strata.cumcount() + 0.5
    )
    sample = population.merge(
        sample_df.select("file_id", "row_idx", "group_rows").toPandas()
    )

    assert (sample.group_rows == sample["size"]).all()
    sample_sizes = sample.groupby(["almox", "month_start"], dropna=False).size()
    assert sample_sizes.equals(np.minimum(strata.size(), 20))
    assert abs((sample["rank"] / sample["size"]).mean() - 0.5) <= 2 / math.sqrt(
        len(sample)
    )

    resampled_df = estimates.audit_sample(
        LandedTables(spark, data_dir).counts().repartition(5)
    )
    assert values(resampled_df, "file_id", "row_idx") == values(
        sample_df, "file_id", "row_idx"
    )
