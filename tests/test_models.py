"""Tests for model accuracy on holdout data, target leakage and determinism."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import (
    column_names,
    count_risk,
    error_profiles,
    forecast,
    reasons,
)
from tallyhouse.queries import predictions
from tallyhouse.queries.predictions import LAST_QUARTER
from tallyhouse.reports.differences import differences_by_reason as reason_breakdown
from tallyhouse.sources.landed import LandedTables
from tests.support import values

LONG_AGO = date(1900, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return LandedTables(spark, sample_dir)


def mask_prediction_period(day_column, df, **replacements):
    """Repartition to change row order and overwrite the given columns in the prediction period."""
    is_holdout = F.col(day_column) >= F.lit(LAST_QUARTER)
    return df.repartition(5).withColumns(
        {
            name: F.when(is_holdout, value).otherwise(df[name])
            for name, value in replacements.items()
        }
    )


def test_risk_ranks_discrepancies_above_exact_counts(spark, sample_dir, tables):
    scored_pdf = predictions.predict_count_discrepancy(spark, sample_dir).toPandas()
    holdout_df = tables.counts().where(F.col("count_day") >= F.lit(LAST_QUARTER))
    assert len(scored_pdf) == holdout_df.where("qtd_dif IS NOT NULL").count()
    n_pos = scored_pdf.is_off.sum()
    n_neg = (~scored_pdf.is_off).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.is_off].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.65
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.is_off.mean(), abs=0.05)


def test_risk_ignores_holdout_labels_and_row_order(tables):
    masked_df = mask_prediction_period(
        "count_day", tables.counts(), qtd_dif=1.0, qtd_fisico=0.0, situacao="x"
    )
    original_scores, masked_scores = (
        set(
            values(
                count_risk.score_counts(df, LAST_QUARTER), "file_id", "row_idx", "risk"
            )
        )
        for df in (tables.counts(), masked_df)
    )
    assert original_scores <= masked_scores


def test_suggested_reasons_beat_majority_class_baseline(spark, sample_dir, tables):
    suggestions_pdf = (
        predictions.predict_discrepancy_reason(spark, sample_dir).toPandas().dropna()
    )
    reasons_pdf = reason_breakdown(tables.history()).toPandas()
    majority_reason = (
        reasons_pdf[reasons_pdf.month_start < LAST_QUARTER]
        .groupby("reason")
        .off_rows.sum()
        .idxmax()
    )
    accuracy = (suggestions_pdf.suggested_reason == suggestions_pdf.given_reason).mean()
    assert accuracy >= (suggestions_pdf.given_reason == majority_reason).mean() + 0.2
    assert suggestions_pdf.confidence.between(0, 1).all()


def test_suggested_reasons_ignore_holdout_labels(tables):
    masked_df = mask_prediction_period(
        "dt_inventario", tables.history(), motivo="outro"
    )
    original_suggestions, masked_suggestions = (
        reasons.suggest_reasons(df, LAST_QUARTER).drop("given_reason").collect()
        for df in (tables.history(), masked_df)
    )
    assert sorted(original_suggestions) == sorted(masked_suggestions)


def test_forecast_is_no_worse_than_historical_baseline(spark, sample_dir, tables):
    forecast_pdf = predictions.forecast_store_hit_rate(spark, sample_dir).toPandas()
    history_pdf = (
        tables.history().toPandas().dropna(subset=["dt_inventario", "loja", "qtd_dif"])
    )
    history_pdf["hit"] = history_pdf.qtd_dif == 0
    past_rates = (
        history_pdf[history_pdf.dt_inventario < LAST_QUARTER].groupby("loja").hit.mean()
    )
    assert len(forecast_pdf) == 3 * len(past_rates)
    for row in forecast_pdf.itertuples():
        in_month = (
            history_pdf.dt_inventario.map(lambda day: day.replace(day=1))
            == row.month_start
        )
        actual_hits = history_pdf[in_month & (history_pdf.loja == row.loja)].hit
        assert (row.past_rate, row.actual_rows, row.actual_rate) == pytest.approx(
            (past_rates[row.loja], len(actual_hits), actual_hits.mean()), nan_ok=True
        )
    eval_pdf = forecast_pdf[forecast_pdf.actual_rows >= 30]
    mae = (
        eval_pdf[["forecast_rate", "past_rate"]]
        .sub(eval_pdf.actual_rate, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_rate <= mae.past_rate + 0.01


def test_forecast_ignores_holdout_rows(tables):
    masked_df = mask_prediction_period("dt_inventario", tables.history(), qtd_dif=1.0)
    original_forecast, masked_forecast = (
        values(forecast.forecast_hit_rates(df, LAST_QUARTER), "loja", "forecast_rate")
        for df in (tables.history(), masked_df)
    )
    assert original_forecast == masked_forecast


def test_clusters_are_compact_and_deterministic(spark, sample_dir, tables):
    clustered_df = predictions.cluster_item_error_profiles(spark, sample_dir)
    items_pdf = clustered_df.toPandas()
    rates = items_pdf[list(error_profiles.RATES)]
    centroids = rates.groupby(items_pdf.cluster_no).mean()
    squared_distances = ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert items_pdf.row_count.min() >= 10
    assert (squared_distances.argmin(axis=1) == items_pdf.cluster_no).mean() >= 0.95
    total_sum_of_squares = ((rates - rates.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(items_pdf)), items_pdf.cluster_no].sum()
        <= total_sum_of_squares / 2
    )

    reclustered_df = error_profiles.cluster_items(tables.counts().repartition(5))
    assert values(reclustered_df, "item_id", "cluster_no") == values(
        clustered_df, "item_id", "cluster_no"
    )


def test_column_names_are_inferred_from_values(spark, sample_dir):
    suggestions_pdf = predictions.suggest_column_names(spark, sample_dir).toPandas()
    assert (
        suggestions_pdf.suggested_name == suggestions_pdf.column_name
    ).mean() >= 0.85


def test_models_handle_empty_training_data(spark, awkward_dir):
    tables = LandedTables(spark, awkward_dir)
    assert set(values(count_risk.score_counts(tables.counts(), LONG_AGO), "risk")) == {
        0.5
    }
    suggested_reasons_df = reasons.suggest_reasons(tables.history(), LONG_AGO)
    assert set(values(suggested_reasons_df, "suggested_reason", "confidence")) == {
        (None, None)
    }
    suggested_names_df = column_names.suggest_names(
        tables.read("sheet_rows"), tables.files(), LONG_AGO
    )
    assert set(values(suggested_names_df, "suggested_name")) == {None}


def test_high_item_cardinality_does_not_shuffle_other_feature_joins(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    counts_df = spark.range(20_000).selectExpr(
        *(
            "1L AS file_id",
            "id AS row_idx",
            "md5(string(id)) AS item_id",
            "'1' AS almox",
        ),
        *(
            "'A1-1-1' AS endereco",
            "'c' AS colaborador",
            "1D AS qtd_wms",
            "id % 3 AS qtd_dif",
        ),
        "if(id % 2 = 0, DATE '2025-01-01', DATE '2025-11-01') AS count_day",
    )
    scored_df = count_risk.score_counts(counts_df, LAST_QUARTER)
    scored_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (3, 1)
    assert scored_df.where("risk BETWEEN 0.3 AND 0.9").count() == 10_000
