"""Predict the probability of an inventory count discrepancy from features known before counting."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import stage
from tallyhouse.functions.measures import is_off
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.joins import join_lookup
from tallyhouse.reports.counts import aisle
from tallyhouse.schemas import ROW_ID

# Pseudo-counts that smooth each feature value's discrepancy rate towards the overall rate.
PRIOR_COUNTS = 15

# Weights are fixed-point integers (millionths), so their sum is independent of summation order.
_WEIGHT_SCALE = 1_000_000


def score_counts(counts: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on the counts before ``cutoff_date`` and predict the ``risk`` of the rest.

    The model is naive Bayes: the item, aisle, counter and empty-slot flag each adjust the prior
    log-odds according to their historical discrepancy rate. Unseen values have zero weight.
    """
    features = {
        "item": F.col("item_id"),
        "aisle": F.concat_ws("/", "almox", aisle()),
        "counter": trim_whitespace("colaborador"),
        "is_empty": F.expr("string(qtd_wms = 0)"),
    }
    labelled_df = stage(
        counts.filter("qtd_dif IS NOT NULL").select(
            *ROW_ID,
            is_off().alias("is_off"),
            F.expr(f"count_day < DATE '{cutoff_date}' AS is_past"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    (base_rate,) = (
        labelled_df.filter("is_past")
        .selectExpr("(count_if(is_off) + 1) / (count(*) + 2)")
        .first()
    )
    prior_log_odds = math.log(base_rate / (1 - base_rate))

    train_df = labelled_df.filter("is_past").unpivot(
        "is_off", list(features), "feature", "value"
    )
    n_mismatches = F.count_if("is_off") + PRIOR_COUNTS * base_rate
    n_matches = F.count_if(~F.col("is_off")) + PRIOR_COUNTS * (1 - base_rate)
    weight = ((F.log(n_mismatches / n_matches) - prior_log_odds) * _WEIGHT_SCALE).cast(
        "bigint"
    )
    weights = stage(train_df.groupBy("feature", "value").agg(weight.alias("weight")))

    # A shuffle join on a low-cardinality feature would be skewed. Staging each feature's weights
    # separately lets the small lookups be broadcast, regardless of the other features' cardinality.
    scoring_df = labelled_df.filter("NOT is_past")
    for name in features:
        feature_weights = weights.filter(F.col("feature") == name)
        lookup = stage(
            feature_weights.selectExpr(f"value AS {name}", f"weight AS {name}_weight")
        )
        scoring_df = join_lookup(scoring_df, lookup, [name], "left")
    total_weight = sum(F.coalesce(f"{name}_weight", F.lit(0)) for name in features)
    log_odds = prior_log_odds + F.sum(total_weight) / _WEIGHT_SCALE
    return scoring_df.groupBy(*ROW_ID, "is_off").agg(
        (1 / (1 + F.exp(-log_odds))).alias("risk")
    )
