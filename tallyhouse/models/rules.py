"""Decision list classifier that predicts a label from a record's strongest matching rule.

A context is a combination of feature values. Only its most frequent label is kept, so cost scales
with records and contexts rather than label cardinality. This matters for free-text labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup

FeatureSets = Sequence[Sequence[str]]

# Z-score for the 95% confidence bound used to rank rules.
_Z = 1.96


def _explode_contexts(feature_sets: FeatureSets) -> Column:
    """Explode each record into one context per feature set, plus a global fallback context."""
    context_keys = (
        F.to_json(F.struct(*features), {"ignoreNullFields": "false"})
        for features in feature_sets
    )
    return F.explode(F.array(F.lit("any"), *context_keys)).alias("context")


def learn_rules(
    training_data: DataFrame, label_column: str, feature_sets: FeatureSets
) -> DataFrame:
    """Return each context's most frequent label as ``suggestion``, with confidence and strength.

    Strength is the Wilson lower bound of the label's proportion, so a rule with 2 hits out of 2
    doesn't outrank one with 900 out of 1,000.
    """
    rules = (
        training_data.select(
            _explode_contexts(feature_sets), F.col(label_column).alias("label")
        )
        .groupBy("context", "label")
        .agg(F.count("*").alias("uses"))
        .groupBy("context")
        .agg(
            F.expr("min_by(label, struct(-uses, label)) AS suggestion"),
            F.max("uses").alias("hits"),
            F.sum("uses").alias("n"),
        )
    )
    margin = f"{_Z} * sqrt(hits * (1 - hits / n) + {_Z**2 / 4}D)"
    return rules.selectExpr(
        "context",
        "suggestion",
        "hits / (n + 1) AS confidence",
        f"(hits + {_Z**2 / 2}D - {margin}) / (n + {_Z**2}D) AS strength",
    )


def apply_rules(
    df: DataFrame, rules: DataFrame, keys: Sequence[str], feature_sets: FeatureSets
) -> DataFrame:
    """Return the strongest rule's ``suggestion`` and ``confidence`` per key, or nulls if none."""
    strongest_rule = F.max(F.struct("strength", "suggestion", "confidence")).alias(
        "rule"
    )
    return (
        join_lookup(
            df.select(*keys, _explode_contexts(feature_sets)),
            rules,
            ["context"],
            "left",
        )
        .groupBy(*keys)
        .agg(strongest_rule)
        .select(*keys, "rule.suggestion", "rule.confidence")
    )
