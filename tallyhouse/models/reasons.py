"""Suggest reasons for stock discrepancies, using examples labeled by staff."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.measures import is_off
from tallyhouse.functions.text import slugify_or_null
from tallyhouse.models.rules import apply_rules, learn_rules

# Shortages and surpluses have different causes, so every feature set includes is_surplus.
FEATURE_SETS = (
    ("is_surplus",),
    ("is_surplus", "product_type"),
    ("is_surplus", "item_id"),
    ("is_surplus", "loja"),
    ("is_surplus", "relative_size"),
)


def suggest_reasons(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on labeled discrepancies before ``cutoff_date`` and predict reasons from then on."""
    discrepancies = checkpoint(
        history.filter(F.isnotnull("dt_inventario") & is_off()).select(
            "line_no",
            "item_id",
            "loja",
            slugify_or_null("motivo").alias("given_reason"),
            F.expr(f"dt_inventario < DATE '{cutoff_date}' AS is_past"),
            F.expr("qtd_dif > 0 AS is_surplus"),
            F.expr("floor(log2(abs(try_divide(qtd_dif, qtd_wms)))) AS relative_size"),
            # The first word of a description is the product type, e.g. TELHA, VERNIZ, PARAFUSO.
            F.lower(F.regexp_extract("descricao", r"\p{L}+", 0)).alias("product_type"),
        )
    )
    training_data = discrepancies.filter("is_past AND given_reason IS NOT NULL")
    rules = learn_rules(training_data, "given_reason", FEATURE_SETS)
    return apply_rules(
        discrepancies.filter("NOT is_past"),
        rules,
        ["line_no", "given_reason"],
        FEATURE_SETS,
    ).withColumnRenamed("suggestion", "suggested_reason")
