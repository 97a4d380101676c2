"""Infer a sheet's column names from its values, for files with unknown headers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.models.rules import apply_rules, learn_rules
from tallyhouse.operators.headers import detect_headers, explode_named_cells
from tallyhouse.operators.joins import join_lookup

FEATURE_SETS = (("folder", "col_idx", "shape"), ("folder", "shape"), ("shape",))

# Patterns for classifying trimmed cell text; the first match wins.
CELL_TYPE_PATTERNS = {
    "zero": r"-?0+(?:[.,]0+)?",
    "digits": r"\d+",
    "amount": r"[-+]?[\d.,]+",
    "date": r"\d+/\d+/\d.*",
    "address": r"\w+-\w+-\w+",
    "person": r"\D+\(\d+\)",
    "words": r"\D+",
    "code": r"\S+",
}


def _classify_cell(text: Column) -> Column:
    return F.coalesce(
        *(
            F.when(F.rlike(text, F.lit(rf"(?s)\A{pattern}\z")), cell_type)
            for cell_type, pattern in CELL_TYPE_PATTERNS.items()
        ),
        F.lit("description"),
    )


def suggest_names(grids: DataFrame, files: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on files uploaded before ``cutoff_date`` and suggest column names for the rest.

    A column's features are its folder, its index and its most frequent cell shape: the cell type,
    plus the text length for digits and words.
    """
    column_keys = ["file_id", "col_idx", "column_name"]
    shapes = (
        explode_named_cells(grids, detect_headers(grids))
        .filter("cell_text IS NOT NULL")
        .withColumn("text", trim_whitespace("cell_text"))
        .withColumn("kind", _classify_cell(F.col("text")))
        .selectExpr(
            "*", "if(kind IN ('digits', 'words'), kind || length(text), kind) AS shape"
        )
        .groupBy(*column_keys, "shape")
        .agg(F.count("*").alias("cells"))
        .groupBy(*column_keys)
        .agg(F.expr("max_by(shape, struct(cells, shape)) AS shape"))
    )
    uploads = files.selectExpr(
        "file_id", "folder", f"date(modified_at) < DATE '{cutoff_date}' AS is_past"
    )
    features = checkpoint(join_lookup(shapes, uploads, ["file_id"]))
    rules = learn_rules(features.filter("is_past"), "column_name", FEATURE_SETS)
    return apply_rules(
        features.filter("NOT is_past"), rules, column_keys, FEATURE_SETS
    ).selectExpr(*column_keys, "suggestion AS suggested_name")
