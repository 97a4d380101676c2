"""Reports on the headers, columns and shapes of raw grids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import count_time
from tallyhouse.functions.numbers import INTEGER_PATTERN, plain_number
from tallyhouse.functions.text import is_filled, matches_pattern, trim_whitespace
from tallyhouse.operators.headers import (
    folded_heading,
    has_values,
    is_header_row,
    explode_named_cells,
    pattern_name,
    word_matcher,
    slug_names,
)
from tallyhouse.operators.joins import join_lookup, with_group_stats

PROFILE_VALUES = 20


def header_positions(grids: DataFrame) -> DataFrame:
    """Return each grid's header row index and the column indexes of its two marker headings."""

    def find_column_index(word: str) -> Column:
        matches = F.transform("header.cells", word_matcher(word))
        return (F.array_position(matches, True) - 1).cast("int").alias(f"{word}_col")

    candidate = F.when(is_header_row(), F.struct("row_idx", "cells"))
    return (
        grids.select("file_id", candidate.alias("header"))
        .groupBy("file_id")
        .agg(F.min("header").alias("header"))
        .select(
            "file_id",
            F.col("header.row_idx").alias("header_row"),
            find_column_index("item"),
            find_column_index("descricao"),
        )
    )


def named_data_cells(grids: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each non-blank cell below the header with its column name."""
    cells = explode_named_cells(grids, headers).filter("cell_text IS NOT NULL")
    return cells.select("file_id", "row_idx", "column_name", "cell_text")


def name_mapping(headers: DataFrame) -> DataFrame:
    """Map each heading to its column name and label it as kept, duplicate or unnamed."""
    return (
        headers.withColumn("slugs", slug_names("headings"))
        .selectExpr("*", "posexplode(headings) AS (col_idx, heading)")
        .selectExpr(
            "file_id",
            "col_idx",
            "heading",
            "slugs[col_idx] AS column_name",
            """CASE
                WHEN slugs[col_idx] IS NULL THEN 'unnamed'
                WHEN names[col_idx] IS NULL THEN 'duplicate'
                ELSE 'kept'
            END AS outcome""",
        )
    )


def pattern_mapping(headers: DataFrame) -> DataFrame:
    """Map each distinct raw heading to a column name using the heading patterns."""
    return (
        headers.selectExpr("explode(array_distinct(headings)) AS heading")
        .filter(is_filled("heading"))
        .groupBy("heading")
        .agg(F.count("*").alias("files"))
        .withColumn("folded", folded_heading("heading"))
        .withColumn("target", pattern_name(F.col("folded")))
        .selectExpr(
            "heading",
            "folded",
            "coalesce(target, folded) AS column_name",
            "target IS NOT NULL AS matched",
            "files",
        )
    )


def structure_check(headers: DataFrame) -> DataFrame:
    """Compare each file's set of column names with the most common one."""
    file_layouts = checkpoint(
        headers.selectExpr("file_id", "array_join(sort_array(names), ',') AS layout")
    )
    layout_counts = file_layouts.groupBy("layout").agg(
        F.count("*").alias("layout_files")
    )
    expected_layout = layout_counts.selectExpr(
        "min_by(layout, struct(-layout_files, layout))"
    ).scalar()
    layout_diffs = layout_counts.withColumn("expected", expected_layout).selectExpr(
        "layout",
        "layout_files",
        "layout = expected AS conforms",
        "array_except(split(expected, ','), split(layout, ',')) AS missing_columns",
        "array_except(split(layout, ','), split(expected, ',')) AS extra_columns",
    )
    return join_lookup(file_layouts, layout_diffs, ["layout"])


def heading_variants(
    grids: DataFrame, headers: DataFrame, files: DataFrame
) -> DataFrame:
    """List heading variants per folder and column, with frequency and first and last seen times."""
    column_stats = (
        explode_named_cells(grids, headers)
        .groupBy("file_id", "column_name", "heading")
        .agg(F.count("cell_text").alias("filled_cells"))
    )
    variant_stats = (
        join_lookup(
            column_stats, files.select("file_id", "folder", "modified_at"), ["file_id"]
        )
        .groupBy("folder", "column_name", "heading")
        .agg(
            F.count("*").alias("files"),
            F.sum("filled_cells").alias("filled_cells"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    most_common_heading = F.expr("min_by(heading, struct(-files, heading)) AS main")
    return with_group_stats(
        variant_stats, ["folder", "column_name"], most_common_heading
    ).selectExpr("* EXCEPT (main)", "heading = main AS is_main")


def sheet_shapes(grids: DataFrame, headers: DataFrame) -> DataFrame:
    """Report each sheet's blank rows and empty columns dropped on load, and its resulting shape."""
    is_body = F.col("row_idx") > F.col("header_row")
    populated_columns = F.filter(
        "names", lambda _, col_idx: is_body & is_filled(F.get("cells", col_idx))
    )
    # Pre-aggregate rows that populate the same columns, leaving few rows per file to explode.
    fill_patterns = (
        join_lookup(
            grids,
            headers.drop("headings"),
            ["file_id"],
            condition="row_idx >= header_row",
        )
        .groupBy("file_id", "names", populated_columns.alias("filled"))
        .agg(
            F.count_if(is_body).alias("body_rows"),
            F.count_if(is_body & has_values()).alias("data_rows"),
        )
    )
    sheet_stats = (
        fill_patterns.selectExpr("*", "posexplode_outer(filled) AS (place, name)")
        .groupBy("file_id", F.expr("sort_array(array_compact(names)) AS names"))
        .agg(
            F.expr("sum(if(place > 0, 0, body_rows)) AS body_rows"),
            F.expr("sum(if(place > 0, 0, data_rows)) AS data_rows"),
            F.collect_set("name").alias("filled"),
        )
    )
    return sheet_stats.selectExpr(
        "file_id",
        "body_rows",
        "body_rows - data_rows AS blank_rows",
        "data_rows",
        "size(names) AS named_columns",
        "size(filled) AS kept_columns",
        "array_except(names, filled) AS empty_columns",
    )


def column_profiles(
    grids: DataFrame, headers: DataFrame, limit: int = PROFILE_VALUES
) -> DataFrame:
    """Profile each file's columns: value count, distinct count and first ``limit`` distinct values."""
    group_keys = ["file_id", "column_name"]
    value_counts = checkpoint(
        explode_named_cells(grids, headers)
        .groupBy(*group_keys, trim_whitespace("cell_text").alias("value"))
        .agg(F.count("cell_text").alias("uses"), F.min("row_idx").alias("first_row"))
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum("uses").alias("filled_cells"), F.count("value").alias("distinct_values")
    )
    first_values = (
        value_counts.filter("value IS NOT NULL")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy("first_row")),
        )
        .filter(F.col("place") <= limit)
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, value))).value AS first_values"
            )
        )
    )
    return totals.join(first_values, group_keys, "left").withColumn(
        "first_values", F.coalesce("first_values", F.array())
    )


def type_drift(grids: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer column types per file and report type drift and loss of leading zeros."""
    parse_exprs = {
        "is_integer": matches_pattern("cell_text", INTEGER_PATTERN),
        "number": plain_number("cell_text"),
        "time": F.when(F.contains("cell_text", F.lit("/")), count_time("cell_text")),
        "zero_led": matches_pattern("cell_text", r"0\d.*"),
    }
    inferred_type_sql = """
        CASE count(cell_text)
            WHEN 0 THEN 'empty'
            WHEN count_if(is_integer) THEN 'integer'
            WHEN count(number) THEN 'decimal'
            WHEN count(time) THEN 'time'
            ELSE 'text'
        END AS guessed_type"""
    inferred_types = (
        explode_named_cells(grids, headers)
        .withColumns(parse_exprs)
        .groupBy("file_id", "column_name")
        .agg(F.expr(inferred_type_sql), F.bool_or("zero_led").alias("zero_led"))
    )
    return (
        inferred_types.groupBy("column_name", "guessed_type")
        .agg(
            F.count("*").alias("files"),
            F.expr(
                "count_if(zero_led AND guessed_type IN ('integer', 'decimal'))"
            ).alias("zero_loss_files"),
        )
        .selectExpr(
            "*",
            "count_if(guessed_type != 'empty') OVER (PARTITION BY column_name) > 1 AS drifts",
        )
    )
