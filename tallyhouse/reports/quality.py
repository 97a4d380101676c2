"""Data quality reports on parsing numbers and timestamps from sheet text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import detect_timestamp_format
from tallyhouse.functions.numbers import comma_number, local_number, plain_number
from tallyhouse.functions.text import any_filled, is_filled, row_digest
from tallyhouse.operators.records import (
    count_parse_exprs,
    imputed_quantity_exprs,
    parse_once,
    parse_count_lines,
)
from tallyhouse.schemas import (
    COUNT_COLUMNS,
    COUNT_QUANTITIES,
    QUANTITY_TOLERANCE,
    RECON_NUMBERS,
    RECON_QUANTITIES,
    ROW_ID,
)


def quantity_parse_report(lines: DataFrame) -> DataFrame:
    """Return each count record's parsed quantities and its number of unparseable non-blank cells."""
    non_blank_flags = {f"has_{name}": is_filled(name) for name in COUNT_QUANTITIES}
    parse_exprs = {name: local_number(name) for name in COUNT_QUANTITIES}
    failure_count_sql = " + ".join(
        f"int(has_{name} AND {name} IS NULL)" for name in COUNT_QUANTITIES
    )
    return parse_once(lines, non_blank_flags | parse_exprs).selectExpr(
        *ROW_ID, *COUNT_QUANTITIES, f"{failure_count_sql} AS unreadable"
    )


def time_parse_report(lines: DataFrame) -> DataFrame:
    """Return each count record's raw timestamp, parsed timestamp and detected format."""
    timestamp_format = detect_timestamp_format(
        "data_contagem_raw", "data_contagem"
    ).alias("time_form")
    return parse_count_lines(lines).select(
        *ROW_ID, "data_contagem_raw", "data_contagem", timestamp_format
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Count the blank, undated, unparseable and duplicate rows in each count sheet."""
    # Identify duplicates by digest to avoid shuffling the row text.
    with_digests = lines.select("*", *row_digest(COUNT_COLUMNS))
    row_flags = parse_once(
        with_digests,
        {**count_parse_exprs(COUNT_COLUMNS), "filled": any_filled(COUNT_COLUMNS)},
    ).selectExpr(
        "file_id",
        "digest_a",
        "digest_b",
        "filled",
        "data_contagem IS NOT NULL AS has_time",
        " AND ".join(f"{name} IS NOT NULL" for name in COUNT_QUANTITIES)
        + " AS has_numbers",
    )
    return (
        row_flags.groupBy(*row_flags.columns)
        .agg(F.count("*").alias("n"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(filled, 0, n)) AS blank_rows"),
            F.expr("sum(if(filled AND NOT has_time, n, 0)) AS bad_time_rows"),
            F.expr("sum(if(filled AND NOT has_numbers, n, 0)) AS bad_quantity_rows"),
            F.expr("sum(if(filled, n - 1, 0)) AS repeated_rows"),
            F.try_divide(
                F.expr("sum(if(has_time AND has_numbers, n, 0))"),
                F.expr("sum(if(filled, n, 0))"),
            ).alias("usable_share"),
        )
    )


def _number_style(col_name: str) -> Column:
    """Label a cell by the strictest parser it passes; ``1,234.56`` misparses, so it is suspect."""
    has_dot_after_comma = F.like(col_name, F.lit("%,%.%"))
    return (
        F.when(~is_filled(col_name), "blank")
        .when(F.isnotnull(plain_number(col_name)), "plain")
        .when(F.isnotnull(comma_number(col_name)), "comma")
        .when(F.isnull(local_number(col_name)), "unreadable")
        .when(has_dot_after_comma, "suspect")
        .otherwise("local")
    )


def profile_number_formats(lines: DataFrame) -> DataFrame:
    """Count numeric cells by format per reconciliation sheet and report the parser it needs."""
    formats = lines.select(
        *ROW_ID, *(_number_style(name).alias(name) for name in RECON_NUMBERS)
    )
    return (
        formats.distinct()
        .select("file_id", F.explode(F.array(*RECON_NUMBERS)).alias("style"))
        .groupBy("file_id")
        .agg(
            F.expr("count_if(style = 'blank') AS blank_cells"),
            F.expr("count_if(style = 'plain') AS plain_cells"),
            F.expr("count_if(style = 'comma') AS comma_cells"),
            F.expr("count_if(style IN ('local', 'suspect')) AS local_cells"),
            F.expr("count_if(style = 'unreadable') AS unreadable_cells"),
            F.expr("count_if(style = 'suspect') AS suspect_cells"),
        )
        .selectExpr(
            "*",
            "if(local_cells > 0, 'local', if(comma_cells > 0, 'comma', 'plain')) AS rule_needed",
        )
    )


def misread_quantities(lines: DataFrame) -> DataFrame:
    """Find reconciliation quantities that load incorrectly with the decimal-comma parser.

    That parser returns null for ``1.234,56``, so imputation can put a different value in that
    column or a related one. Cells where imputation restores the original value are not reported.
    """
    parse_exprs = {
        f"{prefix}_{name}": parser(name)
        for prefix, parser in (("loaded", comma_number), ("written", local_number))
        for name in RECON_QUANTITIES
    }
    loaded_exprs, written_exprs = (
        imputed_quantity_exprs(*(f"{prefix}_{name}" for name in RECON_QUANTITIES))
        for prefix in ("loaded", "written")
    )
    comparison_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            loaded_exprs[name].alias("loaded_value"),
            written_exprs[name].alias("written_value"),
        )
        for name in RECON_QUANTITIES
    )
    lines_with_comma = lines.filter(F.concat_ws("", *RECON_QUANTITIES).contains(","))
    return (
        parse_once(lines_with_comma, parse_exprs)
        .select(*ROW_ID, F.inline(F.array(*comparison_structs)))
        .filter(f"abs(loaded_value - written_value) > {QUANTITY_TOLERANCE}")
        .distinct()
    )
