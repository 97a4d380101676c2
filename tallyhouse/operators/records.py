"""Parse raw text records into typed rows."""

import functools
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import count_time
from tallyhouse.functions.numbers import comma_number, finite_or_null, local_number
from tallyhouse.functions.text import any_filled, as_code, as_text
from tallyhouse.schemas import (
    CODE_COLUMNS,
    NUMBER_COLUMNS,
    RECON_COLUMNS,
    RECON_NUMBERS,
    ROW_ID,
)

NumberParser = Callable[[str], Column]


def parse_once(df: DataFrame, parse_exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Catalyst would inline the expression into every downstream filter on its column. An observed
    metric blocks predicate pushdown while still allowing column pruning. The metric counts parsed
    rows and also appears in streaming progress reports.
    """
    metric_name = f"parsed_{uuid.uuid4().hex[:8]}"
    return df.withColumns(dict(parse_exprs)).observe(
        metric_name, F.expr("count(*) AS row_count")
    )


@functools.cache
def _parse_expr(name: str, number_rule: NumberParser) -> Column:
    """Build a column's parse expression. Cached because each takes about 100 JVM calls."""
    if name == "data_contagem":
        return count_time(name)
    if name in NUMBER_COLUMNS:
        return number_rule(name)
    return as_code(name) if name in CODE_COLUMNS else as_text(name)


def count_parse_exprs(columns: Sequence[str]) -> dict[str, Column]:
    """Return the parse expression for each count sheet column."""
    return {name: _parse_expr(name, local_number) for name in columns}


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse count sheet records. The timestamp is null unless ``data_contagem_raw`` is valid."""
    parse_exprs = count_parse_exprs(
        [name for name in lines.columns if name not in ROW_ID]
    )
    return parse_once(
        lines, {**parse_exprs, "data_contagem_raw": F.col("data_contagem")}
    )


def parse_valid_counts(lines: DataFrame) -> DataFrame:
    """Parse count sheet records, keep those with a valid timestamp and add ``count_day``."""
    return (
        parse_count_lines(lines)
        .filter("data_contagem IS NOT NULL")
        .selectExpr("* EXCEPT (data_contagem_raw)", "date(data_contagem) AS count_day")
    )


def parse_recon_lines(
    lines: DataFrame, number_rule: NumberParser = comma_number
) -> DataFrame:
    """Parse reconciliation records, using ``number_rule`` for numeric columns."""
    return parse_once(
        lines, {name: _parse_expr(name, number_rule) for name in RECON_COLUMNS}
    )


def drop_blank_recon_lines(lines: DataFrame) -> DataFrame:
    """Drop records in which all reconciliation columns are blank."""
    return lines.filter(any_filled(RECON_COLUMNS))


def nullify_non_finite(history: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the history's numeric columns with null."""
    return history.withColumns({name: finite_or_null(name) for name in RECON_NUMBERS})


def imputed_quantity_exprs(erp: str, wms: str, dif: str) -> dict[str, Column]:
    """Build expressions that impute missing quantities from ``qtd_wms = qtd_erp + qtd_dif``.

    Quantities are imputed in order, defaulting to 0 if they cannot be derived. Non-null values are
    preserved even if they are inconsistent.
    """
    imputed_erp = F.coalesce(erp, F.col(wms) - F.col(dif), F.lit(0.0))
    imputed_wms = F.coalesce(wms, imputed_erp + F.col(dif), F.lit(0.0))
    imputed_dif = F.coalesce(dif, imputed_wms - imputed_erp)
    return {"qtd_erp": imputed_erp, "qtd_wms": imputed_wms, "qtd_dif": imputed_dif}


def impute_quantities(df: DataFrame) -> DataFrame:
    """Impute each row's missing quantities from its known quantities."""
    return df.withColumns(imputed_quantity_exprs("qtd_erp", "qtd_wms", "qtd_dif"))


def with_quantity_sources(df: DataFrame) -> DataFrame:
    """Label how imputation will source each quantity: ``given``, ``derived`` or ``zero``."""

    def build_source_expr(name: str, is_derivable: str) -> Column:
        return F.expr(
            f"if({name} IS NOT NULL, 'given', if({is_derivable}, 'derived', 'zero'))"
        )

    return df.withColumns(
        {
            "erp_source": build_source_expr(
                "qtd_erp", "qtd_wms IS NOT NULL AND qtd_dif IS NOT NULL"
            ),
            "wms_source": build_source_expr("qtd_wms", "qtd_dif IS NOT NULL"),
            "dif_source": build_source_expr("qtd_dif", "true"),
        }
    )


def recompute_difference(df: DataFrame) -> DataFrame:
    """Fill null stock with 0 and recompute ``qtd_dif``, keeping the original as ``reported_dif``.

    ``flag_inconsistencia`` marks rows where the reported value is missing or differs from the
    recomputed value when rounded to two decimal places.
    """
    return (
        df.fillna(0.0, ["qtd_erp", "qtd_wms"])
        .withColumns(
            {"reported_dif": F.col("qtd_dif"), "qtd_dif": F.expr("qtd_wms - qtd_erp")}
        )
        .withColumn(
            "flag_inconsistencia",
            F.expr("rint(reported_dif * 100) IS DISTINCT FROM rint(qtd_dif * 100)"),
        )
    )
