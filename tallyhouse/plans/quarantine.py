"""Validate count records and quarantine invalid rows for manual review."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import run_concurrently
from tallyhouse.functions.text import any_filled
from tallyhouse.operators.records import (
    count_parse_exprs,
    parse_once,
    parse_count_lines,
)
from tallyhouse.schemas import COUNT_COLUMNS, QUANTITY_TOLERANCE, ROW_ID
from tallyhouse.sinks.tables import save

logger = logging.getLogger(__name__)

# Maps each quarantine reason to its SQL predicate on a typed row, in reporting order.
FAULT_CONDITIONS = {
    "bad_quantity": "qtd_wms IS NULL OR qtd_fisico IS NULL OR qtd_dif IS NULL",
    "bad_time": "data_contagem IS NULL",
    "dif_mismatch": f"abs(qtd_fisico - qtd_wms - qtd_dif) > {QUANTITY_TOLERANCE}",
    "negative_stock": "qtd_wms < 0 OR qtd_fisico < 0",
    "no_item": "item_id IS NULL",
}


@dataclass(frozen=True)
class QuarantineResult:
    """Typed valid rows (``sound``), raw invalid rows with reasons (``faulty``), and reason counts."""

    sound: DataFrame
    faulty: DataFrame
    totals: dict[str, int]


def quarantine(lines_df: DataFrame, output_path: str) -> QuarantineResult:
    """Write each non-blank record to either ``<output_path>/sound`` or ``<output_path>/faulty``."""
    is_invalid = f"({' OR '.join(FAULT_CONDITIONS.values())}) IS TRUE"
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', null)"
        for reason, condition in FAULT_CONDITIONS.items()
    )
    parsed_df = parse_once(
        lines_df, {**count_parse_exprs(COUNT_COLUMNS), "raw": F.struct(*COUNT_COLUMNS)}
    )
    invalid_df = (
        parsed_df.filter(is_invalid)
        .selectExpr(*ROW_ID, "raw.*", f"array_compact(array({reasons_sql})) AS reasons")
        .filter(any_filled(COUNT_COLUMNS))
    )
    valid_df, quarantined_df = run_concurrently(
        lines_df.sparkSession,
        lambda: save(
            parse_count_lines(lines_df).filter(f"NOT ({is_invalid})"),
            f"{output_path}/sound",
        ),
        lambda: save(invalid_df, f"{output_path}/faulty"),
    )
    reason_counts_df = (
        quarantined_df.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .count()
    )
    reason_counts = dict.fromkeys(FAULT_CONDITIONS, 0) | dict(
        reason_counts_df.collect()
    )
    logger.info("quarantined rows per reason: %s", reason_counts)
    return QuarantineResult(valid_df, quarantined_df, reason_counts)
