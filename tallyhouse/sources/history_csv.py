"""Parsing for CSV exports of the base table, which may have been edited manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.formats import Rows, UnreadableFileError, csv_text
from tallyhouse.functions.dates import iso_time
from tallyhouse.functions.numbers import plain_number
from tallyhouse.functions.text import as_text
from tallyhouse.schemas import BASE_COLUMNS, RECON_NUMBERS
from tallyhouse.sources.workbooks import decode, select_grid_rows

REQUIRED_COLUMNS = ("dt_inventario", "ingestion_ts")


def _parse_export(content: bytes | None) -> Rows:
    """Parse a CSV export into records numbered from 1, with fields in ``BASE_COLUMNS`` order."""
    records = csv_text.read_rows(content)
    _, header = next(records, (0, []))
    if missing_cols := [name for name in REQUIRED_COLUMNS if name not in header]:
        raise UnreadableFileError(f"lacks {' and '.join(missing_cols)}")
    column_indices = [
        header.index(name) if name in header else len(header) for name in BASE_COLUMNS
    ]
    return (
        (
            row_idx,
            [
                fields[index] if index < len(fields) else None
                for index in column_indices
            ],
        )
        for row_idx, fields in records
    )


def decode_exports(contents_df: DataFrame) -> DataFrame:
    """Decode ``file_id, content`` into records; a malformed file yields an error and no records."""
    return decode(contents_df, _parse_export)


def parse_history_rows(decoded_df: DataFrame) -> DataFrame:
    """Return typed history rows with the record number as ``line_no``; invalid values are null."""
    parsers = {
        **dict.fromkeys(RECON_NUMBERS, plain_number),
        "dt_inventario": lambda col: F.to_date(iso_time(col)),
        "ingestion_ts": iso_time,
    }
    typed_cols = (
        parsers.get(name, as_text)(F.get("cells", index)).alias(name)
        for index, name in enumerate(BASE_COLUMNS)
    )
    return select_grid_rows(decoded_df).select(
        "file_id", F.col("row_idx").alias("line_no"), *typed_cols
    )
