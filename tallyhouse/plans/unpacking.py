"""Decode workbooks once so that downstream jobs can reuse their cell grids."""

import logging

from pyspark.sql import DataFrame

from tallyhouse.sinks.tables import save
from tallyhouse.sources.workbooks import (
    SheetReader,
    decode,
    get_decode_errors,
    select_grid_rows,
)

logger = logging.getLogger(__name__)


def unpack(
    contents: DataFrame, reader: SheetReader, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write each file's grid rows and decode status to ``path``; return the grids and errors."""
    decoded = save(decode(contents, reader), path)
    errors = get_decode_errors(decoded)
    if error_count := errors.count():
        logger.warning(
            "unreadable files: %d; their errors are in %s", error_count, path
        )
    return select_grid_rows(decoded), errors
