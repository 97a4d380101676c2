"""Decode binary files into cell grids, parallelized by file across the cluster."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.cluster import checkpoint, fits_broadcast
from tallyhouse.formats import Rows, UnreadableFileError
from tallyhouse.operators.listing import filter_by_files
from tallyhouse.schemas import GRID_SCHEMA
from tallyhouse.sources.delivery import Delivery

SheetReader = Callable[[bytes | None], Rows]

_CELLS_PER_BATCH = 200_000
_DECODED_ROW_TYPE = pa.struct(
    {
        "file_id": pa.int64(),
        "row_idx": pa.int64(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


def decode(contents: DataFrame, reader: SheetReader) -> DataFrame:
    """Decode ``file_id, content`` into grid rows plus one outcome row per file.

    The outcome row has a null ``row_idx``. If the file is unreadable, the reason is recorded in
    that row's ``error`` instead of failing the task.
    """

    def iter_decoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                try:
                    rows = reader(content.as_py())
                except UnreadableFileError as error:
                    yield file_id, None, None, str(error)
                    continue
                yield file_id, None, None, None
                for row_idx, cells in rows:
                    yield file_id, row_idx, cells, None

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(iter_decoded_rows(batches)):
            yield from pa.Table.from_struct_array(
                pa.array(chunk, _DECODED_ROW_TYPE)
            ).to_batches()

    return contents.select("file_id", "content").mapInArrow(
        decode_batches, f"{GRID_SCHEMA}, error string"
    )


def _chunk_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Chunk decoded rows by cell count, so that wide rows don't inflate the chunk size."""
    chunk, n_cells = [], 0
    for row in rows:
        chunk.append(row)
        n_cells += 1 + len(row[2] or ())
        if n_cells >= _CELLS_PER_BATCH:
            yield chunk
            chunk, n_cells = [], 0
    if chunk:
        yield chunk


def select_grid_rows(decoded: DataFrame) -> DataFrame:
    """Return the decoded grid rows, excluding the per-file outcome rows."""
    return decoded.filter("row_idx IS NOT NULL").drop("error")


def get_file_outcomes(decoded: DataFrame) -> DataFrame:
    """Return one row per decoded file, with a null ``error`` if it was readable."""
    return decoded.filter("row_idx IS NULL").select("file_id", "error")


def get_decode_errors(decoded: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``error`` of each file that failed to decode."""
    return get_file_outcomes(decoded).filter("error IS NOT NULL")


def explode_cells(grids: DataFrame) -> DataFrame:
    """Explode grids into one row per non-null cell: ``file_id, row_idx, col_idx, cell_text``."""
    cells = grids.selectExpr(
        "file_id", "row_idx", "posexplode(cells) AS (col_idx, cell_text)"
    )
    return cells.filter("cell_text IS NOT NULL")


def decode_delivery(
    files: DataFrame, contents: DataFrame, reader: SheetReader
) -> Delivery:
    """Decode the listed workbooks into a ``Delivery``.

    The result is checkpointed because jobs read the grids twice: for headers and for data rows.
    """
    workbook_ids = files.filter("kind IN ('xlsx', 'xls')").select("file_id")
    # Decoding the few unlisted files is cheaper than shuffling all the content to filter them out.
    workbooks = (
        filter_by_files(contents, workbook_ids)
        if fits_broadcast(workbook_ids)
        else contents
    )
    decoded = checkpoint(decode(workbooks, reader))
    return Delivery(files, select_grid_rows(decoded), errors=get_decode_errors(decoded))
