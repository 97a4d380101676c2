"""Archive legacy ``.xls`` exports and convert them to XLSX without a spreadsheet application."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.formats import xlsx, xml_spreadsheet
from tallyhouse.operators.joins import join_lookup, with_group_stats
from tallyhouse.operators.listing import UPLOAD_ORDER
from tallyhouse.sinks.files import FileDrop
from tallyhouse.sinks.tables import save

logger = logging.getLogger(__name__)

STATUSES = ("converted", "skipped", "failed")

_OUTCOME_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "output_name": pa.string(),
        "row_count": pa.int64(),
        "cell_count": pa.int64(),
        "raw_path": pa.string(),
        "xlsx_path": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ConversionResult:
    """Per-file conversion outcomes (``files``) and file counts by status (``totals``)."""

    files: DataFrame
    totals: dict[str, int]


def land_raw_files(
    files_df: DataFrame, contents_df: DataFrame, output_path: str
) -> DataFrame:
    """Copy the listed files to ``<output_path>/raw`` and overwrite ``<output_path>/manifest``.

    In the manifest, ``first_file_id`` is the earliest upload with identical content.
    """
    raw_sink = FileDrop(files_df.sparkSession, f"{output_path}/raw")

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(
                (raw_sink.put(*file) for file in _iter_files(batch)), pa.string()
            )
            yield batch.drop_columns("content").append_column("raw_path", paths)

    listed_df = join_lookup(
        contents_df.where("content IS NOT NULL"),
        files_df.select("file_id", "file_name", "modified_at"),
        ["file_id"],
    ).selectExpr(
        "*", "bigint(length(content)) AS size_bytes", "sha2(content, 256) AS sha256"
    )
    landed_df = listed_df.mapInArrow(
        copy_batches, f"{listed_df.drop('content').schema.toDDL()}, raw_path string"
    )
    first_file_id = F.min_by("file_id", F.struct(*UPLOAD_ORDER)).alias("first_file_id")
    return save(
        with_group_stats(landed_df, ["sha256"], first_file_id),
        f"{output_path}/manifest",
    )


def convert(
    files_df: DataFrame, contents_df: DataFrame, output_path: str
) -> ConversionResult:
    """Archive legacy files in ``<output_path>/raw`` and convert them into ``<output_path>/xlsx``.

    Every listed file is logged in ``<output_path>/files``; a failure does not block other files.
    Each file is converted up to its first invalid worksheet, which is reported in ``error``. A
    rerun writes only the files that are still missing.
    """
    raw_sink, xlsx_sink = (
        FileDrop(files_df.sparkSession, f"{output_path}/{name}")
        for name in ("raw", "xlsx")
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [
                _convert_file(*file, raw_sink, xlsx_sink) for file in _iter_files(batch)
            ]
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

    legacy_files_df = files_df.where("kind = 'xls'").select("file_id", "file_name")
    outcomes_df = join_lookup(
        contents_df.where("content IS NOT NULL"), legacy_files_df, ["file_id"]
    ).mapInArrow(convert_batches, from_arrow_schema(_OUTCOME_SCHEMA))
    file_log_df = files_df.select("file_id", "file_name", "kind").join(
        outcomes_df.hint("merge"), "file_id", "left"
    )
    file_log_df = save(
        file_log_df.selectExpr(
            "* EXCEPT (kind, error)",
            "if(kind != 'xls', 'skipped', if(xlsx_path IS NULL, 'failed', 'converted')) AS status",
            "if(kind = 'xls' AND raw_path IS NULL, 'no content', error) AS error",
        ),
        f"{output_path}/files",
    )
    status_counts = dict.fromkeys(STATUSES, 0) | dict(
        file_log_df.groupBy("status").count().collect()
    )
    logger.info("legacy conversion: %s", status_counts)
    return ConversionResult(file_log_df, status_counts)


def _iter_files(batch: pa.RecordBatch) -> Iterator[tuple[int, str | None, bytes]]:
    for values in zip(batch["file_id"], batch["file_name"], batch["content"]):
        yield tuple(value.as_py() for value in values)


def _convert_file(
    file_id: int,
    file_name: str | None,
    content: bytes,
    raw_sink: FileDrop,
    xlsx_sink: FileDrop,
) -> dict:
    outcome = {
        "file_id": file_id,
        "raw_path": raw_sink.put(file_id, file_name, content),
    }
    sheets = []
    try:
        for sheet_name, sheet in xml_spreadsheet.iter_worksheets(content):
            xlsx.validate_sheet_limits(sheet)
            sheets.append((sheet_name, sheet))
    except ValueError as error:
        outcome["error"] = (
            f"worksheet {len(sheets) + 1}: {error}" if sheets else str(error)
        )
    if not sheets:
        return outcome
    output_name = f"{(file_name or '').rsplit('.', 1)[0]}.xlsx"
    _, first_sheet = sheets[0]
    return outcome | {
        "output_name": output_name,
        "row_count": sum(map(bool, first_sheet.values())),
        "cell_count": sum(map(len, first_sheet.values())),
        "xlsx_path": xlsx_sink.put(file_id, output_name, xlsx.write_workbook(sheets)),
    }
