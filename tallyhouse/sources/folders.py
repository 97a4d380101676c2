"""Source for a folder of spreadsheet files on a file system shared by all cluster nodes."""

from collections.abc import Collection, Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.cluster import (
    Stage,
    checkpoint,
    folder_name,
    estimate_num_partitions,
    configure_session,
    tune_shuffle_partitions,
    stage,
)
from tallyhouse.errors import TallyhouseError
from tallyhouse.formats import csv_text, xlsx, xml_spreadsheet
from tallyhouse.functions.files import (
    XLS_MIME_TYPE,
    GOOGLE_SHEET_MIME_TYPE,
    XLSX_MIME_TYPE,
    has_extension,
)
from tallyhouse.operators.headers import (
    column_names,
    extract_fixed_headers,
    missing_columns,
    pattern_names,
    promote_headers,
)
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.listing import (
    classify_count_files,
    classify_legacy_files,
    filter_recon_files,
)
from tallyhouse.schemas import COUNT_COLUMNS, RECON_COLUMNS
from tallyhouse.sinks.files import STAGING_FOLDER, open_file_system
from tallyhouse.sinks.storage import Storage
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.workbooks import (
    SheetReader,
    decode,
    get_decode_errors,
    select_grid_rows,
    get_file_outcomes,
)

# File systems don't store MIME types, so infer them from extensions. Online sheets download as CSV.
MEDIA_TYPES = {
    "xlsx": XLSX_MIME_TYPE,
    "xls": XLS_MIME_TYPE,
    "csv": GOOGLE_SHEET_MIME_TYPE,
}

UPLOAD_COLUMNS = ("path", "size", "modified")

_FILE_ID_EXPR = "shiftrightunsigned(xxhash64(path), 1) AS file_id"

_LISTING_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)
_CONTENT_SCHEMA = pa.schema({"file_id": pa.int64(), "content": pa.binary()})

# Staging folders that hold partially written files.
_IN_PROGRESS_DIRS = (STAGING_FOLDER, "_temporary")

_FOLDERS_PER_TASK = 100
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


class FolderSource:
    """A source for the folder or single file at ``path``, with the ``LandedTables`` interface.

    A file's ID is the hash of its path. Tasks list and read files directly, because Spark's readers
    skip empty files and names that start with ``_`` or ``.``, and failed uploads must appear in the
    job's log. The folder is listed once, and ``keep`` materializes that listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        skipped_folders: Collection[str] = (),
        keep: Stage = stage,
    ):
        configure_session(spark)
        self.spark = spark
        self.path = folder_name(path)
        self._uri = Storage(spark, self.path).uri()
        self._skipped = {*_IN_PROGRESS_DIRS, *skipped_folders}
        self._keep = keep

    @cached_property
    def _entries(self) -> DataFrame:
        """All files, listed breadth-first with each level's folders distributed across tasks."""
        if not Storage(self.spark, self.path).exists():
            raise TallyhouseError(f"{self.path} does not exist")
        list_level = partial(_list_folders, self._uri, self._skipped)
        folders_df = self.spark.range(1, numPartitions=1).selectExpr("'' AS path")
        level_dfs = []
        while True:
            level_dfs.append(
                self._keep(
                    folders_df.mapInArrow(
                        list_level, from_arrow_schema(_LISTING_ENTRY_SCHEMA)
                    )
                )
            )
            folders_df = level_dfs[-1].where("is_folder")
            if not (num_folders := folders_df.count()):
                files_df = (
                    union_by_name(*level_dfs)
                    .where("NOT is_folder")
                    .selectExpr("*", _FILE_ID_EXPR)
                )
                return files_df.withColumn(
                    "file_name", F.substring_index("path", "/", -1)
                )
            num_partitions = min(
                num_folders,
                estimate_num_partitions(self.spark, num_folders, _FOLDERS_PER_TASK),
            )
            folders_df = folders_df.repartition(num_partitions, "path")

    def files(self) -> DataFrame:
        """Return the file listing from file system metadata, without opening any file."""
        mime_type = F.coalesce(
            *(
                F.when(has_extension(extension), name)
                for extension, name in MEDIA_TYPES.items()
            )
        )
        return self._entries.select(
            "file_id",
            F.lit(self.path).alias("folder"),
            "file_name",
            mime_type.alias("mime_type"),
            F.lit(False).alias("trashed"),
            F.col("modified").cast("timestamp_ntz").alias("modified_at"),
        )

    def uploads(self, extension: str) -> DataFrame:
        """Return ``file_id, path, size, modified`` for files with the given extension."""
        return self._entries.where(has_extension(extension)).select(
            "file_id", *UPLOAD_COLUMNS
        )

    def contents(self, extension: str) -> DataFrame:
        """Read ``file_id, content`` for files with the given extension, without opening others."""
        return self.contents_of(self.uploads(extension))

    def contents_of(self, uploads_df: DataFrame) -> DataFrame:
        """Read ``file_id, content`` for the given uploads; content is null for missing files."""
        num_files, total_bytes = uploads_df.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        tune_shuffle_partitions(self.spark, total_bytes)
        cost_bytes = total_bytes + num_files * _FILE_OPEN_COST_BYTES
        num_partitions = estimate_num_partitions(
            self.spark, cost_bytes, _BYTES_PER_TASK
        )
        paths_df = uploads_df.select("file_id", "path").repartition(
            min(num_partitions, num_files or 1), "file_id"
        )
        return paths_df.mapInArrow(
            partial(_read_files, self._uri), from_arrow_schema(_CONTENT_SCHEMA)
        )

    def _decoded(self, extension: str, reader: SheetReader) -> DataFrame:
        return checkpoint(decode(self.contents(extension), reader))

    def count_sheets(self) -> Delivery:
        """Read count sheets from XLSX workbooks and online sheets (CSV with a first-row header)."""
        workbooks_df = self._decoded("xlsx", xlsx.read_rows)
        online_df = self._decoded("csv", csv_text.read_rows)
        headers_df = extract_fixed_headers(select_grid_rows(online_df), row=0)
        return Delivery(
            classify_count_files(self.files()),
            select_grid_rows(workbooks_df),
            lines=promote_headers(
                select_grid_rows(online_df),
                headers_df,
                column_names(headers_df, COUNT_COLUMNS),
            ),
            errors=get_decode_errors(union_by_name(workbooks_df, online_df)),
        )

    def converted_sheets(self) -> Delivery:
        """Read count sheets from XLSX workbooks only."""
        decoded_df = self._decoded("xlsx", xlsx.read_rows)
        return Delivery(
            classify_count_files(self.files()),
            select_grid_rows(decoded_df),
            errors=get_decode_errors(decoded_df),
        )

    def legacy_exports(self) -> tuple[DataFrame, DataFrame]:
        """Return the file listing and raw bytes of legacy ``.xls`` exports."""
        return classify_legacy_files(self.files()), self.contents("xls")

    def legacy_sheets(self) -> Delivery:
        """Read count sheets from legacy ``.xls`` exports."""
        decoded_df = self._decoded("xls", xml_spreadsheet.read_rows)
        return Delivery(
            classify_legacy_files(self.files()),
            select_grid_rows(decoded_df),
            errors=get_decode_errors(decoded_df),
        )

    def recon_sheets(self) -> Delivery:
        """Read daily reconciliation workbooks."""
        decoded_df = self._decoded("xlsx", xlsx.read_rows)
        return Delivery(
            filter_recon_files(self.files()),
            select_grid_rows(decoded_df),
            errors=get_decode_errors(decoded_df),
        )

    def iso_sheets(self) -> Delivery:
        """Read ISO-dated reconciliation workbooks, matching their headers by pattern.

        Files missing any column other than ``qtd_dif``, which is recomputed, are reported as errors.
        """
        decoded_df = self._decoded("xlsx", xlsx.read_rows)
        grids_df = select_grid_rows(decoded_df)
        missing_cols = missing_columns(
            "names", [name for name in RECON_COLUMNS if name != "qtd_dif"]
        )
        schema_error = F.when(
            F.size(missing_cols) > 0, F.concat_ws(" ", F.lit("lacks"), missing_cols)
        )
        validated_df = join_lookup(
            get_file_outcomes(decoded_df),
            extract_fixed_headers(grids_df, naming=pattern_names),
            ["file_id"],
            "left",
        ).withColumn("error", F.coalesce("error", schema_error))
        return Delivery(
            filter_recon_files(self.files()),
            lines=promote_headers(
                grids_df,
                validated_df.where("error IS NULL").drop("error"),
                RECON_COLUMNS,
            ),
            errors=validated_df.where("error IS NOT NULL").select("file_id", "error"),
        )

    def history_exports(self) -> DataFrame:
        """Read CSV exports of the base table as raw bytes."""
        return self.contents("csv")


def _list_folders(
    uri: str, skipped: Collection[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's direct children; an empty path means the root, which may be a file."""
    filesystem, root = open_file_system(uri)
    for path in (
        path or root for batch in batches for path in batch["path"].to_pylist()
    ):
        path_info = filesystem.get_file_info(path)
        entries = []
        for entry in (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(fs.FileSelector(path))
        ):
            is_folder = entry.type == fs.FileType.Directory
            if entry.is_file or (is_folder and entry.base_name not in skipped):
                values = entry.path, is_folder, entry.size, entry.mtime
                entries.append(dict(zip(_LISTING_ENTRY_SCHEMA.names, values)))
        yield pa.RecordBatch.from_pylist(entries, _LISTING_ENTRY_SCHEMA)


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_file_system(uri)
    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        raise TallyhouseError(
            f"{uri} is gone, or not shared by all machines of the cluster"
        )
    for batch in batches:
        for file_id, path in zip(*batch.to_pydict().values()):
            yield pa.record_batch(
                [[file_id], [_read_file_bytes(filesystem, path)]],
                schema=_CONTENT_SCHEMA,
            )


def _read_file_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
