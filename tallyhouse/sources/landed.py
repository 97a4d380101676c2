"""Read input folders landed as Parquet tables, the usual format at large scale.

A single file listing covers all folders. File content is stored in separate tables by format:
records with named columns, raw cell grids, or binary file content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.cluster import (
    folder_name,
    configure_session_for,
    configure_session,
    build_stream_reader,
)
from tallyhouse.formats import xlsx, xml_spreadsheet
from tallyhouse.operators.listing import (
    classify_count_files,
    dated_recon_rows,
    classify_legacy_files,
    filter_recon_files,
)
from tallyhouse.operators.records import nullify_non_finite, parse_valid_counts
from tallyhouse.sinks.storage import Storage
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.workbooks import decode_delivery

TABLE_SCHEMAS = {
    "folder_files": schemas.LISTING_SCHEMA,
    "count_lines": schemas.COUNT_LINES_SCHEMA,
    "online_headings": schemas.ONLINE_HEADINGS_SCHEMA,
    "sheet_rows": schemas.GRID_SCHEMA,
    "recon_lines": schemas.RECON_LINES_SCHEMA,
    "base_history": schemas.HISTORY_SCHEMA,
    "legacy_workbooks": schemas.CONTENT_SCHEMA,
    "xlsx_workbooks": schemas.CONTENT_SCHEMA,
    "history_exports": schemas.CONTENT_SCHEMA,
}


class LandedTables:
    """Reader for the ``<root>/<name>.parquet`` tables (files or folders), with explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folder_name(root)

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table as stored and configure the session for its size."""
        return configure_session_for(
            self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
                self.path(table_name)
            )
        )

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including both existing and new files."""
        configure_session(self.spark)
        reader = build_stream_reader(self.spark, files_per_batch).schema(
            TABLE_SCHEMAS[table_name]
        )
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.root}/{{{table_name}.parquet}}")

    def streams(
        self, *table_names: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return a streaming DataFrame for each table."""
        return [self.stream(table_name, files_per_batch) for table_name in table_names]

    def files(self, folder: str | None = None) -> DataFrame:
        """Return the non-trashed files, optionally filtered by folder."""
        active_files = self.read("folder_files").filter("NOT trashed")
        return (
            active_files
            if folder is None
            else active_files.filter(F.col("folder") == folder)
        )

    def counts(self) -> DataFrame:
        """Return the parsed online sheet records that have a valid timestamp."""
        return parse_valid_counts(self.read("count_lines"))

    def history(self, predicate: str = "true") -> DataFrame:
        """Read the history saved by earlier runs, applying ``predicate`` to the stored values.

        Downstream numeric filters can't be pushed down to the scan, because NaN and infinity are
        replaced with null first.
        """
        return nullify_non_finite(self.read("base_history").filter(predicate))

    def online_headings(self) -> DataFrame | None:
        """Return each online count sheet's raw headers, or None if the table doesn't exist."""
        table_exists = Storage(self.spark, self.path("online_headings")).exists()
        return self.read("online_headings") if table_exists else None

    def dated_recon_rows(self) -> DataFrame:
        """Return parsed reconciliation records from non-trashed files named with an ISO date."""
        return dated_recon_rows(self.read("recon_lines"), self.files())

    def count_sheets(self) -> Delivery:
        """Load the online sheets and workbooks in the counts folder."""
        files = classify_count_files(self.files("counts"))
        return Delivery(files, self.read("sheet_rows"), lines=self.read("count_lines"))

    def converted_sheets(self) -> Delivery:
        """Load and decode the count sheets stored as XLSX bytes."""
        files = classify_count_files(self.files("converted"))
        return decode_delivery(files, self.read("xlsx_workbooks"), xlsx.read_rows)

    def legacy_exports(self) -> tuple[DataFrame, DataFrame]:
        """Return the file listing and raw bytes of the legacy ``.xls`` exports."""
        return classify_legacy_files(self.files("legacy")), self.read(
            "legacy_workbooks"
        )

    def legacy_sheets(self) -> Delivery:
        """Load and decode the legacy ``.xls`` exports."""
        return decode_delivery(*self.legacy_exports(), xml_spreadsheet.read_rows)

    def recon_sheets(self) -> Delivery:
        """Load the daily reconciliation workbooks."""
        return Delivery(
            filter_recon_files(self.files("recon")), self.read("sheet_rows")
        )

    def iso_sheets(self) -> Delivery:
        """Load the older, ISO-dated reconciliation sheets."""
        return Delivery(
            filter_recon_files(self.files("recon_iso")), lines=self.read("recon_lines")
        )

    def history_exports(self) -> DataFrame:
        """Read the history exports as raw CSV bytes."""
        return self.read("history_exports")
