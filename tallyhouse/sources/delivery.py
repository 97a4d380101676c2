"""The common structure that every source returns for an input folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Delivery:
    """The file listing and parsed contents of one input folder.

    ``grids``, ``lines`` and ``errors`` may include other files; ``files`` defines which are in scope.

    Attributes:
        files: The file listing, with ``kind`` identifying each file's reader: ``gsheet`` for
            ``lines``, ``xlsx`` or ``xls`` for ``grids``, and ``unknown`` for unsupported files.
        grids: The raw cell grids of the workbooks.
        lines: Records from sheets that already have named columns.
        errors: ``file_id`` and ``error`` for files that could not be decoded.
    """

    files: DataFrame
    grids: DataFrame | None = None
    lines: DataFrame | None = None
    errors: DataFrame | None = None

    def files_with_errors(self) -> DataFrame:
        """Return the file listing with an ``error`` column, null unless the file was unreadable."""
        if self.errors is None:
            return self.files.selectExpr("*", "string(null) AS error")
        return self.files.join(self.errors, "file_id", "left")
