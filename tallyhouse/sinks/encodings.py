"""Readers and writers for the supported file formats: Parquet and spreadsheet-compatible CSV."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tallyhouse.functions.numbers import format_decimal
from tallyhouse.schemas import SHEET_MAX_ROWS

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# RFC 4180 quoting with no whitespace trimming, so strings round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is read as null regardless of nullValue. Setting nullValue to Unicode
# noncharacters preserves a quoted empty field as an empty string.
_SENTINEL_VALUE = "￿￾"


def writer_for(df: DataFrame, encoding: str) -> DataFrameWriter:
    """Return a writer for ``df`` configured for ``parquet`` or ``csv``."""
    if encoding != "csv":
        return df.write.format(encoding)
    # Casting a timestamp to string includes fractional seconds only when they are nonzero.
    timestamp_cols = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if "timestamp" in dtype
    }
    double_cols = {
        name: format_decimal(name) for name, dtype in df.dtypes if dtype == "double"
    }
    # Every part file starts with the header, so prefixing the first column name gives each a BOM.
    first_col = df.columns[0]
    csv_df = df.withColumns(timestamp_cols | double_cols).withColumnRenamed(
        first_col, BYTE_ORDER_MARK + first_col
    )
    return csv_df.write.format("csv").options(
        **_CSV_DIALECT, maxRecordsPerFile=SHEET_MAX_ROWS - 1
    )


def reader_for(spark: SparkSession, encoding: str) -> DataFrameReader:
    """Return a reader for ``writer_for`` output; malformed CSV fails fast to avoid data loss."""
    reader = spark.read.format(encoding)
    if encoding != "csv":
        return reader
    return reader.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=_SENTINEL_VALUE
    )
