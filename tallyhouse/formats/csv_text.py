"""CSV parsing with all-or-nothing file validation, which Spark's CSV reader doesn't support."""

import csv
import io
from collections.abc import Iterator
from itertools import chain

from tallyhouse.formats import Rows, UnreadableFileError

_SENTINEL_RECORD = ["end", "of", "file"]


def read_rows(content: bytes | None) -> Rows:
    """Read the records of a UTF-8 CSV file, including the header and skipping empty lines.

    The content is validated and read in separate passes to avoid holding all records in memory.
    """
    if content is None:
        raise UnreadableFileError("no content")
    csv.field_size_limit(max(csv.field_size_limit(), 2 * len(content)))
    try:
        field_counts = map(len, _parse_records(content))
        if next(field_counts, 0) < max(field_counts, default=0):
            raise UnreadableFileError("a record is longer than the header")
    except UnicodeDecodeError as error:
        raise UnreadableFileError("not UTF-8") from error
    return enumerate(_parse_records(content))


def _parse_records(content: bytes) -> Iterator[list[str]]:
    # Append a sentinel record to detect truncation: an unclosed quoted field will consume it.
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    records = filter(None, csv.reader(chain(lines, [",".join(_SENTINEL_RECORD)])))
    record = next(records)
    for next_record in records:
        yield record
        record = next_record
    if record != _SENTINEL_RECORD:
        raise UnreadableFileError("ends inside quotes")
