"""Tests for stored tables, CSV exports and published tables."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import (
    ConcurrentWriteError,
    EmptyOutputError,
    TallyhouseError,
    UnreadableTableError,
)
from tallyhouse.queries.consolidation import count_sheet_matrix, publish_counts_table
from tallyhouse.sinks.files import FileDrop, SharedFolder
from tallyhouse.sinks.publish import (
    to_cell_matrix,
    sanitize_cells,
    export_and_publish,
    export_csv,
    create_table_view,
    publish_base,
    publish_counts,
)
from tallyhouse.sinks.tables import StoredTable
from tests.support import get_data_file_mtimes, values

MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)
FRIDAY = date(2025, 11, 7)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, n int")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "new folder" / "table"), "day")


def read_with_plain_spark(table):
    """Read the values of column `n` directly from the table location, bypassing the commit log."""
    return values(table.spark.read.schema("n int").parquet(table.location), "n")


def test_table_can_be_overwritten_with_data_read_from_itself(days, reopen):
    original_df = reopen().replace(days((MONDAY, 1))).read()
    reopen().replace(original_df.withColumn("n", F.col("n") + 1))
    assert values(reopen().read(), "n") == read_with_plain_spark(reopen()) == [2]
    assert len(get_data_file_mtimes(reopen().path)) == 1


def test_failed_write_leaves_table_unchanged(days, reopen):
    reopen().replace(days((MONDAY, 1)))
    failing_df = days((MONDAY, 2), (MONDAY, 3)).filter(
        "if(n < 3, true, raise_error('stop'))"
    )
    for write in (StoredTable.replace_days, StoredTable.replace):
        with pytest.raises(Exception, match="stop"):
            write(reopen(), failing_df)
        assert values(reopen().read(), "n") == read_with_plain_spark(reopen()) == [1]
    assert values(reopen().replace(days((MONDAY, 4))).read(), "n") == [4]


def test_interrupted_write_is_readable_and_completed_by_next_write(
    days, reopen, monkeypatch
):
    reopen().replace(days((MONDAY, 1), (TUESDAY, 2), (FRIDAY, 5)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_empty", lambda *_: 1 / 0)
        reopen().replace_days(days((MONDAY, 10)), {MONDAY, TUESDAY})
    assert values(reopen().read(), "n") == [5, 10]
    reopen().replace_days(days((None, 7)))
    assert values(reopen().read(), "n") == read_with_plain_spark(reopen()) == [5, 7, 10]


def test_partition_reads_and_overwrites_skip_other_partitions(days, reopen):
    reopen().replace(days((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    other_files = {
        file
        for file in get_data_file_mtimes(reopen().path)
        if str(TUESDAY) not in str(file[0])
    }
    reopen().replace_days(days((TUESDAY, 20), (FRIDAY, 50)))
    reopen().replace_days(days((FRIDAY, 500)))
    assert values(reopen().read(), "n") == [1, 3, 20, 500]
    assert values(reopen().read({TUESDAY, None}), "n") == [3, 20]
    assert len(other_files) == 2 and other_files <= get_data_file_mtimes(reopen().path)
    (input_file,) = reopen().read({FRIDAY}).inputFiles()
    assert f"/day={FRIDAY}/" in input_file


def test_random_write_sequence_matches_in_memory_model(days, reopen):
    rng, expected = random.Random(4), []
    reopen().append(days(), 0)
    for step in range(1, 16):
        rows = [(day, step) for day in rng.sample([MONDAY, TUESDAY, FRIDAY, None], 2)]
        affected_days = {day for day, _ in rows}
        unaffected_rows = [row for row in expected if row[0] not in affected_days]
        match rng.choice(["append", "append", "replace", "drop"]):
            case "append":
                reopen().append(days(*rows), step)
                expected += rows
            case "replace":
                reopen().replace_days(days(*rows))
                expected = unaffected_rows + rows
            case "drop":
                reopen().drop_days(affected_days)
                expected = unaffected_rows
        assert Counter(values(reopen().read(), "day", "n")) == Counter(expected)
        assert reopen().days() == {day for day, _ in expected}
    assert read_with_plain_spark(reopen()) == sorted(n for _, n in expected)


def test_dropping_all_partitions_preserves_schema(days, reopen):
    reopen().replace(days((MONDAY, 1))).drop_days({MONDAY})
    assert reopen().read().columns == ["day", "n"]
    assert reopen().read().isEmpty()
    assert values(reopen().replace_days(days((TUESDAY, 2))).read(), "n") == [2]


def test_partition_overwrite_supports_initial_rows_and_csv(spark, days, reopen):
    initial_df = days((MONDAY, 1), (TUESDAY, 2), (None, 3))
    StoredTable(spark, reopen().path, "day", initial_rows=initial_df).replace_days(
        days((MONDAY, 10))
    )
    assert values(reopen().read(), "n") == [2, 3, 10]
    reopen().replace(initial_df, encoding="csv").replace_days(days((TUESDAY, 20)))
    assert values(reopen().read(), "n") == [1, 3, 20]
    assert {path.suffix for path, _ in get_data_file_mtimes(reopen().path)} == {".csv"}


def test_non_table_directory_is_never_overwritten(spark, days, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current/notes.txt").write_text("mine")
    with pytest.raises(TallyhouseError, match="belongs to no table"):
        StoredTable(spark, str(tmp_path)).replace(days((MONDAY, 1)))
    assert (tmp_path / "current/notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch_id(days, reopen):
    for batch_id in (0, 0, 1, 1):
        reopen().append(days((MONDAY, batch_id)), batch_id)
    with pytest.raises(TallyhouseError, match="checkpoint was reset"):
        reopen().append(days((MONDAY, 0)), 0)
    assert values(reopen().read(), "n") == [0, 1]


def test_stale_writer_detects_concurrent_write(days, reopen):
    stale_table = reopen()
    reopen().replace(days((MONDAY, 1)))
    with pytest.raises(ConcurrentWriteError):
        stale_table.replace(days((MONDAY, 2)))
    assert values(reopen().read(), "n") == [1]


def test_missing_or_corrupt_table_raises(days, reopen):
    with pytest.raises(UnreadableTableError):
        reopen().read()
    commit_path = max(
        Path(reopen().replace(days((MONDAY, 1))).path).glob("_commits/*.json")
    )
    commit_path.write_text("{")
    with pytest.raises(UnreadableTableError):
        reopen()


def test_csv_export_is_spreadsheet_compatible(spark, tmp_path):
    df = spark.createDataFrame(
        [
            ("048", ' a, "b" ', 2.5, datetime(2025, 3, 9, 2, 30)),
            ("ç", None, None, None),
        ],
        "item string, text string, qty double, at timestamp_ntz",
    )
    export_dir = export_csv(df.repartition(2, "item"), str(tmp_path)).location
    file_contents = [path.read_bytes() for path in Path(export_dir).glob("*.csv")]
    assert all(
        content.startswith(b"\xef\xbb\xbfitem,text,qty,at\n")
        for content in file_contents
    )
    assert sorted(
        line for content in file_contents for line in content.decode().splitlines()[1:]
    ) == [
        '048," a, ""b"" ",2.5,2025-03-09 02:30:00',
        "ç,,,",
    ]


def test_arbitrary_strings_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        *' \t\r\n",;\\#a\0é📦',
        "\r\n",
        '""',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\x85",
    ]
    strings = ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(4000)]
    rows = [
        *zip(strings, range(4000), strings[::-1]),
        ("", -1, "b"),
        (None, -2, "x" * 100_000),
    ]
    df = spark.createDataFrame(rows, "a string, n int, b string")
    assert values(export_csv(df, str(tmp_path)).read(), "n", "a", "b") == sorted(
        (n, a, b) for a, n, b in rows
    )


def test_empty_result_does_not_overwrite_export_or_published_table(
    spark, days, tmp_path
):
    def publish(df, path):
        return publish_counts(df, path, datetime(2026, 1, 1))

    for write in (export_csv, publish):
        path = str(tmp_path / write.__name__)
        write(days((MONDAY, 1)), path)
        with pytest.raises(EmptyOutputError):
            write(days(), path)
        assert values(StoredTable(spark, path).read(), "n") == [1]
        with pytest.raises(ValueError, match="blank"):
            write(days((MONDAY, 1)), " ")


def test_doubles_round_trip_without_scientific_notation(spark, tmp_path):
    rng = random.Random(5)
    numbers = [12345678.5, 0.0005, -1e7, 5e-324, 1.5e300]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-25, 25) for _ in range(500)]
    export = export_csv(
        spark.createDataFrame(enumerate(numbers), "n int, x double"), str(tmp_path)
    )
    formatted = [
        text
        for _, text in values(
            read_export_as_text(export).selectExpr("int(n)", "x"), "n", "x"
        )
    ]
    assert formatted[:3] == ["12345678.5", "0.0005", "-10000000.0"]
    assert "E" not in "".join(formatted)
    assert values(export.read(), "n", "x") == list(enumerate(numbers))


def read_export_as_text(export):
    return export.spark.read.csv(export.location, header=True)


def test_direct_read_of_output_paths_returns_only_latest_run(spark, days, tmp_path):
    output_paths = str(tmp_path / "export"), str(tmp_path / "published")
    for run_no in (1, 2):
        export, published = export_and_publish(
            days((MONDAY, run_no)), *output_paths, datetime.now()
        )
    assert values(read_export_as_text(export), "n") == ["2"]
    assert (
        spark.read.csv(output_paths[0], header=True, recursiveFileLookup=True).count()
        == 1
    )
    assert read_with_plain_spark(published) == [2]


def test_failed_export_leaves_published_table_unchanged(days, tmp_path):
    published = publish_counts(
        days((MONDAY, 1)), str(tmp_path / "published"), datetime.now()
    )
    (tmp_path / "export").write_text("in the way")
    with pytest.raises(UnreadableTableError):
        export_and_publish(
            days((MONDAY, 2)), tmp_path / "export", published.path, datetime.now()
        )
    assert read_with_plain_spark(published) == [1]


def test_view_reflects_latest_published_data(spark, days, tmp_path):
    create_table_view(
        publish_base(days((MONDAY, 1)), str(tmp_path)), "default.dashboard"
    )
    assert values(spark.table("dashboard"), "n") == [1]
    publish_base(days((MONDAY, 2)), str(tmp_path))
    assert values(spark.table("dashboard"), "n") == [2]


def test_view_excludes_dropped_partitions(spark, days, reopen):
    create_table_view(
        reopen().replace(days((MONDAY, 1), (FRIDAY, 5), (None, 0))), "default.history"
    )
    reopen().drop_days({MONDAY, None})
    assert values(spark.table("history"), "day", "n") == [(FRIDAY, 5)]


def test_sanitize_cells_nulls_non_finite_values_and_formats_timestamps(spark):
    df = spark.createDataFrame(
        [(math.inf, datetime(2025, 1, 2, 3, 4, 5, 999_999), True, None)],
        "qty double, at timestamp_ntz, flag boolean, note string",
    )
    assert tuple(sanitize_cells(df).first()) == (
        None,
        "2025-01-02 03:04:05",
        True,
        None,
    )
    assert sanitize_cells(df, missing_text="").first().note == ""


def test_cell_matrix_puts_a_header_on_every_sheet(days):
    matrix_df = to_cell_matrix(
        days((None, 2), (MONDAY, 1), (None, 3)), order=["n"], sheet_rows=2
    )
    assert values(matrix_df, "sheet_no", "row_no", "cells") == [
        (1, 0, ["day", "n"]),
        (1, 1, ["2025-11-03 00:00:00", "1"]),
        (1, 2, [None, "2"]),
        (2, 0, ["day", "n"]),
        (2, 1, [None, "3"]),
    ]


def test_count_matrix_matches_published_rows_in_sheet_order(spark, awkward_dir):
    def format_cell(value):
        if not isinstance(value, float):
            return None if value is None else str(value)
        digits = format(Decimal(repr(value)), "f")
        return digits if "." in digits else f"{digits}.0"

    published_df = publish_counts_table(spark, awkward_dir).drop("last_update")
    expected_rows = [
        list(map(format_cell, row))
        for row in values(published_df, *published_df.columns)
    ]
    matrix = values(count_sheet_matrix(spark, awkward_dir), "row_no", "cells")
    assert matrix == list(enumerate([published_df.columns, *expected_rows]))


def test_shared_folder_raises_when_not_visible_to_task(spark, tmp_path):
    folder = SharedFolder(spark, str(tmp_path / "mounted"))
    folder.uri = (tmp_path / "own disk").as_uri()
    with pytest.raises(TallyhouseError, match="not shared"):
        folder.exists("any")


@pytest.mark.parametrize(
    "name", [None, "", "..", "../up.xls", "_hidden.xls", "é" * 300 + ".gz"]
)
def test_unsafe_file_names_resolve_inside_sink_directory(spark, tmp_path, name):
    output_path = tmp_path / FileDrop(spark, tmp_path.as_uri()).put(1, name, b"bytes")
    assert output_path.resolve().parent.parent == tmp_path
    assert output_path.read_bytes() == b"bytes"
