"""Tests for the column functions that parse cell values and file names."""

import math
import re
import sys
import unicodedata
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, files, measures, numbers, text

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def read(spark):
    """Return a helper that applies a column function to strings and maps each to its result."""

    def apply(column_func, inputs):
        cells_df = spark.createDataFrame(
            pa.table({"cell": pa.array(list(inputs), pa.string())})
        )
        return dict(cells_df.coalesce(1).select("cell", column_func("cell")).collect())

    return apply


def test_as_code_trims_whitespace_and_preserves_leading_zeros(read):
    cases = {
        f" 048{NBSP}\n": "048",
        "na": "na",
        " NA ": None,
        "": None,
        None: None,
        "a b": "a b",
    }
    assert read(text.as_code, cases) == cases


def test_as_text_preserves_whitespace_and_converts_blanks_to_null(read):
    cases = {
        " piso ": " piso ",
        "\t#N/A": None,
        "NAN": "NAN",
        "\N{EM SPACE}": "\N{EM SPACE}",
    }
    assert read(text.as_text, cases) == cases


def test_slugs(read):
    cases = {
        "Qtd. Físico": "qtd_fisico",
        "Nº 2ª via": "no_2a_via",
        "__a--b__": "a_b",
        "%": "",
    }
    assert read(text.slug, cases) == cases


def test_slug_matches_unicode_normalisation_for_every_character(read):
    def reference_slug(value):
        normalised = unicodedata.normalize("NFKD", value.lower())
        return "_".join(
            re.findall("[a-z0-9]+", "".join(filter(str.isascii, normalised)))
        )

    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    samples = [
        "x".join(assigned_chars[start : start + 50])
        for start in range(0, len(assigned_chars), 50)
    ]
    assert read(text.slug, samples) == {
        sample: reference_slug(sample) for sample in samples
    }


# Expected (plain_number, comma_number, local_number) results for each input string.
NUMBERS = {
    "        0.000": (0, 0, 0),
    f"\t-12.5{NBSP}": (-12.5, -12.5, -12.5),
    "1e3": (1000, 1000, 1000),
    ".5": (0.5, 0.5, 0.5),
    "+5.": (5, 5, 5),
    "1.234": (1.234, 1.234, 1.234),
    "2,5": (None, 2.5, 2.5),
    "1.234,56": (None, None, 1234.56),
    "1.234.567,8": (None, None, 1234567.8),
    "1,234.56": (None, None, 1.23456),
    **dict.fromkeys(
        ["1.234.567", "1,2,3", "1d", "5f", "1_000", "0x1p3", "\x0b1"], (None,) * 3
    ),
    **dict.fromkeys(
        ["inf", "NaN", "1e999", "R$ 5", "", "٣", f"1{NBSP}000"], (None,) * 3
    ),
}


@pytest.mark.parametrize(
    "place, rule",
    [(0, numbers.plain_number), (1, numbers.comma_number), (2, numbers.local_number)],
)
def test_number_parsers(read, place, rule):
    assert read(rule, NUMBERS) == {
        cell: expected[place] for cell, expected in NUMBERS.items()
    }


def test_brazilian_number_format_round_trips(read):
    amounts = [
        sign * cents / 100 for sign in (1, -1) for cents in (7**n for n in range(17))
    ]
    cases = {
        f"{amount:,.2f}".translate(str.maketrans(",.", ".,")): amount
        for amount in amounts
    }
    assert read(numbers.local_number, cases) == cases


def test_parses_count_timestamps(read):
    cases = {
        "01/11/2025 10:02:56": datetime(2025, 11, 1, 10, 2, 56),
        "2/3/2025 1:02:03": datetime(2025, 3, 2, 1, 2, 3),
        f" 09/03/2025 2:30{NBSP}": datetime(2025, 3, 9, 2, 30),
        "29/02/2024": datetime(2024, 2, 29),
        "03/11/99": datetime(2099, 11, 3),
        **dict.fromkeys(
            [
                *(
                    "29/02/2025 00:00:00",
                    "11/23/2025",
                    "01/01/1899",
                    "01/01/2200",
                    "2025-11-03",
                ),
                *(
                    "01/01/2025 24:00:00",
                    "01/01/2025 10:60",
                    "01/01/2025 10:00:60",
                    "0/1/2025",
                ),
                *("03/11/25 10:00", "45000", "n/d", None),
            ]
        ),
    }
    assert read(dates.count_time, cases) == cases


def test_parses_iso_timestamps(read):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00.25+00:00": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        **dict.fromkeys(
            ["2025-3-9", "2025-03-09T02:30:00", "2025-03-09 02:30:00-03:00", "now"]
        ),
    }
    assert read(dates.iso_time, cases) == cases


def test_subtract_months_clamps_to_month_end():
    assert dates.subtract_months(date(2024, 2, 29), 12) == date(2023, 2, 28)
    assert dates.subtract_months(date(2026, 1, 31), 2) == date(2025, 11, 30)


def test_file_name_date_is_parsed_from_first_digits_only(read):
    cases = {
        "Contagem031125.xlsx": date(2025, 11, 3),
        "c310225_010125": None,
        "c20251109": None,
    }
    assert read(files.short_day, cases) == cases


def test_extracts_store_from_file_name(read):
    names = ["x_loja-rrp_v2.xlsx", "X_LOJA-ABC", "loja-.xlsx"]
    assert list(read(files.store, names).values()) == ["RRP_V2", "ABC", None]
    case_sensitive_stores = read(lambda name: files.store(name, any_case=False), names)
    assert list(case_sensitive_stores.values()) == ["RRP_V2", None, None]


def test_accuracy_is_clamped_and_null_when_undefined(spark):
    cases = [(10.0, -2.0, 0.8), (2.0, 5.0, 0.0), (-4.0, 8.0, 1.0), (0.0, 1.0, None)]
    cases += [(None, 1.0, None), (1.0, None, None)]
    df = spark.createDataFrame(cases, "qtd_wms double, qtd_dif double, expected double")
    assert df.filter(~measures.accuracy().eqNullSafe(F.col("expected"))).isEmpty()


def test_finite_or_null_preserves_finite_values_exactly(spark):
    finite = [0.1, -1e308, 5e-324, sys.float_info.max]
    df = spark.createDataFrame(
        [(x,) for x in [*finite, math.inf, -math.inf, math.nan]], "x double"
    )
    assert [x for (x,) in df.select(numbers.finite_or_null("x")).collect()] == [
        *finite,
        None,
        None,
        None,
    ]


def test_row_digest_distinguishes_column_positions_nulls_and_empty_strings(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("xb", None),
        ("x", "b"),
        (None, None),
    ]
    digests_df = spark.createDataFrame(rows, "a string, b string").select(
        *text.row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_row_digest_does_not_collide_when_value_equals_column_name(spark):
    df = spark.createDataFrame([("b", None), (None, "b")], "a string, b string")
    assert df.select(*text.row_digest(["a", "b"])).distinct().count() == 2
