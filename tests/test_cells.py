"""Tests for parsing raw cell values."""

import sys
import unicodedata
from datetime import date

import pytest

from homeledger.config import ISO_DATE, US_DATE
from homeledger.functions import cells, text


@pytest.fixture(params=["true", "false"])
def assert_reads(request, spark, configure):
    """Check a parser against a mapping of raw cells to expected values, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def check(parser, expected: dict) -> None:
        df = spark.createDataFrame([(cell,) for cell in expected], "`odd.name` string")
        assert dict(df.select("*", parser("odd.name")).collect()) == expected

    return check


def test_missing_tokens_must_match_exactly(assert_reads):
    unchanged_cases = {cell: cell for cell in (" ", " NA", "na", "Null")}
    assert_reads(
        cells.cell, dict.fromkeys([None, *cells.MISSING_TOKENS]) | unchanged_cases
    )


def test_whitespace_matches_unicode_definition():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(cells.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_parses_numbers(assert_reads):
    invalid_values = [
        "$1,000",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "(5)",
        "1e999",
        ".",
        "1e",
        "1 2",
        "\x015",
    ]
    assert_reads(
        cells.number,
        {"-3": -3, "2.": 2, ".5": 0.5, "+1E3": 1000, "\xa07\n": 7}
        | dict.fromkeys(invalid_values),
    )


def test_parses_amounts(assert_reads):
    assert_reads(
        cells.amount,
        {
            "$1,250,000": 1_250_000,
            " $ 5 ": 5,
            "-$2": -2,
            "1e308": 1e308,
            "$": None,
            "€5": None,
        },
    )


def test_parses_integers(assert_reads):
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    assert_reads(
        cells.integer, {" +007 ": 7, "3.0": None, "1e3": None} | boundary_cases
    )


def test_parses_booleans(assert_reads):
    assert_reads(
        cells.boolean,
        {"TRUE": True, " false\t": False, "t": None, "yes": None, "1": None},
    )


def test_parses_dates(assert_reads):
    invalid_values = [
        "2024-02-30",
        "1/5/2024",
        "2024",
        "2024-01",
        "2024-01-05 10:00",
        "0000-01-01",
        "02024-01-05",
        "2024-1-005",
    ]
    assert_reads(
        cells.date,
        {" 2024-1-5\n": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(invalid_values),
    )


def test_parses_custom_date_formats(assert_reads):
    formats = [ISO_DATE, US_DATE, "dd.MM.yyyy", "yyyy-MM-ddTHH:mm:ss"]
    valid_cases = dict.fromkeys(
        ["2024-01-05", "1/5/2024", "05.01.2024", "2024-01-05T23:59:59"],
        date(2024, 1, 5),
    )
    assert_reads(
        lambda name: cells.date(name, formats),
        valid_cases | dict.fromkeys(["13/1/2024", "5.1.2024", "05x01x2024"]),
    )


def test_date_format_requires_year_month_and_day():
    with pytest.raises(ValueError, match="yyyy, M and d"):
        cells.date("closedate", ["yyyy-M"])


def test_labels_are_trimmed_and_default_to_unknown(assert_reads):
    assert_reads(
        cells.label,
        {
            None: "Unknown",
            " \t": "Unknown",
            "N/A": "Unknown",
            " NA": "NA",
            "\tElm\xa0": "Elm",
        },
    )


def test_normalizes_case_punctuation_and_whitespace(assert_reads):
    assert_reads(
        cells.folded,
        {
            " 1  Main\tSt., #2 ": "1 main st #2",
            "A . B": "a b",
            " ., ": None,
            "NULL": None,
        },
    )


def test_parses_zip_codes(assert_reads):
    assert_reads(
        cells.zip_code,
        {" 92618-1234": "92618", "92618.0": "92618", "9261": None, "CA 92618": None},
    )


def test_repairs_only_mojibake(assert_reads):
    # The mojibake samples are synthetic.
    repairs = {"PeÃ±a": "Peña", "PeÃ\x83Â±a": "PeÃ±a"}
    assert_reads(
        text.garbled_repair,
        repairs | dict.fromkeys(["Peña", "Pena", "Ã± ñ", "Ã± 東", "í\xa0\x80", None]),
    )
