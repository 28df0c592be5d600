"""Parsers that convert raw string columns to typed values.

Each parser takes a column name and returns null for values that do not fully match the expected format.
Spark's own casts are more lenient (they accept ``1d``, ``nan`` and ``2024``), so values are
validated with a regex before casting.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import ISO_DATE
from homeledger.functions.quoting import identifier, literal, literals

# Placeholder strings that CSV tools write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property. Spark's trim() strips only the ASCII space.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"

_DATE_PARTS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
}


def _cast_string_sql(name: str) -> str:
    return f"cast({identifier(name)} AS string)"


def _null_if_missing_sql(name: str) -> str:
    return f"if({_cast_string_sql(name)} IN ({literals(MISSING_TOKENS)}), NULL, {_cast_string_sql(name)})"


def _trim_sql(name: str) -> str:
    # btrim scans the whole trim set at each end, so use a shorter set for the common case of ASCII values.
    is_ascii = (
        f"octet_length({_cast_string_sql(name)}) = length({_cast_string_sql(name)})"
    )
    return f"btrim({_null_if_missing_sql(name)}, if({is_ascii}, {literal(string.whitespace)}, {literal(WHITE_SPACE)}))"


def _full_match_sql(text_sql: str, pattern: str) -> str:
    """Build SQL that returns the trimmed text if it fully matches ``pattern``, otherwise an empty string."""
    anchored_pattern = rf"^{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z"
    return f"regexp_extract({text_sql}, {literal(anchored_pattern)}, 1)"


def _parse_finite_double(text_sql: str) -> Column:
    # x % infinity is x when x is finite and NaN when it overflowed, so the text is parsed only once.
    return F.expr(
        f"nanvl(try_cast({_full_match_sql(text_sql, NUMBER_PATTERN)} AS double) % double('inf'), NULL)"
    )


def cell(name: str) -> Column:
    """Return the string unchanged, or null if it is empty or a missing-value token."""
    return F.expr(_null_if_missing_sql(name))


def trimmed(name: str) -> Column:
    """Convert missing-value tokens to null, then strip leading and trailing whitespace."""
    return F.expr(_trim_sql(name))


def number(name: str) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a finite double."""
    return _parse_finite_double(_cast_string_sql(name))


def amount(name: str) -> Column:
    """Parse a number after removing dollar signs and commas."""
    return _parse_finite_double(f"replace(replace({_cast_string_sql(name)}, '$'), ',')")


def integer(name: str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.expr(
        f"try_cast({_full_match_sql(_cast_string_sql(name), INTEGER_PATTERN)} AS bigint)"
    )


def boolean(name: str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return F.expr(
        f"try_cast({_full_match_sql(_cast_string_sql(name), '(?i:true|false)')} AS boolean)"
    )


def _iso_date_sql(name: str, date_format: str) -> str:
    tokens = re.findall(r"yyyy|MM?|dd?|[HmsS]+|.", date_format)
    part_order = [token[0] for token in tokens if token in _DATE_PARTS]
    if sorted(part_order) != ["M", "d", "y"]:
        raise ValueError(
            f"A date format needs yyyy, M and d once each: {date_format!r}"
        )
    pattern = "".join(
        _DATE_PARTS.get(token, "[0-9]+" if token[0] in "HmsS" else re.escape(token))
        for token in tokens
    )
    text_sql = _full_match_sql(_cast_string_sql(name), pattern)
    if date_format == ISO_DATE:
        return text_sql
    iso_replacement = "-".join(f"${part_order.index(part) + 1}" for part in "yMd")
    return f"regexp_replace({text_sql}, {literal(pattern)}, '{iso_replacement}')"


def date(name: str, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a date using the first of ``formats`` that yields a valid calendar date.

    A format consists of ``yyyy``, ``M`` or ``MM``, ``d`` or ``dd`` and literal characters. Time
    fields (``H``, ``m``, ``s``, ``S``) are allowed, but their values are discarded.
    """
    parse_exprs = (
        f"try_cast({_iso_date_sql(name, date_format)} AS date)"
        for date_format in formats
    )
    return F.expr(f"coalesce({', '.join(parse_exprs)})")


def label(name: str, fill: str = schema.UNKNOWN) -> Column:
    """Return the trimmed value with its case preserved, or ``fill`` if it is missing or blank."""
    return F.expr(f"coalesce(nullif({_trim_sql(name)}, ''), {literal(fill)})")


def status(name: str = "mlsstatus") -> Column:
    """Return the listing status as a lowercase label."""
    return F.lower(label(name))


def agent(first_name: str, last_name: str) -> Column:
    """Concatenate an agent's first and last name labels with a space."""
    return F.concat_ws(" ", label(first_name), label(last_name))


def zip_code(name: str = "postalcode") -> Column:
    """Extract the five leading digits of a postal code."""
    pattern = rf"^{WHITESPACE_PATTERN}*+([0-9]{{5}})"
    return F.expr(
        f"nullif(regexp_extract({_cast_string_sql(name)}, {literal(pattern)}, 1), '')"
    )


def folded(name: str) -> Column:
    """Normalize for matching: lowercase, remove periods and commas, collapse whitespace. Return null if empty."""
    stripped_sql = f"replace(replace(lower({_null_if_missing_sql(name)}), '.'), ',')"
    return F.expr(
        f"nullif(trim(regexp_replace({stripped_sql}, {literal(WHITESPACE_PATTERN + '++')}, ' ')), '')"
    )


def typed(name: str) -> Column:
    """Parse a field as its type in the feed schema. Text and date fields are returned unchanged."""
    if name in schema.KEY_FIELDS:
        return integer(name)
    if name in schema.NUMERIC_FIELDS:
        return amount(name)
    if name in schema.BOOLEAN_FIELDS:
        return boolean(name)
    return F.col(identifier(name))
