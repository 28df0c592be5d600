"""DuckDB SQL reference implementations used to verify job results in tests.

Each ``<job>.sql`` is stored next to its job. It can select from the shared tables in ``terms.sql`` and
apply the parsing macros below to a column. This module expands both into one self-contained statement.
"""

import re
from pathlib import Path

from homeledger import schema
from homeledger.functions.cells import MISSING_TOKENS

_SPACE = r"[\t-\r\x{85}\pZ]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_list(values: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def _cast_full_match(expr: str, pattern: str, dtype: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^{_SPACE}*({pattern}){_SPACE}*$', 1) AS {dtype})"


def _cast_finite_double(expr: str) -> str:
    return f"nullif(nullif({_cast_full_match(expr, _NUMBER, 'DOUBLE')}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


_CELL = f"CASE WHEN NOT list_contains({_sql_list(MISSING_TOKENS)}, <column>) THEN <column> END"
_TRIMMED = f"regexp_replace({_CELL}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_DATE = _cast_full_match("<column>", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "DATE")

CELL_MACROS = {
    "as_cell": _CELL,
    "as_trimmed": _TRIMMED,
    "as_label": f"coalesce(nullif({_TRIMMED}, ''), 'Unknown')",
    "as_folded": f"nullif(trim(regexp_replace(translate(lower({_CELL}), '.,', ''), '{_SPACE}+', ' ', 'g')), '')",
    "as_number": _cast_finite_double("<column>"),
    "as_amount": _cast_finite_double("translate(<column>, '$,', '')"),
    "as_integer": _cast_full_match("<column>", "[+-]?[0-9]+", "BIGINT"),
    "as_boolean": _cast_full_match("lower(<column>)", "true|false", "BOOLEAN"),
    "as_date": f"CASE WHEN year({_DATE}) >= 1 THEN {_DATE} END",
    "as_zip": f"nullif(regexp_extract(<column>, '^{_SPACE}*([0-9]{{5}})', 1), '')",
}

FIELD_LISTS = {
    "sold_fields": schema.SOLD_FIELDS,
    "listing_fields": schema.LISTING_FIELDS,
    "history_fields": schema.HISTORY_FIELDS,
    "numeric_fields": schema.NUMERIC_FIELDS,
    "date_fields": schema.DATE_FIELDS,
    "category_fields": schema.CATEGORIES,
    "core_fields": schema.CORE_COLUMNS,
    "private_fields": schema.PRIVATE_FIELDS,
}

_PACKAGE = Path(__file__).parent


def expand_query(query: str) -> str:
    """Prepend the shared table definitions to a query and expand its parsing macros and field lists."""
    sql = f"{(_PACKAGE / 'terms.sql').read_text('utf-8')}SELECT * FROM (\n{query}\n)"
    sql = re.sub(
        r"\b(as_\w+)\(([\w.]+)\)",
        lambda match: CELL_MACROS[match[1]].replace("<column>", match[2]),
        sql,
    )
    return re.sub(
        r"\b(\w+_fields)\(\)", lambda match: _sql_list(FIELD_LISTS[match[1]]), sql
    )


def load_duckdb_statements() -> dict[str, str]:
    """Return the expanded SQL statement for each job that has one, keyed by job name."""
    paths = sorted(
        path
        for folder in ("plans", "streaming")
        for path in (_PACKAGE / folder).rglob("*.sql")
    )
    return {path.stem: expand_query(path.read_text("utf-8")) for path in paths}
