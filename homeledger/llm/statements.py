"""DuckDB reference implementations for testing the queries that can be expressed in SQL."""

from pathlib import Path


def duckdb_statement(query_name: str) -> str:
    """Load the reference SQL for the function named ``query_name`` in ``queries``."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text("utf-8")
