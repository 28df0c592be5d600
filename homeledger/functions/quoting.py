"""Quoting for Spark SQL identifiers and literals.

Expressions that repeat for each of 80 columns are written as SQL strings, because Spark then builds
each in one JVM call instead of dozens.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string literal, escaping it to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literals(texts: Iterable[str]) -> str:
    """Return a comma-separated list of quoted string literals."""
    return ", ".join(map(literal, texts))
