"""Quoting and escaping of SQL identifiers and literals."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column or table name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_array(values: Iterable[str]) -> str:
    """Return a SQL array of string literals."""
    return f"array({', '.join(map(literal, values))})"
