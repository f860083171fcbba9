"""Format Python values as Spark SQL literals for use in generated expressions."""

from collections.abc import Iterable


def double_sql(value: float | None) -> str:
    """Return a DOUBLE literal that round-trips without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string_sql(value: str) -> str:
    """Return a STRING literal. Dollar signs are escaped because Spark expands ``${...}`` in SQL."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def strings_sql(values: Iterable[str]) -> str:
    """Return comma-separated STRING literals."""
    return ", ".join(map(string_sql, values))
