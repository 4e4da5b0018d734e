"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, e.g. ``aliased_columns(n="count(*)")``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def number(value: float | None) -> str:
    """Format a SQL literal without losing precision: BIGINT for an int, otherwise DOUBLE."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"({value}L)" if isinstance(value, int) else f"({float(value)!r}D)"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str | int) -> str:
    """Build a struct with one field per keyword argument."""
    return f"struct({', '.join(f'{expression} AS {name}' for name, expression in fields.items())})"


def bucket(n_buckets: int | str, *expressions: str) -> str:
    """Hash the expressions to a uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return f"CAST(pmod(xxhash64({', '.join(expressions)}), {n_buckets}) AS INT)"
