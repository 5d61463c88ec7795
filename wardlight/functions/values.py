"""SQL literals, string predicates and null-aware arithmetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the brace because Spark applies ${...} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become DOUBLE and datetimes become TIMESTAMP_NTZ."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case list():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `agg` or `select`, each aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def equals(column: str, value: object) -> str:
    return f"{column} = {literal(value)}"


def is_in(column: str, values: Iterable[object]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (
            " OR ".join(f"({condition})" for condition in dict.fromkeys(conditions))
            or "false"
        )
        + ")"
    )


def starts_with(column: str, *prefixes: str) -> str:
    return any_of(f"startswith({column}, {literal(prefix)})" for prefix in prefixes)


def contains_keyword(column: str, keyword: str) -> str:
    """Return a predicate for a case-insensitive substring match on `keyword`."""
    return f"contains(lower({column}), {literal(keyword.lower())})"


def map_lookup(column: str, mapping: Mapping) -> str:
    """Return an expression that looks up the column's value in `mapping`. Unmatched values become null."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {column} {when_clauses} END" if mapping else "NULL"


def flag(condition: str) -> str:
    """Return an expression that is 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1Y, 0Y)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < {literal(math.inf)}, {value}, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to [low, high]. Preserves nulls, unlike `least` and `greatest`."""
    lower_bound = literal(float(low))
    upper_bound = literal(float(high))
    return f"CASE WHEN {value} < {lower_bound} THEN {lower_bound} WHEN {value} > {upper_bound} THEN {upper_bound} ELSE {value} END"


def floor_div(dividend: str, divisor: int) -> str:
    """Return an expression for floor division. `div` alone truncates toward zero."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) div {divisor}L)"


def ceil_div(dividend: str, divisor: int) -> str:
    return floor_div(f"({dividend}) + {divisor - 1}L", divisor)
