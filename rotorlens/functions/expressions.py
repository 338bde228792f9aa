"""Helpers for building SQL expression strings.

Most jobs apply the same expression to 19 columns. A SQL string reaches Spark in a single
Py4J call; the equivalent tree of `Column` objects takes dozens, which costs more than many
of the queries themselves.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent, optional surrounding spaces.
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"


def parse_exprs(*exprs: str) -> list[Column]:
    """Parse SQL expressions into columns, for methods such as `agg` that do not accept SQL strings."""
    return [F.expr(expr) for expr in exprs]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float | None) -> str:
    """Return a SQL double literal that preserves `value` exactly."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def string_array(values: Iterable[str]) -> str:
    """Return a SQL array literal of strings."""
    return f"array({', '.join(map(text_literal, values))})"


def double_array(values: Iterable[float | None]) -> str:
    """Return a SQL array literal of doubles, with null for None."""
    return f"array({', '.join(map(double_literal, values))})"


def is_finite(expr: str) -> str:
    """Return a predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({expr}) < double('inf')"


def all_finite(columns: Iterable[str]) -> str:
    """Return a predicate that is true if all the given columns are finite.

    Use it directly in filters. Wrapped in a function, the terms become a single constraint,
    which the optimiser rewrites once for every combination of column aliases.
    """
    return f"({' AND '.join(is_finite(quoted(column)) for column in columns)})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null, which aggregates skip."""
    return f"if({is_finite(expr)}, {expr}, null)"


def finite_columns(columns: Iterable[str]) -> list[str]:
    """Return select expressions that replace NaN and infinities with null, preserving column names."""
    return [
        f"{finite_or_null(quoted(column))} AS {quoted(column)}" for column in columns
    ]


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression in a generator so the optimiser cannot inline it into every downstream filter."""
    return f"explode(array({expr}))"


def matches(text: str, pattern: str) -> str:
    """Return a predicate for a full regex match. Unlike `$`, the end anchor does not allow a trailing newline."""
    return f"{text} RLIKE " + text_literal(rf"\A(?:{pattern})\z")


def decimal_or_null(text: str) -> str:
    """Parse a finite decimal number. A plain cast would also accept `NaN`, `inf`, `1d` and hexadecimal."""
    return f"nullif(nullif(if({matches(text, DECIMAL_PATTERN)}, double({text}), null), double('inf')), double('-inf'))"


def percent(numerator: str, denominator: str | int) -> str:
    """Express `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return f"try_divide(100D * {numerator}, {denominator})"


def split_lines(text: str) -> str:
    """Split text on LF or CRLF and drop empty lines. Null input yields an empty array."""
    return rf"array_remove(split(coalesce({text}, ''), '\r?\n'), '')"


def chunk_array(array: str, offset: int, chunk_size: int) -> str:
    """Skip `offset` elements and split the rest into at least one chunk (`piece`) with its relative start (`first`)."""
    starts = f"sequence(0, greatest(size({array}) - {offset + 1}, 0), {chunk_size})"
    return f"transform({starts}, start -> struct(start AS first, slice({array}, start + {offset + 1}, {chunk_size}) AS piece))"
