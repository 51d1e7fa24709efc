"""Strict text-to-number parsing as column expressions.

Spark's own string casts accept more than plain decimal text (``NaN``,
``Infinity``, a trailing ``d`` or ``f``), so every parse is guarded by a
pattern first; anything else is NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strewnfield.functions.text import strip_control

# Plain decimal text: optional sign, digits with an optional point (or a
# point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_INF = float("inf")


def parse_decimal(text: Column) -> Column:
    """Finite double from decimal text without surrounding white space, else NULL.

    Strips first; when the stripped text is already a column, call
    :func:`parse_decimal_strict` on it to avoid stripping twice.
    """
    return parse_decimal_strict(strip_control(text))


def parse_long(text: Column) -> Column:
    """64-bit integer from whole-number text, else NULL (overflow included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal_strict(text: Column) -> Column:
    """Finite double from decimal text taken as it is, else NULL."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)
