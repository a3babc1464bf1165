"""Column expressions that read numbers out of text.

All of them are native Spark expressions (no Python in the hot path) and are
lenient: text that does not have the expected shape gives null, or the stated
default, instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of accepted number text.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
UNSIGNED_INTEGER = r"\A[0-9]+\z"
NEGATIVE_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(_col(c))


def signed_bigint(c: Column | str) -> Column:
    """Optional sign and ASCII digits, after trimming spaces, as a bigint.

    Null when the text has another shape or does not fit 64 bits.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))


def digits_int(c: Column | str) -> Column:
    """Only ASCII digits after trimming spaces, as an int; otherwise null."""
    t = trim_spaces(c)
    return F.when(t.rlike(UNSIGNED_INTEGER), t.try_cast("int"))


def digits_or_zero(c: Column | str) -> Column:
    """The integer value when the text is only ASCII digits, else 0.

    No trimming: a padded, signed, decimal or empty value counts as 0.
    """
    c = _col(c)
    return F.coalesce(F.when(c.rlike(UNSIGNED_INTEGER), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def plain_decimal(c: Column | str) -> Column:
    """ASCII digits optionally followed by '.' and digits, after trimming
    spaces, as a double; null for anything else ('n/a', '', '4,500')."""
    t = trim_spaces(c)
    return F.when(t.rlike(UNSIGNED_DECIMAL), t.try_cast("double"))


def negative_int(c: Column | str) -> Column:
    """Optional '-' and ASCII digits, after trimming spaces, as an int; null for
    anything else or a number that does not fit."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"\A-?[0-9]+\z"), t.try_cast("int"))


def negative_decimal(c: Column | str) -> Column:
    """Optional '-', ASCII digits and optionally '.' and digits, after trimming
    spaces, as a double; null for anything else or a number that does not fit."""
    t = trim_spaces(c)
    number = t.try_cast("double")
    return F.when(t.rlike(NEGATIVE_DECIMAL) & (F.abs(number) < float("inf")), number)


def signed_decimal(c: Column | str) -> Column:
    """Decimal digits with an optional sign, point and exponent, after trimming
    spaces, as a double; null for anything else, also 'NaN', 'Infinity' and '1d'."""
    t = trim_spaces(c)
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast("double"))


def decimal_or_fill(c: Column | str, fill: float) -> Column:
    """Text trimmed of spaces read as a decimal number; unreadable, empty,
    sentinel or null text gives ``fill``."""
    return F.coalesce(signed_decimal(c), F.lit(float(fill)))


def floor_div(total: Column, count: Column) -> Column:
    """Floor of total / count for integers, also for negative totals."""
    return F.when(count != 0, F.floor(total / count).cast("bigint"))
