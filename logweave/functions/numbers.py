"""Strict number parsing for raw text fields.

Spark's casts trim white space and accept forms such as ``+1`` or ``1.0``.
Raw exports need stricter rules: an integer is an optional ``-`` followed by
ASCII digits, nothing else, and it must fit the target width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (end of input): the JVM's $ would also match before a
# final line break.
# Optional minus sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Digits only (no sign).
DIGITS_PATTERN = r"^[0-9]+\z"
# Decimal number: sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional ``-`` and digits (null stays null)."""
    return _col(c).rlike(INTEGER_PATTERN)


def strict_int(c: Column | str) -> Column:
    """32-bit integer from strict integer text, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """64-bit integer from strict integer text, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def digits_long(c: Column | str) -> Column:
    """64-bit integer from digits-only text (no sign), else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def digits_int(c: Column | str) -> Column:
    """32-bit integer from digits-only text (no sign), else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def finite_double(c: Column | str) -> Column:
    """Double from decimal text that is finite, else null.

    Rejects ``nan``, ``inf``, empty text, and values that overflow a double
    such as ``1e400``.
    """
    c = _col(c)
    d = c.try_cast("double")
    return F.when(
        c.rlike(DECIMAL_PATTERN) & d.isNotNull() & ~F.isnan(d)
        & (F.abs(d) != F.lit(float("inf"))),
        d,
    )
