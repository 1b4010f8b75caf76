"""Partition routing of message keys.

A message key goes to partition ``h mod n`` (taken non-negative), where ``h``
is the JVM string hash: ``h = 31*h + c`` over the UTF-16 code units of the key
with 32-bit wrap-around. Spark's own ``hash`` is Murmur3 and would route
differently, so the hash is folded here with built-in expressions, keeping
the work in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(key: Column | str) -> Column:
    """32-bit JVM ``String.hashCode`` of a string column (null stays null).

    Characters above U+FFFF count as two UTF-16 units, as on the JVM.
    """
    k = F.col(key) if isinstance(key, str) else key
    hexed = F.hex(F.encode(k, "UTF-16BE"))
    units = F.length(hexed) / 4
    unsigned = F.aggregate(
        F.sequence(F.lit(0), (units - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(_TWO_32)),
    )
    unsigned = F.when(F.length(hexed) == 0, F.lit(0).cast("bigint")).otherwise(unsigned)
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(k.isNotNull(), signed.cast("int"))


def route(key: Column | str, n: int) -> Column:
    """Partition in ``0..n-1`` for a key; null for a null key."""
    return F.pmod(java_string_hash(key), F.lit(n)).cast("int")
