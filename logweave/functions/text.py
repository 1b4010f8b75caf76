"""Tokenising text lines.

Lines are split on the single space character only, with the conventions of
the JVM's ``String.split``: leading and inner empty tokens are kept, trailing
empty tokens are dropped, an empty line gives one empty token and a line made
only of spaces gives none. Case, punctuation, tabs and other white space stay
inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str, keep_empty: bool = True) -> Column:
    """Array of the space-separated tokens of ``line``.

    ``rtrim`` removes only U+0020, which is exactly the set of trailing empty
    tokens; Spark's ``split`` keeps inner and leading empties.
    ``keep_empty=False`` drops the empty tokens.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    arr = (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
    if not keep_empty:
        arr = F.filter(arr, lambda t: t != F.lit(""))
    return arr


def token_positions(line: Column | str, keep_empty: bool = True) -> Column:
    """Array of ``struct(pos, word)`` with 0-based positions in the line.

    Dropping empty tokens leaves the positions of the others unchanged.
    """
    arr = tokens(line, keep_empty=True)
    with_pos = F.transform(arr, lambda w, i: F.struct(i.alias("pos"), w.alias("word")))
    if not keep_empty:
        with_pos = F.filter(with_pos, lambda s: s["word"] != F.lit(""))
    return with_pos
