"""Text sources: whole lines, and typed fields picked from delimited lines.

Delimited exports here have no quoting and no header. A line is split on a
literal separator (trailing empty fields kept); fields are picked by position
and typed with strict rules. A line that is too short or has a bad value in a
required field is rejected with a reason, so callers can keep rejects apart,
drop them, or fail the job on the first one.
"""

from __future__ import annotations

import dataclasses
import re
import typing
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import numbers

REJECT = "reject_reason"


@dataclass(frozen=True)
class Field:
    """One field of a delimited line.

    ``index`` is the 0-based position. ``kind`` is ``string``, ``int``
    (32-bit), ``long`` (64-bit) or ``digits`` (unsigned 64-bit). A bad value in
    a ``required`` field rejects the line; elsewhere it becomes null.
    """

    name: str
    index: int
    kind: str = "string"
    required: bool = True


_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
                "digits": T.LongType()}


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of a text file or folder: ``value string``."""
    return spark.read.text(path)


def split_fields(line: Column | str, sep: str) -> Column:
    """Fields of a line split on the literal separator, trailing empties kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "int":
        return numbers.strict_int(raw)
    if kind == "long":
        return numbers.strict_long(raw)
    if kind == "digits":
        return numbers.digits_long(raw)
    raise ValueError(f"unknown field kind {kind!r}")


def parse_delimited(df: DataFrame, sep: str, fields: Sequence[Field],
                    line_col: str = "line", min_fields: int | None = None,
                    keep: Iterable[str] = ()) -> DataFrame:
    """Typed fields of each line plus ``reject_reason`` (null when accepted).

    Reasons are ``short`` when the line has fewer than ``min_fields`` fields
    (default: one past the highest index used), else ``bad_<name>`` for the
    first required field whose text does not parse.
    """
    need = min_fields if min_fields is not None else max(f.index for f in fields) + 1
    parts = split_fields(line_col, sep)
    n = F.size(parts)
    cols = [F.col(c) for c in keep]
    typed = {}
    for f in fields:
        raw = F.get(parts, f.index)
        typed[f.name] = _typed(raw, f.kind)
    reason = F.when(n < need, F.lit("short"))
    for f in fields:
        if f.required and f.kind != "string":
            reason = reason.when(typed[f.name].isNull(), F.lit(f"bad_{f.name}"))
    out = [F.when(n >= need, typed[f.name]).cast(_SPARK_TYPES[f.kind]).alias(f.name)
           for f in fields]
    return df.select(*cols, *out, reason.alias(REJECT))


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed frame whose line was accepted, without the reason."""
    return parsed.where(F.col(REJECT).isNull()).drop(REJECT)


def rejected(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, reason)`` for each rejected line."""
    return parsed.where(F.col(REJECT).isNotNull()).select(
        F.col(line_col).alias("line"), F.col(REJECT).alias("reason"))


def read_delimited(df: DataFrame, sep: str, fields: Sequence[Field],
                   on_error: str = "fail", line_col: str = "line",
                   min_fields: int | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Typed rows from delimited lines.

    ``on_error``: ``fail`` raises on the first rejected line when the job
    runs, ``drop`` leaves rejected lines out, ``null`` keeps every long-enough
    line and turns bad values into nulls.
    """
    keep = list(keep)
    if on_error == "null":
        relaxed = [dataclasses.replace(f, required=False) for f in fields]
        parsed = parse_delimited(df, sep, relaxed, line_col, min_fields,
                                 keep=keep + [line_col])
        return accepted(parsed).drop(line_col) if line_col not in keep else accepted(parsed)
    parsed = parse_delimited(df, sep, fields, line_col, min_fields, keep=keep + [line_col])
    if on_error == "drop":
        out = accepted(parsed)
    elif on_error == "fail":
        guard = F.when(F.col(REJECT).isNotNull(), F.raise_error(
            F.concat(F.lit("rejected line ("), F.col(REJECT), F.lit("): "), F.col(line_col))))
        out = parsed.withColumn(REJECT, F.coalesce(guard.cast("string"), F.col(REJECT)))
        out = accepted(out)
    else:
        raise ValueError(f"on_error must be fail, drop or null, not {on_error!r}")
    return out if line_col in keep else out.drop(line_col)


def fields_from_record(cls: type, required: Iterable[str] | None = None) -> list[Field]:
    """Fields from a dataclass: positions in declaration order, types from
    annotations (``int`` is 32-bit, ``str`` text). All fields are required
    unless ``required`` names a subset."""
    hints = typing.get_type_hints(cls)
    kinds = {int: "int", str: "string"}
    names = [f.name for f in dataclasses.fields(cls)]
    req = set(names if required is None else required)
    return [Field(n, i, kinds[hints[n]], n in req) for i, n in enumerate(names)]


def fields_from_schema(schema: T.StructType) -> list[Field]:
    """Fields from an explicit schema: positions in order; a non-nullable
    field is required, a nullable one turns bad values into null."""
    kinds = {T.IntegerType: "int", T.LongType: "long", T.StringType: "string"}
    return [Field(f.name, i, kinds[type(f.dataType)], not f.nullable)
            for i, f in enumerate(schema.fields)]


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def read_delimited_file(spark: SparkSession, path: str, sep: str, fields: Sequence[Field],
                        on_error: str = "fail", min_fields: int | None = None) -> DataFrame:
    """Typed rows from a delimited text file or folder (see :func:`read_delimited`)."""
    return read_delimited(read_lines(spark, path), sep, fields, on_error, line_col="value",
                          min_fields=min_fields)


def read_records(spark: SparkSession, path: str, cls: type, sep: str = ",",
                 on_error: str = "fail") -> DataFrame:
    """A delimited text file typed by a dataclass (field order = positions)."""
    return read_delimited_file(spark, path, sep, fields_from_record(cls), on_error)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
               on_error: str = "fail") -> DataFrame:
    """A delimited text file under an explicit schema: a bad value in a
    non-nullable field rejects the line, elsewhere it becomes null."""
    return read_delimited_file(spark, path, sep, fields_from_schema(schema), on_error)
