"""Whitening of embeddings: the directions in which they differ most, each scaled to unit variance.

Embeddings that many rows share would bend the directions towards themselves, so the
covariance is that of the distinct vectors. Every task keeps the eigenvalues and
eigenvectors of its vectors up to date (see :mod:`logweave.llm.spectrum`); the spectra are
merged in rounds, a few per task, until one is left. Its axes carry the rounding of many
updates, so a last pass projects all vectors on them, solves the small problem that is left
and turns the axes by its solution (a Rayleigh-Ritz step).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.scratch import Scratch
from logweave.llm.spectrum import Spectrum

#: Spectra that one task merges.
MERGED_AT_ONCE = 16
#: Vectors taken into a spectrum at a time.
BLOCK_ROWS = 4096
#: Directions with a smaller share of the whole variance are rounding errors.
LEAST_SHARE = 1e-12
SPECTRUM = "part long, count long, mean array<double>, values array<double>, axes array<double>"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, size)


def _row(part: int, found: Spectrum) -> pa.RecordBatch:
    columns = [[part], [found.count], [found.mean], [found.values], [found.axes.ravel()]]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.list_(pa.float64())] * 3)],
        ["part", "count", "mean", "values", "axes"])


def _spectrum(vectors: DataFrame, size: int, scratch: Scratch) -> Spectrum:
    """The spectrum of the column ``x``."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = Spectrum(size)
        for batch in batches:
            rows = _matrix(batch.column(0), size).astype(float)
            for start in range(0, len(rows), BLOCK_ROWS):
                found.add_all(rows[start:start + BLOCK_ROWS])
        if found.count:
            yield _row(TaskContext.get().partitionId(), found)

    def merged(table: pa.Table) -> pa.Table:
        found = Spectrum(size)
        for row in table.sort_by("part").to_pylist():
            other = Spectrum(size)
            other.count, other.mean, other.values = row["count"], np.array(row["mean"]), np.array(row["values"])
            other.axes = np.array(row["axes"]).reshape(size, size)
            found.merge(other)
        return pa.Table.from_batches([_row(table["part"][0].as_py(), found)])

    spectra = scratch.save(vectors.select("x").mapInArrow(of_task, SPECTRUM), "spectra")
    while (parts := spectra.agg(F.max("part")).first()[0]) and parts > 0:
        groups = spectra.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE))
        spectra = scratch.save(groups.groupBy("part").applyInArrow(merged, SPECTRUM), "spectra")
    row, found = spectra.first(), Spectrum(size)
    found.count, found.mean, found.values = row["count"], np.array(row["mean"]), np.array(row["values"])
    found.axes = np.array(row["axes"]).reshape(size, size)
    return found


def _summed(vectors: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the numbers that ``of_rows`` gives for a block of them."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(_matrix(batch.column(0), size)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    sums = vectors.select("x").mapInArrow(of_task, f"place long, total {kind}").groupBy("place").agg(F.sum("total"))
    return np.array([total for _, total in sorted(sums.collect())])


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """Every vector on the first directions of the distinct vectors' covariance.

    Entries are rounded down to multiples of ``1 / scale``, so that equal vectors are
    recognised and sums are exact; all results are in these units. Returns, for every row
    and component (numbered from 1 by falling variance): ``id_col``, ``component``, ``n``
    (distinct vectors), ``deviation`` (the exact sum of ``(n * x - sum of all x)^2`` over the
    entries; null if it exceeds a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the whitened distinct
    vectors is from the identity matrix).

    Rows are left out if their vector is null, holds a null or an entry that isn't finite, or
    has another length than most. Directions without variance are no components: equal vectors
    only, or an empty table, give no rows. Repeated ids are kept; other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    usable = rows.where(finite & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))
    size = usable.agg(F.mode(F.size("x"), True)).first()[0] or 0
    usable = usable.where(F.size("x") == size)
    id_type = rows.schema[id_col].dataType.simpleString()
    columns = (f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    with Scratch(rows.sparkSession, "whitening") as scratch:
        distinct = scratch.save(usable.select("x").distinct(), "distinct")
        n = distinct.count()
        if n < 2:
            return rows.sparkSession.createDataFrame([], columns).withColumnRenamed("id", id_col)
        sums = _summed(distinct, size, lambda x: x.sum(axis=0), "long")
        mean, axes = sums / n, np.linalg.qr(_spectrum(distinct, size, scratch).axes)[0]

        def products(on: np.ndarray) -> np.ndarray:
            """The covariance of the distinct vectors' projections."""
            width = on.shape[1]
            return _summed(distinct, size, lambda x: ((y := (x - mean) @ on).T @ y).ravel(), "double"
                           ).reshape(width, width) / n

        values, turn = np.linalg.eigh(products(axes))
        values, turn, trace = values[::-1][:components], turn[:, ::-1][:, :components], values.sum()
        values = values[values > LEAST_SHARE * trace]
        project = axes @ turn[:, :len(values)] / np.sqrt(values)
        error = float(np.abs(products(project) - np.eye(len(values))).max())
    count, total = len(values), [int(s) for s in sums]
    total_squared, explained = sum(s * s for s in total), values / trace

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            # n^2 x.x - 2 n x.sums + sums.sums, in whole numbers of any size.
            exact = [n * n * a - 2 * n * b + total_squared
                     for a, b in zip((x * x).sum(axis=1).tolist(), (x @ sums).tolist())]
            deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                np.full(len(each), n), deviation.take(each), ((x - mean) @ project).ravel(),
                np.tile(explained, len(x)), np.full(len(each), error)],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(placed, columns).withColumnRenamed("id", id_col)
