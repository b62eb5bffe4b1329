"""Whitening of embeddings: uncorrelated components of variance one.

The components come from a QR factorisation of the centred rows, which keeps the
small ones accurate where eigenvectors of a covariance matrix would not. Every pass
over the rows sums a Gram matrix per task, and its Cholesky factor makes the rows
more nearly orthogonal through a triangular solve. The first factor is shifted,
so dimensions that depend on each other do no harm. The product of all factors has
the singular values and right singular vectors of the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellshare.llm.vectors import finite, matrix, same_length
from cellshare.sources.sinks import write_and_read

_LOW = (1 << 32) - 1


@dataclass(frozen=True)
class Whitening:
    """n, sums: rows that were fitted and their exact sums per dimension;
    components: dimension x components; variances: of each, falling; explained: its
    share of all variance; identity_error: how far the fitted rows' covariance is
    from the identity after whitening."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - _mean(self.sums, self.n)) @ self.components / np.sqrt(self.variances)


def _mean(sums: list[int], n: int) -> np.ndarray:
    return np.array([x / n for x in sums])


def quantised(vector: str, steps: int = 256) -> Column:
    """Each entry c as the whole number floor(steps * c)."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(steps)) * c.cast("double")))


def _totals(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of `partial` (an array of `size` doubles)."""

    def sums(batches):
        total = np.zeros(size)
        for batch in batches:
            total += partial(matrix(batch.column(0))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    found = rows.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return out


def _exact_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and exact sums per dimension, added up in two halves of 32 bits."""

    def sums(batches):
        for batch in batches:
            x = matrix(batch.column(0))
            places = np.arange(x.shape[1])
            halves = [pa.array((x >> 32).sum(0)), pa.array((x & _LOW).sum(0))]
            yield pa.RecordBatch.from_arrays([pa.array(places), *halves, pa.array(np.full(len(places), len(x)))], ["place", "high", "low", "n"])

    whole = [F.sum(F.col(x).cast("decimal(38,0)")) for x in ("high", "low", "n")]
    found = rows.mapInArrow(sums, "place long, high long, low long, n long").groupBy("place").agg(*whole).orderBy("place").collect()
    return (int(found[0][3]) if found else 0), [(int(high) << 32) + int(low) for _, high, low, _ in found]


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor, column by column."""
    out = np.zeros_like(rows, order="F")
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _factor(gram: np.ndarray, n: int, first: bool) -> np.ndarray:
    """Upper Cholesky factor, shifted in the first pass and where there is none."""
    size = len(gram)
    shift = 11 * size * (n + size + 1) * np.finfo(float).eps * np.trace(gram) * np.eye(size)
    if not first:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            shift = np.eye(size) * np.trace(gram) * size * 1e-14
    return np.linalg.cholesky(gram + shift).T


def fit(rows: DataFrame, components: int = 4, passes: int = 6) -> Whitening | None:
    """Learn from the distinct values of the only column, vectors of whole numbers of
    one length. None if they don't vary. Fewer components if they vary in fewer."""
    rows = write_and_read(rows.distinct(), "distinct-vectors")
    n, sums = _exact_sums(rows)
    size, mean, factors = len(sums), _mean(sums, n), []

    def gram(x: np.ndarray) -> np.ndarray:
        x = x - mean
        for factor in factors:
            x = _solved(x, factor)
        return x.T @ x

    for step in range(passes if n > 1 else 0):
        total = _totals(rows, gram, size * size).reshape(size, size)
        factors.append(_factor(total, n, step == 0))
        if step and np.abs(total - np.eye(size)).max() < 1e-9:
            break
    if not factors:
        return None
    whole = np.linalg.multi_dot([*factors[::-1], np.eye(size)])
    _, spread, axes = np.linalg.svd(whole)
    kept = min(components, int((spread > 1e-9 * spread[0]).sum()))
    variances = spread**2 / n
    model = Whitening(n, sums, axes[:kept].T, variances[:kept], variances[:kept] / variances.sum())
    after = _totals(rows, lambda x: model.apply(x).T @ model.apply(x), kept * kept).reshape(kept, kept)
    return Whitening(**{**vars(model), "identity_error": float(np.abs(after / n - np.eye(kept)).max())})


def _deviations(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact squared distances from the mean, times n squared; null beyond 64 bits."""
    widest = model.n * max(int(rows.max()), -int(rows.min())) + max(map(abs, model.sums))
    kind = np.int64 if rows.shape[1] * widest**2 < 1 << 63 else object
    apart = rows.astype(kind) * model.n - np.array(model.sums, kind)
    return [x if x < 1 << 63 else None for x in (apart * apart).sum(1).tolist()]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened `embedding` of each row of `vectors`: one row per `vec_id` and
    `component` (from 1), as `whitened`, with the fit's figures.

    Vectors that are null or hold null or non-finite entries are left out; shorter
    ones are filled with zeros. Entries count in steps of 1/256, and the
    components are those of the distinct vectors, so copies weigh nothing. `deviation`
    is n squared times a row's squared distance from the mean. Vectors that are all
    equal have no components, which gives an empty table."""
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.where(finite("embedding")).select(F.col("vec_id").cast("long"), quantised("embedding").alias("x"))
    rows = same_length(rows, "x")
    model = fit(rows.select("x"), components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def apply(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            found, count = model.apply(x), len(model.variances)
            whole = [pa.array(np.repeat(np.array(v), count)) for v in (batch.column(0).to_pylist(), _deviations(x, model))]
            whole = [v if v.type == pa.int64() else v.cast(pa.int64()) for v in whole]
            numbers, n = np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), np.full(len(x) * count, model.n)
            columns = [whole[0], numbers, n, whole[1], found.ravel(), np.tile(model.explained, len(x)), np.full(len(n), model.identity_error)]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], [x.split()[0] for x in schema.split(", ")])

    return rows.mapInArrow(apply, schema)
