"""Quality of documents by regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics (lengths, character classes,
repetition). Both classes get a mean and a covariance from all labelled rows,
summed where the rows are; only these sums reach the driver. Covariances are
shrunk towards their pool and its diagonal, and their Cholesky factors are kept,
so a score is the difference of two Mahalanobis log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellshare.llm.text_arrays import Words, per_text

# Classes of bytes; every other byte belongs to none of them.
_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "line": b"\n",
    "stop": b".,;:?",
    "mark": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@\\^_`{}~",
    "other": bytes(range(128, 256)),
}
_CLASS = np.zeros(256, np.int64)
for _i, _members in enumerate(_CLASSES.values(), 1):
    _CLASS[np.frombuffer(_members, np.uint8)] = _i
STATISTICS = 13


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of STATISTICS numbers per text; all finite, also for empty texts."""
    kinds = len(_CLASSES) + 1
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.bincount(np.repeat(np.arange(len(texts)) * kinds, lengths) + _CLASS[data], minlength=len(texts) * kinds)
    n = dict(zip(["rest", *_CLASSES], counts.reshape(len(texts), kinds).T.astype(float), strict=True))
    words = Words(texts)
    total = words.counts.astype(float)
    text = np.repeat(np.arange(len(texts)), words.counts)
    order = np.lexsort((words.hashes, text))
    first = np.ones(len(order), bool)
    first[1:] = (text[order][1:] != text[order][:-1]) | (words.hashes[order][1:] != words.hashes[order][:-1])
    distinct = np.bincount(text[order][first], minlength=len(texts))
    same = np.zeros(len(order), bool)
    same[1:] = (text[1:] == text[:-1]) & (words.hashes[1:] == words.hashes[:-1])
    repeats = np.bincount(text[same], minlength=len(texts))
    letters = n["lower"] + n["upper"] + n["other"]
    per_word = lambda x: np.sqrt(x / (total + 1))
    columns = [
        np.log1p(total),
        np.log((lengths + 5) / (total + 1)),
        np.log1p(distinct) / np.log1p(total + 1),
        per_word(repeats),
        np.sqrt(n["upper"] / (letters + 1)),
        np.sqrt(n["other"] / (letters + 1)),
        *(per_word(n[x]) for x in ("digit", "stop", "mark", "bar", "symbol")),
        np.log1p(total / (n["line"] + 1)),
        np.log((distinct + 1) / (total + 1)),
    ]
    return np.stack(columns, 1)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """odds: log of the classes' odds; means and inverse Cholesky factors by class."""

    odds: float
    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics.

        The densities of a text of n words count n / (n + 10): a few words say little."""
        density = [
            -(((rows - m) @ f.T) ** 2).sum(1) / 2 - d / 2
            for m, f, d in zip(self.means, self.factors, self.log_determinants, strict=True)
        ]
        words = np.expm1(rows[:, 0])
        return 1 / (1 + np.exp(-np.clip(self.odds + (density[1] - density[0]) * words / (words + 10), -30, 30)))


def from_sums(counts, sums, squares, pool: float = 0.1, diagonal: float = 0.05) -> QuadraticDiscriminant:
    """The discriminant from each class's row count, sum and sum of outer products.

    `pool` is the share of the pooled covariance in each class's own, `diagonal`
    then the share of its diagonal. A class without rows gets the other's mean."""
    counts, sums, squares = (np.asarray(x, float) for x in (counts, sums, squares))
    whole = max(counts.sum(), 1)
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], sums.sum(0) / whole)
    scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / whole + 1e-6 * np.eye(sums.shape[1])
    factors, determinants = [], []
    for n, s in zip(counts, scatter, strict=True):
        own = (1 - pool) * s / max(n, 1) + pool * pooled if n else pooled
        own = (1 - diagonal) * own + diagonal * np.diag(np.diag(own))
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        determinants.append(2 * np.log(np.diag(lower)).sum())
    return QuadraticDiscriminant(
        float(np.log((counts[1] + 1) / (counts[0] + 1))), means, np.array(factors), np.array(determinants)
    )


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add the statistics of each text as an array; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def rows(texts: pa.Array) -> pa.Array:
        return per_text(lambda x: list(statistics(x)), texts, pa.list_(pa.float64()))

    return docs.withColumn(name, rows(F.col(text)))


def fit(measured: DataFrame, labels: DataFrame, label: str, **options) -> QuadraticDiscriminant:
    """Learn `label` (0 or 1) from all labelled rows of a table with `doc_id` and
    `statistics`. Null ids or labels take no part."""
    size = STATISTICS
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))

    def sums(batches):
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, size)
            for k in (0, 1):
                own = x[batch.column(0).to_numpy() == k]
                total[k] += np.concatenate(([len(own)], own.sum(0), (own.T @ own).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(total))], ["label", "sums"])

    parts = measured.join(known, "doc_id").select("label", "statistics").mapInArrow(sums, "label int, sums array<double>")
    numbers = parts.groupBy("label").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(1 + size + size * size)])
    total = np.zeros((2, 1 + size + size * size))
    for row in numbers.collect():
        total[row[0]] = row[1:]
    return from_sums(total[:, 0], total[:, 1 : 1 + size], total[:, 1 + size :].reshape(2, size, size), **options)


def score(statistics: str, model: QuadraticDiscriminant) -> Column:
    """Probability (0 to 1) that a document with these statistics is of good quality."""

    @F.arrow_udf("double")
    def scores(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array(rows.to_pylist(), float).reshape(-1, STATISTICS)))

    return scores(F.col(statistics))
