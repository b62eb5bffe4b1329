"""Nearest vectors by cosine, found through binary codes in many small indexes.

Learned rotations turn a vector into bits that tend to agree for near vectors.
Codes are cut into substrings of eight bits, each with its own index. If two codes
differ in at most r bits, some substring differs in at most r / substrings, so
probing all values that near finds every code within r. Those within r are
ranked by their exact cosine. The radius is learned too: nearly all true
neighbours in a sample lie within it.

Queries and rows meet in blocks of bounded size, so no task holds all of either.
Where vectors have no close neighbours, a tenth of all codes may lie within the
radius. They are found and ranked inside a block and never leave it; only each
block's `k` best do. The rows are shuffled once per block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellshare.llm.vectors import matrix

_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCodes:
    """rotations: dimension x bits; radius: bits in which neighbours may differ."""

    rotations: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Rows of bytes, one per substring."""
        return np.packbits(unit @ self.rotations > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn(sample: np.ndarray, rotations: int = 2, rounds: int = 30, neighbours: int = 5, share: float = 0.98, seed: int = 5) -> BinaryCodes:
    """Rotations that lose least when vectors are rounded to signs, and the radius
    that holds `share` of the sample's `neighbours` nearest."""
    unit, rng, found = _unit(sample), np.random.default_rng(seed), []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(unit.shape[1], unit.shape[1])))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(unit.T @ np.sign(unit @ turn))
            turn = left @ right
        found.append(turn)
    turns = np.concatenate(found, 1)
    turns = np.pad(turns, ((0, 0), (0, -turns.shape[1] % 8)))
    codes = BinaryCodes(turns, 0).encode(unit)
    queries = np.arange(min(len(unit), 500))
    near = unit[queries] @ unit.T
    near[queries, queries] = -2
    nearest = np.argsort(-near, axis=1)[:, : min(neighbours, len(unit) - 1)]
    apart = _BITS[codes[queries][:, None] ^ codes[nearest]].sum(2)
    return BinaryCodes(turns, int(np.quantile(apart, share)) if apart.size else turns.shape[1])


class SubstringIndexes:
    """Rows of codes, listed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(x, kind="stable") for x in codes.T]
        self.bounds = [np.searchsorted(x[rows], np.arange(257)) for x, rows in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from `code` in at most `radius` bits."""
        found = np.zeros(len(self.codes), bool)
        masks = np.flatnonzero(_BITS <= radius // len(code))
        for value, rows, bounds in zip(code, self.rows, self.bounds, strict=True):
            for near in (masks ^ value).tolist():
                found[rows[bounds[near] : bounds[near + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_BITS[self.codes[rows] ^ code].sum(1, dtype=np.int64) <= radius]


def usable(vector: str) -> Column:
    """Whether a vector is not null, not zero and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, sample_rows: int = 8192, block_rows: int = 16_384, query_rows: int = 8192
) -> DataFrame:
    """The `k` nearest found for each query, fewer only if there are fewer vectors.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, `rank` (from 1),
    `vec_id` and `score`, the cosine in double precision; ties go to the smaller id.
    A row with the query's own id is no result. Null ids, vectors that are not
    `usable`, and those of another length than most take no part. Codes are learned
    from at most `sample_rows` rows, chosen by a hash of the id; all rows are indexed."""
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    asked = queries.where(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    schema = "query_id long, vec_id long, score double"
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = sizes
    rows, asked = rows.where(F.size("embedding") == size), asked.where(F.size("embedding") == size)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    model = learn(np.array(sample.column(0).to_pylist(), float))

    parts, query_parts = -(-count // block_rows), max(1, -(-asked.count() // query_rows))
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", part(parts).alias("part"), every(query_parts).alias("query_part"))
    asked = asked.select("*", part(query_parts).alias("query_part"), every(parts).alias("part"))

    def search(one: pa.Table, other: pa.Table) -> pa.Table:
        ids, query_ids = other.column("vec_id").to_numpy(), one.column("vec_id").to_numpy()
        found: list[tuple] = []
        if len(ids) and len(query_ids):
            data, query = (matrix(x.column("embedding")).astype(float) for x in (other, one))
            norms, query_norms = np.linalg.norm(data, axis=1), np.linalg.norm(query, axis=1)
            indexes, codes = SubstringIndexes(model.encode(data / norms[:, None])), model.encode(query / query_norms[:, None])
            for query_id, vector, norm, code in zip(query_ids, query, query_norms, codes, strict=True):
                radius, own = model.radius, (ids == query_id).sum()
                while len(near := indexes.within(code, radius)) < min(k + own, len(ids)):
                    radius += len(code)
                near = near[ids[near] != query_id]
                score = (data[near] * vector).sum(1) / (norms[near] * norm)
                best = np.lexsort((ids[near], -score))[:k]
                found += zip([query_id] * len(best), ids[near][best], score[best], strict=True)
        columns = list(zip(*found, strict=True)) or [[]] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    keys = ["part", "query_part"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
