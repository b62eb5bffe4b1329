"""Groups of vectors that nearly point the same way, found by random projections.

Unit vectors are projected on random directions and the line is cut into equal steps.
Vectors a short distance apart tend to fall into the same step in all directions of a
table, which is their bucket. There are enough tables for a pair at the least
similarity to meet in one of them, but for a share `miss`, and enough directions in
each for unrelated vectors to meet rarely.

Equal vectors are one entry. Entries in a bucket are compared by their exact cosine.
Groups of very near vectors fill the same bucket in many tables; it is compared
only once. A large bucket is cut into blocks, and each pair of blocks is a task
of bounded size. Tasks return counts and a tree of links, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.llm.columns import broadcast_if_small, keys_met_again
from cellshare.llm.components import connected_components
from cellshare.llm.nearest_vectors import usable
from cellshare.llm.text_arrays import mix
from cellshare.llm.vectors import matrix, same_length, whole_groups
from cellshare.sources.sinks import write_and_read

_TABLE_BITS = 56


def _same_step(distance: float, step: float) -> float:
    """How often two points so far apart fall into one step of a random direction."""
    t = step / distance
    return erf(t / sqrt(2)) - 2 / (sqrt(2 * pi) * t) * (1 - exp(-t * t / 2))


@dataclass(frozen=True)
class Projections:
    """Random directions for `tables` of `width` each, in steps of length `step`."""

    tables: int
    width: int
    step: float = 2.0
    seed: int = 23

    @classmethod
    def enough(cls, rows: int, cosine: float, miss: float = 1e-3, step: float = 2.0) -> Projections:
        """For so many rows: unrelated vectors (at right angles) meet about once a table."""
        near, far = _same_step(sqrt(2 - 2 * cosine), step), _same_step(sqrt(2), step)
        width = max(1, ceil(log(max(rows, 2)) / -log(far)))
        return cls(max(1, ceil(log(miss) / log(1 - near**width))), width, step)

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """rows x tables: bucket numbers, with the table in the highest bits."""
        rng = np.random.default_rng(self.seed)
        directions = rng.normal(size=(unit.shape[1], self.tables * self.width))
        steps = np.floor(unit @ directions / self.step + rng.random(self.tables * self.width)).astype(np.int64).view(np.uint64)
        out = np.zeros((len(unit), self.tables), np.uint64)
        for i in range(self.width):
            out = mix(out + steps[:, i :: self.width] + np.uint64(i + 1))
        table = np.arange(self.tables, dtype=np.uint64) << np.uint64(_TABLE_BITS)
        return (out >> np.uint64(64 - _TABLE_BITS) | table).view(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(float)
    wide /= np.abs(wide).max(1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _with_buckets(entries: DataFrame, projections: Projections) -> DataFrame:
    """Add `buckets`; the label is part of each, so only equal labels meet."""

    def rows(batches):
        for batch in batches:
            if len(batch):
                found = projections.buckets(_unit(matrix(batch.column(2))))
                label = mix(batch.column(1).to_numpy().view(np.uint64))[:, None] >> np.uint64(64 - _TABLE_BITS)
                flat = pa.array((found ^ label.view(np.int64)).ravel())
                lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * projections.tables, flat)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["entry", "label", "embedding", "copies", "buckets"])

    chosen = entries.select("entry", "label", "embedding", "copies")
    kind = entries.schema["embedding"].dataType.simpleString()
    return chosen.mapInArrow(rows, f"entry long, label long, embedding {kind}, copies long, buckets array<long>")


def _cells(entries: DataFrame, block: int) -> DataFrame:
    """Each entry once for every pair of blocks it must be compared in: `cell`, the
    `table` of its bucket and the entry's own block (`part`)."""
    every = entries.select("entry", F.explode("buckets").alias("bucket"))
    members = every.join(keys_met_again(every, "bucket", "_bucket"), F.col("bucket") == F.col("_bucket")).select("entry", "bucket", "times")
    members = write_and_read(members, "bucket-members")
    # The same members in several tables: the first table's bucket stands for all.
    same = members.groupBy("bucket").agg(F.max("times").alias("times"), F.bit_xor(F.xxhash64("entry")).alias("who"), F.min("entry").alias("least"))
    table = F.shiftright("bucket", _TABLE_BITS)
    first = same.groupBy("times", "who", "least").agg(F.min(F.struct(table.alias("table"), "bucket")).alias("first"))
    first = first.select(F.col("first.bucket").alias("_bucket"))
    parts = F.ceil(F.col("times") / block)
    kept = members.join(first, F.col("bucket") == F.col("_bucket"), "left_semi")
    kept = kept.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("entry", F.lit(3)), "parts"))
    kept = kept.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    cell = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    return kept.select(F.col("entry").alias("_entry"), cell.alias("cell"), table.cast("int").alias("table"), "part", (F.col("part") != F.col("other")).alias("mixed"))


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links a-b lead to, for each of `size` rows."""
    root = np.arange(size)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _links_in(group: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows a, b of linked entries in cells, each pair in the first table that it shares."""
    cell, table, part, mixed = (group.column(x).to_numpy() for x in ("cell", "table", "part", "mixed"))
    unit, buckets = _unit(matrix(group.column("embedding"))), matrix(group.column("buckets"))
    before = np.arange(buckets.shape[1]) < table[:, None]
    ones, others, apart = [], [], 1
    while len(a := np.flatnonzero(cell[apart:] == cell[:-apart])):
        b = a + apart
        a, b = (x[~mixed[a] | (part[a] != part[b])] for x in (a, b))
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
        a, b = a[near], b[near]
        new = ~((buckets[a] == buckets[b]) & before[a]).any(1)
        ones.append(a[new])
        others.append(b[new])
        apart += 1
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ones, others))


def _links(cells: DataFrame, least: float) -> DataFrame:
    """For entries with links in a cell: their number, copies counted, and `root`,
    an entry that the links lead to."""

    def rows(batches):
        for group in whole_groups(batches, "cell"):
            a, b = _links_in(group, least)
            entry, copies = group.column("entry").to_numpy(), group.column("copies").to_numpy()
            links = np.zeros(len(entry), np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            some, root = np.flatnonzero(links), _roots(len(entry), a, b)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (entry[some], entry[root[some]], links[some])], ["entry", "root", "links"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(rows, "entry long, root long, links long")


def near_vectors(vectors: DataFrame, cosine: float = 0.98, miss: float = 1e-3, block: int = 1024) -> DataFrame:
    """One row per row of `vectors` (`vec_id`, `embedding`, `label`): `vec_id`, `n_links`
    (other rows linked directly) and `component_id`, the smallest id links lead to.

    Rows are linked if their labels are equal and their cosine, in double precision, is
    at least `cosine`. Of the links at just that cosine about a share `miss` is not
    found; nearer ones are missed less. Nulls in any column, zero vectors and
    those with null or non-finite entries have no links and their own id. Shorter
    vectors are filled with zeros. Repeated rows count as rows of their own."""
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    marks = [F.when(known, F.xxhash64("label", "embedding", F.lit(i))).alias(f"mark_{i}") for i in (1, 2)]
    entries = (
        same_length(rows.where(known).select("*", *marks), "embedding")
        .groupBy("mark_1", "mark_2")
        .agg(F.min("vec_id").alias("entry"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"))
    )
    entries = write_and_read(entries, "distinct-vectors")
    projections = Projections.enough(entries.count(), cosine, miss)
    indexed = write_and_read(_with_buckets(entries, projections), "vector-buckets")
    cells = _cells(indexed, block).join(indexed, F.col("_entry") == F.col("entry")).drop("_entry", "label")
    links = write_and_read(_links(cells, cosine), "vector-links")

    groups = connected_components(links.select("entry", "root"))
    counts = links.groupBy(F.col("entry").alias("_entry")).agg(F.sum("links").alias("links"))
    found = (
        entries.join(counts, F.col("entry") == F.col("_entry"), "left")
        .join(groups, F.col("entry") == F.col("node"), "left")
        .where("copies > 1 or links is not null")
        .select(
            F.col("mark_1").alias("_1"), F.col("mark_2").alias("_2"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "entry").alias("component"),
        )
    )
    found = broadcast_if_small(write_and_read(found, "linked-vectors"))
    return (
        rows.select("vec_id", *marks)
        .join(found, (F.col("mark_1") == F.col("_1")) & (F.col("mark_2") == F.col("_2")), "left")
        .select("vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
