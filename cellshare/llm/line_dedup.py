"""Remove lines that many documents share, by look-ups in hashed arrays.

The distinct lines that enough documents hold are numbered without gaps by
minimal perfect hashes, one per shard of lines. A shard is then a few plain
arrays: a fingerprint, the number of documents and the largest document id per
line, without any key. Documents send the hashes of their lines to the shards
and look them up; lines are never joined to lines.

A shard goes to `copies` tasks, each with its part of the documents, because a
line that a third of all documents hold sends them all to one shard.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.llm.columns import put_back, set_aside
from cellshare.llm.text_arrays import SPACES, mix, pieces
from cellshare.sources.sinks import write_and_read

LINES_PER_SHARD = 1 << 17
_PAIR = "first long, second long, doc_id long"


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 16-byte hash of each line's key: the line without outer ASCII spaces and
    with A-Z in lower case. None for keys of fewer than `min_chars` code points."""
    out: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip(SPACES)
        if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
            out.append(None)
        else:
            out.append(hashlib.blake2b(key.lower(), digest_size=16).digest())
    return out


def _distinct(text: bytes, min_chars: int) -> bytes:
    return b"".join(sorted({x for x in line_hashes(text, min_chars) if x}))


@dataclass(frozen=True)
class PerfectHash:
    """Numbers n known keys, rows of two 64-bit halves, from 0 to n - 1.

    Each level is a bit array in which a key has one place; keys alone in their
    place stop there, the rest go on. A key's number is the count of bits before
    its own. `sizes` are the levels' lengths, `bits` all levels in a row."""

    sizes: np.ndarray
    bits: np.ndarray

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # Both halves count anew in each level, so keys that share one half part soon.
        salted = mix(keys[:, 0] + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        return (mix(salted + keys[:, 1]) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct keys."""
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            place = cls._place(keys, len(sizes), size)
            bits = np.bincount(place, minlength=size) == 1
            keys = keys[~bits[place]]
            sizes.append(size)
            levels.append(bits)
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number or -1 for an unknown key."""
        before, out, at = np.cumsum(self.bits) - 1, np.full(len(keys), -1), 0
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            place = self._place(keys[open_], level, size) + at
            found = self.bits[place]
            out[open_[found]] = before[place[found]]
            open_, at = open_[~found], at + size
        return out


def _shard_arrays(table: pa.Table) -> pa.Table:
    """One row of arrays for a shard of lines."""
    column = lambda name: table.column(name).to_numpy()
    keys = np.stack([column(x).astype(np.int64) for x in ("first", "second")], 1).view(np.uint64)
    numbering = PerfectHash.build(keys)
    order = np.argsort(numbering.numbers(keys))
    data = {
        "shard": table.column("shard")[:1],
        "sizes": pa.array([numbering.sizes.tobytes()]),
        "bits": pa.array([np.packbits(numbering.bits).tobytes()]),
        "fingerprints": pa.array([column("second").astype(np.int64)[order].tobytes()]),
        "documents": pa.array([column("documents").astype(np.int64)[order].tobytes()]),
        "last_id": pa.array([column("last_id").astype(np.int64)[order].tobytes()]),
    }
    return pa.table(data)


class LineIndex:
    """The arrays of one shard, ready for look-ups."""

    def __init__(self, row: dict):
        sizes = np.frombuffer(row["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        self.numbering = PerfectHash(sizes, bits)
        self.fingerprints, self.documents, self.last_id = (
            np.frombuffer(row[x], np.int64) for x in ("fingerprints", "documents", "last_id")
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and largest id for rows of two hash halves; 0 where unknown."""
        at = self.numbering.numbers(hashes.view(np.uint64))
        known = (at >= 0) & (self.fingerprints[at] == hashes[:, 1])
        return np.where(known, self.documents[at], 0), np.where(known, self.last_id[at], 0)


def common_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hashes of lines that at least `min_docs` rows hold, with their number and
    the largest `doc_id` among them."""

    def hashes(batches):
        for batch in batches:
            for start, _, texts in pieces(batch.column(1)):
                found = [_distinct(x, min_chars) for x in texts]
                pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
                ids = np.repeat(batch.column(0).slice(start, len(texts)).to_numpy(), [len(x) // 16 for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[:, 0], pairs[:, 1], ids)], ["first", "second", "doc_id"])

    return (
        docs.mapInArrow(hashes, _PAIR)
        .groupBy("first", "second")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
        .where(F.col("documents") >= min_docs)
    )


def _lines_to_drop(docs: DataFrame, lines: DataFrame, min_chars: int, copies: int) -> DataFrame:
    """`doc_id` and the hashes of its lines that go, from look-ups in every shard."""
    shards = max(1, -(-lines.count() // LINES_PER_SHARD))
    arrays = (
        lines.withColumn("shard", F.pmod("first", F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(_shard_arrays, "shard int, sizes binary, bits binary, fingerprints binary, documents binary, last_id binary")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        .withColumns({"doc_id": F.lit(None).cast("long"), "hashes": F.lit(None).cast("binary")})
    )

    def probes(batches):
        for batch in batches:
            for start, _, texts in pieces(batch.column(1)):
                out = []
                for doc_id, text in zip(batch.column(0).slice(start, len(texts)).to_pylist(), texts, strict=True):
                    pairs = np.frombuffer(_distinct(text, min_chars), np.int64).reshape(-1, 2)
                    shard = np.mod(pairs[:, 0], shards)
                    out += [(int(s), doc_id, pairs[shard == s].tobytes()) for s in np.unique(shard)]
                columns = list(zip(*out, strict=True)) or [[], [], []]
                kinds = (pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["shard", "doc_id", "hashes"]
                )

    def look_ups(batches):
        index = None
        for batch in batches:
            ids, dropped = [], []
            for row in batch.to_pylist():
                if row["doc_id"] is None:
                    index = (row["shard"], LineIndex(row))
                elif index and index[0] == row["shard"]:
                    hashes = np.frombuffer(row["hashes"], np.int64).reshape(-1, 2)
                    documents, last_id = index[1].look_up(hashes)
                    gone = hashes[(documents > 0) & (last_id != row["doc_id"])]
                    if len(gone):
                        ids.append(row["doc_id"])
                        dropped.append(gone.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(dropped, pa.binary())], ["doc_id", "hashes"])

    copy = F.pmod(F.xxhash64("doc_id"), F.lit(copies)).cast("int")
    met = arrays.unionByName(
        docs.mapInArrow(probes, "shard int, doc_id long, hashes binary").withColumn("copy", copy), allowMissingColumns=True
    )
    # An index row has no doc_id, so it comes before the documents of its shard.
    return (
        met.repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("doc_id").asc_nulls_first())
        .mapInArrow(look_ups, "doc_id long, hashes binary")
        .groupBy("doc_id")
        .agg(F.collect_list("hashes").alias("hashes"))
    )


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, copies: int = 32) -> DataFrame:
    """All rows of `docs` with the text's common lines removed.

    A line common to `min_docs` rows or more stays only in the row with the
    largest `doc_id` that holds it (in all rows of that id, should ids repeat).
    `text` is replaced; `n_lines` (before) and `n_dropped` are added and replace
    columns of the same names. A null or empty text is one empty line and becomes
    an empty text. Rows with a null `doc_id` keep their lines and are not counted."""
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    lines = write_and_read(common_lines(known, min_chars, min_docs), "common-lines")
    drops = _lines_to_drop(known, lines, min_chars, copies).withColumnRenamed("doc_id", "_id")

    @F.arrow_udf("text string, dropped long")
    def without(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for text, gone in zip(texts.cast(pa.binary()).to_pylist(), hashes.to_pylist(), strict=True):
            if gone is None:
                kept.append(None)
                dropped.append(0)
                continue
            joined = b"".join(gone)
            out = {joined[i : i + 16] for i in range(0, len(joined), 16)}
            lines = (text or b"").split(b"\n")
            stay = [x for x, h in zip(lines, line_hashes(text or b"", min_chars), strict=True) if h not in out]
            kept.append(b"\n".join(stay))
            dropped.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["text", "dropped"])

    met = set_aside(docs, "doc_id", "text").join(drops, F.col("doc_id") == F.col("_id"), "left")
    met = met.withColumn("_kept", without(F.when(F.col("hashes").isNotNull(), F.col("text")), F.col("hashes")))
    text = F.coalesce("text", F.lit(""))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return put_back(met, docs, text=F.coalesce("_kept.text", text), n_lines=lines.cast("long"), n_dropped="_kept.dropped")
