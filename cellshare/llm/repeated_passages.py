"""Remove word sequences that occur more than once anywhere in the documents.

Documents meet on anchors: hashes of short word runs, of which each window of
the least repeat length keeps the smallest (winnowing), so equal windows have
equal anchors. Around anchors found more than once, matches are extended both
ways, up to all windows that hold the anchor: places whose extended text agrees
meet under one hash. Extension thus costs one row per window, never one per
pair of places, even for a passage that half of all documents hold. Overlapping
repeated windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.llm.columns import keys_met_again, put_back, set_aside
from cellshare.llm.text_arrays import Words, mix, ngrams, pieces


def _sliding(least_or_most: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """The extreme value of every `width` neighbours, by doubling."""
    step = 1
    while 2 * step <= width:
        x = least_or_most(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return least_or_most(x[:-rest], x[rest:]) if rest else x


class _Windows:
    """Windows of `length` words in some texts: `text` (its number), `start` (word
    number in all texts together), `anchor`; `places` are the anchors' own places."""

    def __init__(self, texts: list[bytes], length: int, seed: int):
        self.words, self.length = Words(texts), length
        count = len(self.words.hashes) - length + 1
        self.text = self.start = self.places = np.zeros(0, np.int64)
        self.anchor = self.place_anchors = np.zeros(0, np.uint64)
        if count <= 0:
            return
        runs = ngrams(self.words.hashes, seed) | np.uint64(1)
        text = np.repeat(np.arange(len(texts)), self.words.counts)
        whole = text[:count] == text[length - 1 :]
        anchor = np.where(whole, _sliding(np.minimum, runs, length - seed + 1), 0)
        self.start = np.flatnonzero(whole)
        self.text, self.anchor = text[self.start], anchor[self.start]
        edge = np.zeros(length - seed, np.uint64)
        best = _sliding(np.maximum, np.concatenate((edge, anchor, edge)), length - seed + 1)
        self.places = np.flatnonzero(best == runs)
        self.place_anchors, self.place_texts = runs[self.places], text[self.places]

    def hashes(self) -> np.ndarray:
        return ngrams(self.words.hashes, self.length)[self.start] if len(self.start) else np.zeros(0, np.uint64)


def _among(texts: np.ndarray, values: np.ndarray, lists: list[bytes | None]) -> np.ndarray:
    """Whether each value is in its text's own list (of packed 64-bit values)."""
    wanted = np.frombuffer(b"".join(x or b"" for x in lists), np.uint64)
    owner = np.repeat(np.arange(len(lists)), [len(x or b"") // 8 for x in lists])
    key = lambda text, value: mix(value + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return np.isin(key(texts, values), key(owner, wanted))


def _met_more_than_once(places: DataFrame, key: str) -> DataFrame:
    """Per `doc_id`, the keys in its rows that have two rows or more overall."""
    again = keys_met_again(places, key, "_key").select("_key")
    return places.join(again, F.col(key) == F.col("_key")).groupBy("doc_id").agg(F.collect_list(key).alias("found"))


def _packed(lists: pa.Array) -> list[bytes | None]:
    """Lists of longs as bytes, null for a null list."""
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [None if not ok else values[a:b].tobytes() for ok, a, b in zip(lists.is_valid().to_pylist(), ends, ends[1:], strict=False)]


def _rows(doc_ids: pa.Array, texts: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), doc_ids.take(pa.array(texts))], ["key", "doc_id"])


def remove_repeats(docs: DataFrame, length: int = 35, seed: int = 12) -> DataFrame:
    """All rows of `docs` without the words that some repeated window covers.

    A window is `length` words in a row of one text; it is repeated if the same
    words start anywhere else, in the same text or another. Every place loses its
    words, judged on the texts as given. `text` becomes the kept words joined by
    one space; `n_words` (before) and `n_removed` are added and replace columns of
    the same names. A null text counts as empty. Rows with a null `doc_id` take no
    part in the search and lose nothing; rows that share an id count as one text
    each, so equal ones lose their windows."""
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")

    def anchors(batches):
        for batch in batches:
            for start, _, texts in pieces(batch.column(1)):
                found = _Windows(texts, length, seed)
                if len(found.places):
                    yield _rows(batch.column(0).slice(start, len(texts)), found.place_texts, found.place_anchors)

    def windows(batches):
        for batch in batches:
            for start, end, texts in pieces(batch.column(1)):
                found = _Windows(texts, length, seed)
                near = _among(found.text, found.anchor, _packed(batch.column(2).slice(start, end - start)))
                if near.any():
                    yield _rows(batch.column(0).slice(start, end - start), found.text[near], found.hashes()[near])

    seeds = _met_more_than_once(known.mapInArrow(anchors, "key long, doc_id long"), "key").withColumnRenamed("doc_id", "_id")
    # Both joins with the texts are alike, so Spark can shuffle the texts once for both.
    texts = set_aside(docs, "doc_id", "text")
    near = texts.join(seeds, F.col("doc_id") == F.col("_id"), "left").select(F.col("_id"), "text", "found")
    repeats = _met_more_than_once(near.mapInArrow(windows, "key long, doc_id long"), "key").withColumnRenamed("doc_id", "_id")

    @F.arrow_udf("text string, n_words long, n_removed long")
    def without(column: pa.Array, found: pa.Array) -> pa.Array:
        kept, before, removed = [], [], []
        for start, end, texts in pieces(column):
            lists = _packed(found.slice(start, end - start))
            some = [i for i, x in enumerate(lists) if x]
            at = _Windows([texts[i] for i in some], length, seed)
            starts = at.start[_among(at.text, at.hashes(), [lists[i] for i in some])]
            change = np.zeros(len(at.words.hashes) + 1, np.int64)
            change[starts] += 1
            np.add.at(change, starts + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            bounds = dict(zip(some, zip(at.words.offsets, at.words.offsets[1:], strict=False), strict=False))
            for i, text in enumerate(texts):
                words = text.split()
                before.append(len(words))
                if i in bounds:
                    words = [w for w, out in zip(words, gone[slice(*bounds[i])].tolist(), strict=True) if not out]
                kept.append(b" ".join(words))
                removed.append(before[-1] - len(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    met = texts.join(repeats, F.col("doc_id") == F.col("_id"), "left")
    met = met.withColumn("_kept", without("text", "found"))
    return put_back(met, docs, text="_kept.text", n_words="_kept.n_words", n_removed="_kept.n_removed")
