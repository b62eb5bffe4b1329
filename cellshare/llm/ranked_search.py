"""Rank all documents for each of many short texts, in one pass over the documents.

The search runs in reverse: the items are indexed, and the documents are the
queries. Each task holds the items' inverted index, counts the indexed terms of its
documents and keeps the best few documents of every item in a heap of fixed size. The
tasks' heaps are then merged. Items come in blocks, so the index has a bounded size.

Scores are BM25 in whole numbers, so they don't depend on the order of adding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellshare.llm.text_arrays import Words, pieces
from cellshare.sources.sinks import write_and_read

# Terms are runs of digits, letters A to Z and bytes of characters beyond ASCII.
_TERMS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()
_EXPANDED = 1 << 20


def terms(texts: list[bytes]) -> Words:
    return Words([x.translate(_TERMS) for x in texts])


@dataclass
class ItemIndex:
    """terms: hashes in order; those of term i are in items[bounds[i]:bounds[i + 1]],
    with how often each item repeats it in `times`; ids: of the items."""

    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    times: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ItemIndex:
        """From one row per `item_id` and `term`, with `times`."""
        ids, items = np.unique(rows.column("item_id").to_numpy(), return_inverse=True)
        found = rows.column("term").to_numpy().view(np.uint64)
        order = np.argsort(found, kind="stable")
        known, starts = np.unique(found[order], return_index=True)
        return cls(known, np.append(starts, len(order)), items[order], rows.column("times").to_numpy()[order], ids)

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences for every indexed term of the texts."""
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[place] == words.hashes
        text = np.repeat(np.arange(len(words.counts)), words.counts)[known]
        pairs, times = np.unique(text * len(self.terms) + place[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), times


@dataclass
class Corpus:
    """documents: those with a term; length: terms of all, with repeats; weights:
    of each indexed term."""

    documents: int
    length: int
    weights: np.ndarray

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """How a text's length counts: 100 for one of average length."""
        return np.array([25 + 75 * n * self.documents // self.length for n in lengths.tolist()], np.int64)


def _item_terms(items: DataFrame) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for start, end, texts in pieces(batch.column(1)):
                words = terms(texts)
                ids = np.repeat(batch.column(0).slice(start, end - start).to_numpy(), words.counts)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    known = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    return known.mapInArrow(rows, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("times"))


def _corpus(docs: DataFrame, index) -> Corpus:
    """Statistics of the whole corpus for the indexed terms."""

    def partial(batches):
        known = index.value
        found, documents, length = np.zeros(len(known.terms), np.int64), 0, 0
        for batch in batches:
            for _, _, texts in pieces(batch.column(1)):
                words = terms(texts)
                documents, length = documents + int((words.counts > 0).sum()), length + len(words.hashes)
                found += np.bincount(known.counts(words)[1], minlength=len(found))
        places = np.concatenate(([-2, -1], np.flatnonzero(found)))
        values = np.concatenate(([documents, length], found[found > 0]))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values)], ["place", "value"])

    sums = docs.mapInArrow(partial, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    values = dict(zip(sums.column("place").to_pylist(), sums.column("value").to_pylist(), strict=True))
    documents = values.get(-2, 0)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * values.get(i, 0) + 1))) for i in range(len(index.value.terms))]
    return Corpus(documents, values.get(-1, 0), np.array(weight, np.int64))


class Heaps:
    """The best `k` documents of each item: highest score, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """scores: documents x items."""
        row, item = np.nonzero(scores >= self.least)
        item, doc = np.concatenate((self.item, item)), np.concatenate((self.doc, docs[row]))
        score = np.concatenate((self.score, scores[row, item[len(self.item) :]]))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = order[place < self.k]
        self.item, self.doc, self.score = item[place < self.k], doc[best], score[best]
        full = place == self.k - 1
        self.least[item[full]] = score[order[full]]


def _add_scores(heaps: Heaps, index: ItemIndex, corpus: Corpus, words: Words, docs: np.ndarray) -> None:
    """Score texts in runs that meet about _EXPANDED postings and scores each."""
    text, term, times = index.counts(words)
    parts = corpus.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * corpus.norms(words.counts)[text]))
    postings = np.diff(index.bounds)[term]
    bounds = np.searchsorted(text, np.arange(len(docs) + 1))
    work = np.append(0, np.cumsum(postings))[bounds] + np.arange(len(docs) + 1) * len(index.ids)
    start = 0
    while start < len(docs):
        end = max(start + 1, int(np.searchsorted(work, work[start] + _EXPANDED, "right")) - 1)
        some = slice(bounds[start], bounds[end])
        count = postings[some]
        place = np.arange(count.sum()) + np.repeat(index.bounds[term[some]] - np.cumsum(count) + count, count)
        scores = np.zeros((end - start) * len(index.ids), np.int64)
        at = np.repeat(text[some] - start, count) * len(index.ids) + index.items[place]
        np.add.at(scores, at, np.repeat(parts[some], count) * index.times[place])
        heaps.add(scores.reshape(end - start, -1), docs[start:end])
        start = end


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1_000_000) -> DataFrame:
    """The `k` documents that match each item best: `item_id`, `rank` (from 1),
    `doc_id` and `score`, always above 0. Equal scores go by the smaller id.

    docs: `doc_id`, `text`; items: `item_id`, `text`. Rows without an id are not
    ranked, but all texts count for the statistics. Equal rows of `items` are one item;
    an item with several texts has the terms of all. Items without terms that
    any document has give no rows. An index holds about `block_terms` terms of
    items at a time, and each block reads the documents anew."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = write_and_read(_item_terms(items), "item-terms")
    blocks = -(-known.count() // block_terms)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not len(rows):
            continue
        index = spark.sparkContext.broadcast(ItemIndex.of(rows))
        corpus = _corpus(docs, index)

        def search(batches, index=index, corpus=corpus):
            heaps = Heaps(len(index.value.ids), k)
            for batch in batches:
                for start, end, texts in pieces(batch.column(1)):
                    _add_scores(heaps, index.value, corpus, terms(texts), batch.column(0).slice(start, end - start).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(index.value.ids[heaps.item]), pa.array(heaps.doc), pa.array(heaps.score)], ["item_id", "doc_id", "score"]
            )

        found = found.union(docs.where("doc_id is not null").mapInArrow(search, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
