"""Toxicity of documents by a factorisation machine over hashed terms.

A term is a word in lower case without outer punctuation, or its first letters
(inflected and joined forms share them). The model scores the set of a text's
terms: a weight per term, and for every pair of terms the product of two
learned vectors. Pairs let harmless words count in the company of others, which
a sum of weights cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellshare.llm.text_arrays import Words, per_text, pieces

SLOT_BITS = 20
PREFIXES = (4, 5)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _term_sets(texts: list[bytes], selected: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text: text numbers and slots, in order.

    With `selected` (an index or -1 for every slot), only selected terms, as indexes."""
    words = Words([x.lower() for x in texts], PREFIXES, PUNCTUATION)
    text = np.repeat(np.arange(len(texts)), words.counts)
    keys = []
    for kind, hashes in enumerate((words.hashes, *words.prefix_hashes.values())):
        slots = ((hashes + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if selected is not None:
            slots = selected[slots]
        kept = slots >= 0
        keys.append(text[kept] << SLOT_BITS | slots[kept])
    found = np.unique(np.concatenate(keys))
    return found >> SLOT_BITS, found & ((1 << SLOT_BITS) - 1)


@dataclass(frozen=True)
class FactorisationMachine:
    """slots: the hashed terms that count; weights and vectors: one row for each."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, terms: np.ndarray) -> np.ndarray:
        """Log-odds for rows of 0/1 term indicators."""
        sums = terms @ self.vectors
        pairs = (sums**2).sum(1) - terms @ (self.vectors**2).sum(1)
        return self.bias + terms @ self.weights + pairs / 2

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the label for each text; an empty text gets the bias alone."""
        index = np.full(1 << SLOT_BITS, -1)
        index[self.slots] = np.arange(len(self.slots))
        text, term = _term_sets(texts, index)
        sums, linear = np.zeros((len(texts), self.vectors.shape[1])), np.zeros(len(texts))
        np.add.at(sums, text, self.vectors[term])
        np.add.at(linear, text, self.weights[term] - (self.vectors[term] ** 2).sum(1) / 2)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + (sums**2).sum(1) / 2, -30, 30)))


def _select(texts: list[np.ndarray], labels: np.ndarray, terms: int, least_z: float) -> np.ndarray:
    """The slots that tell most about the label: shares of texts that hold them
    differ between labels by at least `least_z` standard errors."""
    count, held = np.maximum(np.bincount(labels, minlength=2), 1), np.zeros((2, 1 << SLOT_BITS), np.int32)
    for slots, label in zip(texts, labels, strict=True):
        held[label, slots] += 1  # slots are distinct within a text
    positive, every = held[1], held.sum(0)
    share = every / len(labels)
    error = np.sqrt(np.maximum(share * (1 - share), 1 / len(labels) ** 2) * (1 / count[0] + 1 / count[1]))
    z = np.abs(positive / count[1] - (every - positive) / count[0]) / error
    best = np.argsort(-z, kind="stable")[:terms]
    return np.sort(best[z[best] >= least_z])


def train(
    texts: list[np.ndarray], labels: np.ndarray, terms: int = 4096, least_z: float = 5.0, rank: int = 8, epochs: int = 30,
    penalty: float = 1e-5, seed: int = 7,
) -> FactorisationMachine:
    """Fit the machine to term sets and 0/1 labels by mini-batch Adagrad."""
    labels = np.asarray(labels, np.int64)
    if not len(labels):
        return FactorisationMachine(np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, rank)))
    selected = _select(texts, labels, terms, least_z)
    index = np.full(1 << SLOT_BITS, -1)
    index[selected] = np.arange(len(selected))
    found = [at[at >= 0] for at in (index[x] for x in texts)]

    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    parts = [np.array([np.log(share / (1 - share))]), np.zeros(len(selected)), rng.normal(0, 0.02, (len(selected), rank))]
    squares = [np.full(x.shape, 1e-6) for x in parts]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            x = np.zeros((len(batch), len(selected)))
            for i, text in enumerate(batch):
                x[i, found[text]] = 1
            machine = FactorisationMachine(selected, parts[0][0], parts[1], parts[2])
            error = 1 / (1 + np.exp(-np.clip(machine.margins(x), -30, 30))) - labels[batch]
            sums = x @ parts[2]
            gradients = (
                np.array([error.mean()]),
                x.T @ error / len(batch) + penalty * parts[1],
                (x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * parts[2]) / len(batch) + penalty * parts[2],
            )
            for part, square, gradient in zip(parts, squares, gradients, strict=True):
                square += gradient**2
                part -= 0.2 * gradient / np.sqrt(square)
    return FactorisationMachine(selected, float(parts[0][0]), parts[1], parts[2])


def fit(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 12_000, **options) -> FactorisationMachine:
    """Learn `label` (0 or 1) of `labels` from the texts of `docs`.

    Both have `doc_id`. At most `max_rows` labelled rows are used, chosen by a
    hash of the id; only their distinct hashed terms reach the driver. Null ids
    or labels take no part. Without any labelled text the score is 0.5."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )

    def sets(batches):
        for batch in batches:
            for start, end, texts in pieces(batch.column(0)):
                text, slot = _term_sets(texts)
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                terms = [slot[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, end - start), pa.array(terms, pa.binary())], ["label", "terms"]
                )

    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = known.select("text", "label").mapInArrow(sets, "label int, terms binary").toArrow()
    # Tasks end in any order; the model must not depend on it.
    rows = rows.sort_by([("label", "ascending"), ("terms", "ascending")])
    return train([np.frombuffer(x.as_buffer(), np.int32) for x in rows["terms"]], rows["label"].to_numpy(), **options)


def score(text: str, machine: FactorisationMachine) -> Column:
    """Probability (0 to 1) that a text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return per_text(machine.score, texts, pa.float64())

    return scores(F.col(text))
