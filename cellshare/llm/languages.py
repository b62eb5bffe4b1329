"""Language of documents by prediction by partial matching.

For each language a tree of byte contexts says how often each byte followed the
last bytes. A byte that a context never saw costs an escape, and the next
shorter context is asked, down to all 256 bytes alike. With frozen counts, the
cost of a byte depends on it and the bytes before it only, so the costs of all
known n-grams are tables, and a text's code length is a sum of look-ups. The
language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.llm.text_arrays import pieces

UNDETERMINED = "und"
ORDER = 3

# One symbol for all bytes that are no letters; capitals count as small letters.
_SYMBOL = np.arange(256, dtype=np.uint8)
_SYMBOL[65:91] += 32
_SYMBOL[[i for i in range(128) if not (97 <= i < 123 or 65 <= i < 91)]] = 32


def _letters(text: bytes) -> np.ndarray:
    """The text's symbols, with runs of non-letters as one and one at each end."""
    x = _SYMBOL[np.frombuffer(b" " + text + b" ", np.uint8)]
    return x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]


def _grams(x: np.ndarray, n: int) -> np.ndarray:
    """The n bytes that end at each position (from the second on) as one number.

    Bytes before the start are zero, which no text has as a symbol."""
    x = np.concatenate((np.zeros(n - 1, np.uint8), x)).astype(np.uint32)
    out = np.zeros(len(x) - n + 1, np.uint32)
    for i in range(n):
        out = out << np.uint32(8) | x[i : len(x) - n + 1 + i]
    return out[1:]


@dataclass(frozen=True)
class PartialMatching:
    """languages; for each n, known n-grams in order and their cost in nats by
    language; `unseen` is the cost of a byte no context knows."""

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    unseen: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Nats that each language's tree needs for the text."""
        x = _letters(text)
        total = np.zeros(len(self.languages))
        for at in range(0, max(len(x) - 1, 0), 1 << 20):
            total += self._cost(x[max(at - ORDER, 0) : at + (1 << 20) + 1], min(at, ORDER))
        return total

    def _cost(self, x: np.ndarray, skip: int) -> np.ndarray:
        found, times = np.unique(_grams(x, ORDER + 1)[skip:], return_counts=True)
        total = np.zeros(len(self.languages))
        for n in range(ORDER + 1, 0, -1):
            known, costs = self.grams[n - 1], self.costs[n - 1]
            key = found & np.uint32((1 << 8 * n) - 1)
            at = np.minimum(np.searchsorted(known, key), len(known) - 1)
            hit = known[at] == key
            total += times[hit] @ costs[at[hit]]
            found, times = found[~hit], times[~hit]
        return total + times.sum() * self.unseen

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and its share of the likelihood per letter among all languages
        (1 / number of languages: no preference; near 1: clear)."""
        if not text or not self.languages or len(x := _letters(text)) < 3:
            return UNDETERMINED, 0.0
        costs = self.code_lengths(text) / (len(x) - 1)
        shares = np.exp(4 * (costs.min() - costs))
        return self.languages[int(costs.argmin())], float(1 / shares.sum())


def from_counts(languages: list[str], counts: list[dict[int, np.ndarray]]) -> PartialMatching:
    """The model from counts[n - 1]: n-gram -> times in each language.

    A context seen t times with d different bytes gives its escape d / (t + d)."""
    if not languages:
        return PartialMatching([], [], [], np.zeros(0))
    grams, costs, width = [], [], len(languages)
    escape_of, shorter = {}, np.full((1, width), np.log(256.0))
    for n, table in enumerate(counts, 1):
        keys = np.array(sorted(table), np.uint32)
        times = np.array([table[k] for k in keys.tolist()], float).reshape(-1, width)
        contexts, context = np.unique(keys >> np.uint32(8), return_inverse=True)
        seen, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(seen, context, times)
        np.add.at(kinds, context, times > 0)
        escape = np.where(seen > 0, np.log(np.maximum(seen + kinds, 1)) - np.log(np.maximum(kinds, 1)), 0)
        if n > 1:
            known = grams[-1]
            at = np.searchsorted(known, keys & np.uint32((1 << 8 * (n - 1)) - 1))
            shorter = costs[-1][at]
        own = np.log(np.maximum(seen + kinds, 1))[context] - np.log(np.maximum(times, 1))
        grams.append(keys)
        costs.append(np.where(times > 0, own, escape[context] + shorter))
        escape_of[n] = escape
    return PartialMatching(languages, grams, costs, np.log(256.0) + (escape_of[1][0] if len(grams[0]) else np.zeros(width)))


def fit(docs: DataFrame, max_docs: int = 4000) -> PartialMatching:
    """Learn from `text` and `lang` of about `max_docs` documents, as many of each
    language (at least 20, or all it has), chosen by a hash; rows with a null in
    either take no part. Contexts are counted in tasks and summed by Spark; the
    driver gets one row per language and n-gram."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", "doc_id")
    sizes = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    each = max(max_docs / max(len(sizes), 1), 20)
    limits = [F.lit(int(min(1.0, each / n) * (1 << 20)) + 1) for n in sizes.values()]
    limit = F.map_from_arrays(F.array(*map(F.lit, sizes)).cast("array<string>"), F.array(*limits).cast("array<int>"))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit[F.col("lang")])

    def grams(batches):
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for start, _, texts in pieces(batch.column(0)):
                for i, text in enumerate(texts, start):
                    for n in range(1, ORDER + 2):
                        found, times = np.unique(_grams(_letters(text), n), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([languages[i]] * len(found), pa.string()), pa.array(np.full(len(found), n), pa.int32()),
                             pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                            ["lang", "n", "gram", "times"],
                        )

    counted = (
        known.select("text", "lang")
        .mapInArrow(grams, "lang string, n int, gram long, times long")
        .groupBy("lang", "n", "gram")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    tables: list[dict[int, np.ndarray]] = [{} for _ in range(ORDER + 1)]
    for lang, n, gram, times in counted.itertuples(index=False):
        tables[n - 1].setdefault(gram, np.zeros(len(languages)))[languages.index(lang)] = times
    return from_counts(languages, tables)


def with_language(docs: DataFrame, model: PartialMatching, text: str = "text", name: str = "language") -> DataFrame:
    """Add a struct of `lang` and `score` (0 to 1) to each row; `und` with score 0
    for a null text or one without a letter of any script."""

    @F.arrow_udf("lang string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        found = [model.predict(x) for _, _, values in pieces(texts) for x in values]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    # Bytes don't tell letters from dashes, signs and emoji beyond ASCII.
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return docs.withColumn(name, languages(lettered))
