"""Find benchmark items that training documents repeat, also with words changed.

Documents and items meet on spaced seeds: hashes of a few words near each other, chosen
by a mask that ignores the words between them. A changed word spoils fewer overlapping
seeds of a spaced mask than of a plain run of as many words. So a mask can be found
that every copy with enough equal words leaves whole in some place, wherever the changed
ones are. A copy has several such places, and documents with fewer seeds in common with
an item are dropped at once. For each other hit, the item is laid over the document and
equal words are counted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellshare.llm.columns import broadcast_if_small
from cellshare.sources.sinks import write_and_read


def _words(text: Column) -> Column:
    """The text's runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _tokens(text: Column) -> Column:
    return F.transform(_words(text), lambda x: F.xxhash64(x))


def spaced_mask(length: int, changed: int, span: int = 8) -> tuple[tuple[int, ...], int]:
    """Places of a mask's words, and in how many places of a copy it stays whole at
    least, whichever `changed` of its `length` words are changed.

    Several seeds in common tell copies from chance better than one with a word more. So
    it is the mask with most words that leaves three places whole, if one of three
    words or more does, else the one with most words that leaves any. Masks ignore a
    word or more between their ends where the length allows it."""
    spoiled = np.array([sum(1 << i for i in x) for x in combinations(range(length), changed)], np.int64)
    found = []
    for ends in range(min(length, span)):
        for words in range(ends + 1):
            for between in combinations(range(1, ends), words):
                mask = tuple(sorted({0, *between, ends}))
                whole = [spoiled & sum(1 << i + at for i in mask) == 0 for at in range(length - ends)]
                least = int(np.sum(whole, axis=0).min())
                found.append((least > 0, len(mask) <= ends, least >= 3 and len(mask) >= 3, len(mask), least, -ends, mask))
    best = max(found)
    return best[-1], best[4]


def _with_seeds(rows: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """Replace `words` by one row per mask and word: `mask` (its number), the `seed`
    under it and the `place` of its first word."""

    def seed(number: int, mask: tuple[int, ...]) -> Column:
        words = [F.get("words", F.col("place") + i) for i in mask]
        return F.struct(F.lit(number).alias("mask"), F.when(words[-1].isNotNull(), F.xxhash64(*words)).alias("seed"))

    kept = [x for x in rows.columns if x != "words"]
    return (
        rows.select("*", F.posexplode("words").alias("place", "_word"))
        .select(*kept, "place", F.inline(F.array(*[seed(i, x) for i, x in enumerate(masks)])))
        .where("seed is not null")
    )


def _most_equal(item: Column, doc: Column, shift: Column, length: Column) -> Column:
    """The most equal words in `length` places in a row, the item's word 0 lying on
    the document's word `shift`; null if they share fewer places."""
    start = F.greatest(F.lit(0), -shift)
    places = F.least(F.size(item), F.size(doc) - shift) - start
    equal = F.zip_with(
        F.slice(item, start + 1, places), F.slice(doc, start + shift + 1, places), lambda a, b: (a == b).cast("int")
    )
    sums = F.transform(
        F.sequence(F.lit(0), places - length),
        lambda i: F.aggregate(F.slice(equal, i + 1, length), F.lit(0), lambda total, x: total + x),
    )
    return F.when(places >= length, F.array_max(sums))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 15, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it repeats, one row each.

    docs: `doc_id`, `text`; benchmark: `item_id`, `text`. A leak has `length` words
    in a row (or all words of a shorter item) of which a share of `similarity` is
    equal, case and punctuation aside: `equal_words` of `compared_words`, from word
    `doc_word` of the document on. All leaks are found, wherever the changed words
    are. Null ids and texts and items without words are left out. Repeated ids count
    as one document."""
    compared = F.least(F.lit(length), F.size("words"))
    equal = F.greatest(F.ceil(compared * similarity), F.lit(1))
    items = (
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", _words(F.col("text")).alias("words"), _tokens(F.col("text")).alias("item"))
        .where(F.size("words") > 0)
        .withColumns({"compared_words": compared, "least_equal": equal.cast("int")})
    )
    items = write_and_read(items, "benchmark-items")
    # One row per number of words compared, at most `length`.
    kinds = sorted(tuple(x) for x in items.select("compared_words", "least_equal").distinct().collect())
    found = [spaced_mask(n, n - least) for n, least in kinds]
    masks = sorted({mask for mask, _ in found}) or [(0,)]
    rules = [(n, masks.index(mask), seeds) for (n, _), (mask, seeds) in zip(kinds, found, strict=True)]
    rules = items.sparkSession.createDataFrame(rules, "compared_words int, _mask int, least_seeds int")
    own = items.join(F.broadcast(rules), "compared_words").select("item_id", "words", "least_seeds", "_mask")
    index = _with_seeds(own, masks).where("mask = _mask").withColumnRenamed("place", "item_place").drop("_mask")
    index = write_and_read(index, "benchmark-seeds")
    known = docs.where("doc_id is not null and text is not null").select("doc_id", _words(F.col("text")).alias("words"))
    hits = (
        _with_seeds(known, masks)
        .join(broadcast_if_small(index), ["seed", "mask"])
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.count("*").alias("seeds"), F.min("least_seeds").alias("least_seeds"))
        .where("seeds >= least_seeds")
        .select("doc_id", "item_id", "shift")
    )
    laid = items.select("item_id", "item", "compared_words", "least_equal")
    hits = write_and_read(hits, "benchmark-hits").join(broadcast_if_small(laid, 100_000), "item_id")
    hits = write_and_read(hits, "benchmark-overlaps")
    texts = docs.where("text is not null").select("doc_id", "text")
    return (
        texts.join(broadcast_if_small(hits, 200_000), "doc_id")
        .withColumn("tokens", _tokens(F.col("text")))
        .withColumn("equal_words", _most_equal(F.col("item"), F.col("tokens"), F.col("shift"), F.col("compared_words")))
        .where("equal_words >= least_equal")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("equal_words", "compared_words", F.greatest("shift", F.lit(0)).alias("doc_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
