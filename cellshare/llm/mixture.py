"""Mix sources to target weights, in blocks of equal numbers of words.

Blocks go to sources by highest quotients: a source with target t that has n
blocks bids t / (2n + 1) for the next one (the method of Sainte-Lague). Its
blocks go to its shards in the same way, so each shard has a whole quota. In a
shard, documents stand in a seeded random order, cut into blocks; the quota is
filled from a seeded block on, round and round. A quota above the shard's size
thus repeats all documents before any comes once more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellshare.llm.columns import put_back, set_aside

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share the sum of `sizes` by weight. No target passes `most` times its size;
    what is above goes to the others, again by weight."""
    left, targets, free = float(sizes.sum()), np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        share = left * weights / weights[free].sum()
        above = free & (share > most * sizes)
        if not above.any():
            targets[free] = share[free]
            break
        targets[above] = most * sizes[above]
        left -= targets[above].sum()
        free &= ~above
    return targets


def highest_quotients(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats that go one by one to the highest weight / (2 * own seats + 1), where
    nobody gets more than `most`. Equal quotients: the first row wins."""
    seats = int(min(seats, most[weights > 0].sum()))
    given = lambda price: np.minimum(most, np.floor(weights / price + 0.5))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)
    low, high = weights.sum() / (4 * (seats + len(weights)) * max(1, most.max())), 4 * weights.max()
    for _ in range(200):  # low gives at least all seats, high gives fewer
        price = np.sqrt(low * high)
        low, high = (price, high) if given(price).sum() >= seats else (low, price)
    out = given(high)
    while (rest := int(seats - out.sum())) > 0:
        bids = np.where(out < most, weights / (2 * out + 1), -1)
        out[np.argsort(-bids, kind="stable")[:rest]] += 1
    return out.astype(np.int64)


def cycled_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """`source` and `weight`: sources by code point, null last, take the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[((F.row_number().over(order) - 1) % len(weights)).cast("int")]
    return docs.select("source").distinct().select("source", turn.cast("double").alias("weight"))


def _overlap(start: Column, size: Column, other: Column, length: Column) -> Column:
    return F.greatest(F.least(start + size, other + length) - F.greatest(start, other), F.lit(0))


def mix_sources(
    docs: DataFrame, weights: DataFrame, most: int = 3, block_words: int = 64, shard_words: int = 4_000_000,
    shard_rows: int = 50_000, seed: int = 1
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    docs: `doc_id`, `source`, `text`; weights: one row per `source`, null included,
    with a positive `weight`. Returns all rows of `docs` with `size` (words),
    `source_size`, `target` (of the source) and `taken`, which replace columns of
    the same names. Sources without weight get target 0. A null or empty text has
    size 0 and gives nothing. Only tables with a row per source or per shard are
    handled in single tasks. A shard has about `shard_words` words or `shard_rows`
    rows, whichever is less."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = set_aside(docs, "doc_id", "source", "text").withColumn("size", size)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    weights = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))

    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", na_position="last").reset_index(drop=True)
        sizes, weight = sources["source_size"].to_numpy(float), sources["weight"].fillna(0).to_numpy(float)
        targets = np.zeros(len(sizes))
        targets[weight > 0] = capped_targets(sizes[weight > 0], weight[weight > 0], most)
        blocks = highest_quotients(targets, round(targets.sum() / block_words), np.ceil(most * sizes / block_words))
        shards = np.ceil(np.maximum(sizes / shard_words, sources["rows"].to_numpy() / shard_rows)).astype(int)
        return sources[["source", "source_size"]].assign(target=targets, blocks=blocks, shards=shards)

    sources = (
        totals.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
        .groupBy()
        .applyInPandas(plan, "source string, source_size long, target double, blocks long, shards int")
    )
    dealt = (
        sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_place", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("_shard", F.pmod("_place", F.col("shards")).cast("int"))
    )

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("_shard").reset_index(drop=True)
        sizes = shards["shard_size"].to_numpy(float)
        quota = highest_quotients(sizes, int(shards["blocks"].iloc[0]), np.ceil(most * sizes / block_words))
        return shards[["_source", "_shard", "shard_size"]].assign(quota=quota)

    cells = (
        dealt.groupBy("_source", "_shard", "blocks")
        .agg(F.sum("size").alias("shard_size"))
        .groupBy("_source")
        .applyInPandas(quotas, "_source string, _shard int, shard_size long, quota long")
        .select(F.col("_source").alias("_of"), F.col("_shard").alias("_in"), "shard_size", "quota")
    )
    order = Window.partitionBy("_source", "_shard").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_start", F.sum("size").over(order) - F.col("size")).join(
        cells, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_in"))
    )
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * most)
    size, start, whole = F.col("size"), F.col("_start"), F.greatest("shard_size", F.lit(1))
    rounds, rest = F.floor(words / whole), words % whole
    first = F.pmod(F.xxhash64("_source", "_shard", F.lit(seed)), F.ceil(whole / block_words)) * block_words
    taken = rounds * size + _overlap(start, size, first, rest) + _overlap(start, size, first - whole, rest)
    return put_back(placed, docs, size="size", source_size="source_size", target="target", taken=taken.cast("long"))
