"""Groups of documents whose sets of five-word shingles nearly agree.

Documents with equal sets are one entry. Each entry has a MinHash signature, and
is posted under pairs of a coordinate and its value. Two entries that are similar
enough agree in at least `matches` coordinates, so they share a pair among the
first few when pairs are ordered from rare to frequent (prefix filter), and an
entry with too few shared pairs is skipped at once. For two entries that met, the
coordinates in which they agree are then counted over their whole signatures, which
skips the long lists of frequent pairs. Only those with `matches` or more stay.

Entries under one pair are not compared with each other but with a hub, the one
with the most frequent pairs, usually the text that the others were copied from.
An entry that is no link of the hub may still be one of another copy. Then the
two differ from the hub in common shingles (see `_least_common`), and are
compared if they share one of those and collide often enough, unless links already
lead from both to the hub. So a group of n copies costs about n comparisons, and no
link between groups is lost. All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.llm.columns import broadcast_if_small, keys_met_again
from cellshare.llm.components import connected_components
from cellshare.llm.text_arrays import Words, mix, ngrams, pieces
from cellshare.sources.sinks import write_and_read

SHINGLE = 5
COORDINATES = 32
_CODES = np.random.default_rng(31).integers(1, 1 << 63, (COORDINATES, 2)).astype(np.uint64) | np.uint64(1)
_MISSING = np.uint64(0x5851F42D4C957F2D)


def least_matches(percent: int, miss: float = 1e-5) -> int:
    """Coordinates in which entries of that similarity agree, but for `miss` of them."""
    s, below = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        below += comb(COORDINATES, n) * s**n * (1 - s) ** (COORDINATES - n)
        if below > miss:
            return max(n, 1)
    return COORDINATES


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in order, and each text's bounds.

    Words are compared with A-Z in lower case. A text of fewer than five words has
    one shingle, all its words; one without words has none."""
    words = Words([x.lower() for x in texts])
    text = np.repeat(np.arange(len(texts)), words.counts)
    grams = ngrams(words.hashes, SHINGLE)
    inside = text[: len(grams)] == text[SHINGLE - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = [ngrams(words.hashes[words.offsets[i] : words.offsets[i + 1]], int(words.counts[i]))[0] for i in short]
    values = np.concatenate((grams[inside], mix(np.array(whole, np.uint64) + np.uint64(1))))
    owner = np.concatenate((text[: len(grams)][inside], short))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _marks(values: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Hash number k of each text's set; 0 for an empty one."""
    out, some = np.zeros(len(bounds) - 1, np.uint64), np.flatnonzero(np.diff(bounds))
    if len(some):
        out[some] = np.add.reduceat(mix(values + np.uint64(k + 1)), bounds[some])
    return out.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, two hashes of the set and the signature as pairs."""

    def rows(batches):
        for batch in batches:
            for start, end, texts in pieces(batch.column(1)):
                values, bounds = shingle_sets(texts)
                count = np.diff(bounds)
                some = np.flatnonzero(count)
                pairs = np.zeros((len(texts), COORDINATES), np.int64)
                if len(some):
                    for k, (code, factor) in enumerate(_CODES):
                        least = np.minimum.reduceat((values ^ code) * factor, bounds[some]) >> np.uint64(32)
                        pairs[some, k] = least.astype(np.int64) | k << 32
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES, pa.array(pairs.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(count.astype(np.int64)),
                     *(pa.array(_marks(values, bounds, k)) for k in (0, 1)), lists],
                    ["doc_id", "n_shingles", "mark", "mark_2", "pairs"],
                )

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, mark long, mark_2 long, pairs array<long>")


def _postings(entries: DataFrame, matches: int) -> DataFrame:
    """`entry`, `pair` and `weight` (how frequent the entry's pairs are) for the
    pairs under which an entry must be looked for."""
    every = entries.select("entry", F.explode("pairs").alias("pair"))
    shared = keys_met_again(every, "pair", "_pair")
    found = (
        every.join(shared, F.col("pair") == F.col("_pair"))
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(F.struct("times", "pair"))).alias("found"), F.sum(F.round(F.log2("times") * 16).cast("long")).alias("weight"))
        .where(F.size("found") >= matches)
    )
    # Pairs of one entry only stand first in the order and need no posting.
    first = F.slice("found", F.lit(1), F.size("found") - matches + 1)
    return found.select("entry", "weight", F.explode(first).alias("_found")).select("entry", F.col("_found.pair").alias("pair"), "weight")


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """`entry` and `hub` for the entries under a pair; `more` if there are others."""
    hubs = postings.groupBy(F.col("pair").alias("_pair")).agg(
        F.max(F.struct("weight", F.bitwise_not("entry").alias("entry"))).alias("hub"), F.count("*").alias("times")
    )
    return (
        postings.join(hubs.where("times > 1"), F.col("pair") == F.col("_pair"))
        .select("entry", F.bitwise_not("hub.entry").alias("hub"), (F.col("times") > 2).alias("more"))
        .where("entry != hub")
        .groupBy("entry", "hub")
        .agg(F.max("more").alias("more"))
    )


def _often_colliding(pairs: DataFrame, entries: DataFrame, matches: int, one: str, other: str) -> DataFrame:
    """The pairs of entries whose signatures agree in at least `matches` coordinates."""
    a = entries.select(F.col("entry").alias("_a"), F.col("pairs").alias("_pairs_1"))
    b = entries.select(F.col("entry").alias("_b"), F.col("pairs").alias("_pairs_2"))
    met = pairs.join(a, F.col(one) == F.col("_a")).join(b, F.col(other) == F.col("_b"))
    return met.where(F.size(F.array_intersect("_pairs_1", "_pairs_2")) >= matches).select(*pairs.columns)


def _least_common(added: int, missing: int, percent: int) -> int:
    """Of y's `added` and `missing` shingles against a hub, how many x must share.

    x is no link of the hub and is one of y. With c = s / (1 + s) for the least
    similarity s, |x & y| >= c (|x| + |y|) and |x & hub| < c (|x| + |hub|). As
    |x & y| = |x & hub| - missing + common, this gives
    common > c (added - missing) + missing."""
    return percent * (added - missing) // (100 + percent) + missing + 1


def _with_sets(pairs: DataFrame, sets: DataFrame, one: str, other: str) -> DataFrame:
    a = sets.select(F.col("entry").alias("_a"), F.col("shingles").alias("set_1"))
    b = sets.select(F.col("entry").alias("_b"), F.col("shingles").alias("set_2"))
    return pairs.join(a, F.col(one) == F.col("_a")).join(b, F.col(other) == F.col("_b")).drop("_a", "_b")


def _linked(common: int, one: int, other: int, percent: int) -> bool:
    return 100 * common >= percent * (one + other - common)


def _compare_with_hubs(pairs: DataFrame, percent: int) -> DataFrame:
    """Whether entries are links of their hub. If the hub has others, also their
    `differences` from it, and how many of these (`posts`) anyone must be posted
    under, so that whoever shares the least common number meets one.

    `slack` bounds pairs of entries: x and y with n common differences from their
    hub are links if slack(x) + slack(y) + 2 * (100 + percent) * n >= 0, because
    |x & y| = |hub| - missing(x) - missing(y) + n."""

    def rows(batches):
        for batch in batches:
            out = []
            for entry, hub, more, one, other in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                x, h = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                common = np.intersect1d(x, h, assume_unique=True)
                differences, posts, slack = None, 0, 0
                if more:
                    added, missing = np.setdiff1d(x, common, True), np.setdiff1d(h, common, True) ^ _MISSING
                    differences = np.concatenate((added, missing)).view(np.int64).tolist()
                    posts = len(differences) - _least_common(len(added), len(missing), percent) + 1
                    slack = (100 + percent) * (len(h) - 2 * len(missing)) - 2 * percent * len(x)
                out.append((entry, hub, _linked(len(common), len(x), len(h), percent), posts, slack, differences))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["entry", "hub", "link", "posts", "slack", "differences"]
            )

    schema = "entry long, hub long, link boolean, posts int, slack long, differences array<long>"
    return pairs.select("entry", "hub", "more", "set_1", "set_2").mapInArrow(rows, schema)


def _shared_differences(hubs: DataFrame) -> DataFrame:
    """The differences (`key`) that entries under one hub have in common, whether each
    is among the entry's rarest (`rare`), and how many follow in the order (`rest`)."""
    every = hubs.where("differences is not null").select(
        "hub", "entry", "link", "slack", F.size("differences").alias("count"), "posts", F.explode("differences").alias("shingle")
    ).withColumn("key", F.xxhash64("hub", "shingle"))
    # Differences of one entry only stand first in the order and need no posting.
    first = F.col("posts") - F.col("count") + F.size("found")
    return (
        every.join(keys_met_again(every, "key", "_key"), F.col("key") == F.col("_key"))
        .groupBy("hub", "entry", "link", "slack", "posts", "count")
        .agg(F.sort_array(F.collect_list(F.struct("times", "key"))).alias("found"))
        .select("hub", "entry", "link", "slack", first.alias("first"), F.size("found").alias("size"), F.posexplode("found").alias("place", "at"))
        .select(
            "hub", "entry", "link", "slack", (F.col("place") < F.col("first")).alias("rare"), (F.col("size") - F.col("place")).alias("rest"),
            F.col("at.key").alias("key"),
        )
    )


def _pairs_without_hub(ones: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs `a`, `b` of entries under one `hub` that may be links though `a` is no
    link of the hub, and how many differences `met`. They share one of b's rarest
    differences, which is also one of a's rarest if b is no link of the hub either.
    Where a link's two lists first meet, enough differences follow in both for it to
    be one (`slack`)."""
    probes = ones.select("hub", F.col("entry").alias("a"), "key", F.col("rare").alias("rare_in_a"), "slack", "rest")
    posts = others.where("rare").select(
        F.col("entry").alias("b"), F.col("key").alias("_key"), "link", F.col("slack").alias("_slack"), F.col("rest").alias("_rest")
    )
    enough = F.col("slack") + F.col("_slack") + 2 * (100 + percent) * F.least("rest", "_rest") >= 0
    both = (F.col("key") == F.col("_key")) & (F.col("a") != F.col("b")) & (F.col("link") | F.col("rare_in_a"))
    return probes.join(posts, both & enough).groupBy("hub", "a", "b").agg(F.count("*").alias("met"))


def _links_without_hub(hubs: DataFrame, confirm: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links `a`, `b` of entries that are no link of their hub, enough of them to join
    the same classes as all would.

    The links of a hub are one class, so a link to any of them settles an entry. The
    one with most differences in common is tried first. Only entries that this leaves
    open are compared with all others."""
    shared = write_and_read(_shared_differences(hubs), "differences")
    apart = shared.where("not link")
    near = _pairs_without_hub(apart, shared.where("link"), percent).groupBy("hub", "a").agg(F.max(F.struct("met", "b")).alias("best"))
    settled = write_and_read(confirm(near.select("hub", "a", F.col("best.b").alias("b"))), "settled")
    done = settled.select(F.col("hub").alias("_hub"), F.col("a").alias("_a"))
    still_open = apart.join(done, (F.col("hub") == F.col("_hub")) & (F.col("entry") == F.col("_a")), "left_anti")
    rest = _pairs_without_hub(still_open, shared, percent).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return settled.select("a", "b").union(confirm(rest.distinct()))


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` that are links."""

    @F.arrow_udf("boolean")
    def link(ones: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(ones.to_pylist(), others.to_pylist(), strict=True):
            x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            out.append(_linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
        return pa.array(out, pa.bool_())

    return pairs.where(link("set_1", "set_2")).drop("set_1", "set_2")


def near_copies(docs: DataFrame, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`): `doc_id`, `n_shingles` (distinct)
    and `component_id`, the smallest id that links lead to.

    Documents are linked if 100 * common shingles >= percent * all shingles of the
    two. Of links at the least similarity, a share of up to `miss` may not be found; with
    0, one equal coordinate is enough, and none is lost in practice, for more
    comparisons. A null, empty or blank text has no shingles and no links. Rows with a null
    `doc_id` have no links and a null `component_id`. Rows that share an id but not
    the text are documents of their own."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = write_and_read(_sketches(docs), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    # An id may have several texts, so an entry goes by a hash of its set.
    entries = known.groupBy("mark", "mark_2").agg(F.min("doc_id").alias("first_id"), F.any_value("pairs").alias("pairs"))
    entries = write_and_read(entries.withColumn("entry", F.col("mark")), "entries")
    matches = least_matches(percent, miss)
    pairs = write_and_read(_hub_pairs(_postings(entries, matches)), "hub-pairs")
    # Where a pair has other entries too, they are told apart by their differences from the hub.
    alone = _often_colliding(pairs.where("not more"), entries, matches, "entry", "hub")
    pairs = write_and_read(pairs.where("more").union(alone), "hub-pairs")

    def packed(batches):
        for batch in batches:
            for start, end, texts in pieces(batch.column(1)):
                values, bounds = shingle_sets(texts)
                sets = pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(_marks(values, bounds, 0)), sets], ["entry", "shingles"])

    met = pairs.select(F.col("entry").alias("_entry")).union(pairs.select("hub")).distinct()
    met = entries.join(met, F.col("entry") == F.col("_entry")).select(F.col("first_id").alias("_id")).distinct()
    met = write_and_read(met, "compared")
    compared = docs.join(broadcast_if_small(met), F.col("doc_id") == F.col("_id"), "left_semi")
    sets = compared.mapInArrow(packed, "entry long, shingles binary").dropDuplicates(["entry"])
    sets = write_and_read(sets, "shingle-sets")

    hubs = write_and_read(_compare_with_hubs(_with_sets(pairs, sets, "entry", "hub"), percent), "hub-links")
    confirm = lambda x: _confirmed(_with_sets(_often_colliding(x, entries, matches, "a", "b"), sets, "a", "b"), percent)
    links = hubs.where("link").select(F.col("entry").alias("a"), F.col("hub").alias("b"))
    classes = connected_components(links.union(_links_without_hub(hubs, confirm, percent)))

    named = entries.select("mark", "mark_2", "entry", "first_id").join(classes, F.col("entry") == F.col("node"), "left")
    least = named.where("component is not null").groupBy(F.col("component").alias("_component")).agg(F.min("first_id").alias("least_id"))
    named = named.join(least, F.col("component") == F.col("_component"), "left")
    named = named.select(F.col("mark").alias("_1"), F.col("mark_2").alias("_2"), F.coalesce("least_id", "first_id").alias("component"))
    own = (F.col("mark") == F.col("_1")) & (F.col("mark_2") == F.col("_2")) & F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketches.join(named, own, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
