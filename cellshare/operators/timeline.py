"""Keyed timelines: bounded history, as-of lookups and per-key ranks in one pass.

Every user's position reports form a timeline ordered by
`(arrival_time, cell_id NULLS FIRST)`; reports equal in both are interchangeable.
Three questions are asked of it:

* the history of each position: itself and the positions just before it;
* the as-of match of a probe time (a flow's end): the last position at or before
  it, with that position's history;
* ranks: the ordinal of each position in its user's timeline, the next arrival
  after it, and for a probe time the number of positions at or before it.

All three are answered by one exchange of positions and probe rows on
`(user_id, chunk)` followed by window functions, instead of an inequality join.

Skew. One user id may hold a large share of all rows (a placeholder id sent by
many devices). A window partitioned by user alone would put that user in one
task. Heavy users (more than `rows_per_chunk` rows) are therefore cut into time
chunks between quantiles of their sampled times, so that bursts and odd times
don't fill one chunk. Each chunk receives a *carry-in*: copies of the last `depth`
positions before it, so windows inside the chunk see exactly the rows they
would see in the whole timeline. Chunk offsets (positions in earlier chunks)
turn in-chunk ordinals into ranks. The table of heavy users is a top-K
(`max_heavy_keys`, fetched once per job) and is the only table broadcast by
hint: its size is bounded by construction. The per-chunk table (offsets and
next arrivals, for ranks only) has about `rows / rows_per_chunk` rows, so it grows with the
data; it is joined on `(user_id, chunk)`, the key of the windows' exchange, so
the join shares that exchange, and adaptive execution broadcasts it only when
its measured size is under the broadcast threshold. Light users keep one chunk
and pay nothing for the mechanism; when no user is heavy the plan is a single
exchange and two window passes.

Windows hold all rows of a task, so the exchange has a task for about every
`rows_per_task` rows. The memory of a task then stays the same as tables grow.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellshare.functions.timefns import to_millis

KEY = "user_id"
# Column that carries a row's timeline chunk out of the timeline, for later
# windows that can reuse the `(user_id, chunk)` partitioning.
CHUNK = "timeline_chunk"


@dataclass(frozen=True)
class SkewPolicy:
    """How hot keys are cut into chunks.

    rows_per_chunk: a user with more rows than this is split into time chunks of
        about this many rows each.
    max_heavy_keys: at most this many users are split (the heaviest ones). Every
        other user has fewer rows than the lightest split user.
    max_chunks_per_key: upper bound on chunks per user; chunks widen to respect it.
        The default is high enough that a user holding a third of 10^12 rows
        still gets chunks of about `rows_per_chunk` rows.
    sampled_rows_per_chunk: heavy users are found from a Bernoulli sample that
        keeps about this many rows of every `rows_per_chunk` (all rows when
        `rows_per_chunk` is smaller). The sample only decides which users are
        cut and where; every row is still processed, and the result is the
        same for any choice of users.
    rows_per_task: about how many rows a task of the exchange gets on average.
    heavy: rows of `heavy_keys` looked up in advance (see `with_heavy_keys`);
        None to look them up in each job.
    rows: about how many rows there are, known with `heavy`.
    """

    rows_per_chunk: int = 200_000
    max_heavy_keys: int = 4096
    max_chunks_per_key: int = 1 << 21
    sampled_rows_per_chunk: int = 1000
    rows_per_task: int = 100_000
    heavy: tuple[tuple, ...] | None = None
    rows: int = 0


DEFAULT_POLICY = SkewPolicy()

# Quantiles of a heavy user's times that chunks are cut by: one less than a power
# of two, for the binary search in `_place`.
_BOUNDS = 255
_HEAVY_SCHEMA = pa.schema([(KEY, pa.string()), ("_bounds", pa.list_(pa.int64())), ("_chunks", pa.int64())])


def tail_slice(arr: Column, n: int) -> Column:
    """The last `n` elements of an array (all of them when it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), F.lit(n))


def _unify(positions: DataFrame, probes: DataFrame | None, probe_time: str | None) -> DataFrame:
    """Positions and probe rows in one layout.

    _t: event time; _side: 0 position, 1 probe (positions sort first at equal
    times, so a position at exactly the probe time is visible to it);
    _cell: the position's cell; _probe: the probe row itself."""
    probe_type = None
    if probes is not None:
        probe_type = probes.select(F.struct(*probes.columns).alias("p")).schema["p"].dataType.simpleString()
    pos = positions.select(
        F.col(KEY),
        F.col("arrival_time").alias("_t"),
        F.lit(0).alias("_side"),
        F.col("cell_id").alias("_cell"),
        F.lit(False).alias("_carry"),
        *([F.lit(None).cast(probe_type).alias("_probe")] if probe_type else []),
    )
    if probes is None:
        return pos
    prb = probes.select(
        F.col(KEY),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("string").alias("_cell"),
        F.lit(False).alias("_carry"),
        F.struct(*probes.columns).alias("_probe"),
    )
    return pos.unionByName(prb)


def _position(value: Column) -> Column:
    """`value` for position rows, null for probes."""
    return F.when(F.col("_side") == 0, value)


def element() -> Column:
    """A position row as {cell_id, arrival_time}; null for probes."""
    return _position(F.struct(F.col("_cell").alias("cell_id"), F.col("_t").alias("arrival_time")))


def _largest_keys(rows: DataFrame, policy: SkewPolicy) -> DataFrame:
    """All rows as one group (`_all`), then the users of `heavy_keys`."""
    ms = to_millis("_t")
    fraction = min(1.0, policy.sampled_rows_per_chunk / policy.rows_per_chunk)
    src = rows if fraction >= 1.0 else rows.sample(fraction=fraction, seed=17)
    stats = src.rollup(KEY).agg(
        (F.grouping(KEY) == 1).alias("_all"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("_rows"),
        F.percentile_approx(ms, [i / (_BOUNDS - 1) for i in range(_BOUNDS)]).alias("_bounds"),
    )
    largest = (
        stats.where(F.col("_all") | (F.col("_rows") > F.lit(policy.rows_per_chunk)))
        .orderBy(F.desc("_all"), F.desc("_rows"), F.asc(KEY))
        .limit(policy.max_heavy_keys + 1)
    )
    chunks = F.least(F.ceil(F.col("_rows") / policy.rows_per_chunk), F.lit(policy.max_chunks_per_key))
    return largest.select(KEY, "_bounds", chunks.cast("long").alias("_chunks"), "_all", F.col("_rows").cast("long").alias("_rows"))


def heavy_keys(rows: DataFrame, policy: SkewPolicy) -> DataFrame:
    """Users with more than `rows_per_chunk` rows (the heaviest `max_heavy_keys`),
    with quantiles of their times (`_bounds`) and the number of chunks to cut.

    The result has at most `max_heavy_keys` rows by construction, so it can be
    broadcast. Row counts are estimated from a sample (see `SkewPolicy`): a
    user with `rows_per_chunk` rows has about `sampled_rows_per_chunk` sampled
    rows, so its estimate is within a few percent."""
    return _largest_keys(rows, policy).where(~F.col("_all")).select(KEY, "_bounds", "_chunks")


def _looked_up(rows: DataFrame, policy: SkewPolicy) -> SkewPolicy:
    """The policy with the heavy users and the number of these rows."""
    found = _largest_keys(rows, policy).collect()
    heavy = tuple((r[KEY], r["_bounds"], r["_chunks"]) for r in found if not r["_all"])
    return replace(policy, heavy=heavy, rows=sum(r["_rows"] for r in found if r["_all"]))


def _place(ms: Column, bounds: Column) -> Column:
    """Where a time lies among ascending bounds: how many are at or before it, plus
    how far it is on the way to the next one. Never falls as the time grows."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(_BOUNDS.bit_length()))])
    passed = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.get(bounds, n + step - 1) <= ms, n + step).otherwise(n)
    )

    def between(n: Column) -> Column:
        low, high = F.get(bounds, n - 1), F.get(bounds, n)
        return n + F.coalesce((ms - low) / (high - low), F.lit(0.0))

    return F.get(F.transform(F.array(passed), between), 0)


def _heavy_table(spark: SparkSession, policy: SkewPolicy) -> DataFrame:
    # An Arrow table becomes a local relation; a list of rows would start Python workers in every job.
    return spark.createDataFrame(pa.table(list(zip(*policy.heavy)), schema=_HEAVY_SCHEMA))


def _assign_chunks(unified: DataFrame, policy: SkewPolicy) -> tuple[DataFrame, bool]:
    """Add `_chunk` (and `_chunks`, NULL for light users) by the policy's heavy users.

    The heavy-key table is fetched once (at most `max_heavy_keys` rows) and used
    as a literal table, so every branch of the plan shares it; when no user is
    heavy the chunk machinery is left out of the plan altogether."""
    if not policy.heavy:
        out = unified.withColumn("_chunks", F.lit(None).cast("long"))
        return out.withColumn("_chunk", F.lit(0).cast("long")), False
    out = unified.join(F.broadcast(_heavy_table(unified.sparkSession, policy)), KEY, "left")
    chunk = F.when(F.col("_chunks").isNull(), F.lit(0).cast("long")).otherwise(
        F.floor(_place(to_millis("_t"), F.col("_bounds")) * F.col("_chunks") / _BOUNDS).cast("long")
    )
    return out.withColumn("_chunk", chunk).drop("_bounds"), True


def with_heavy_keys(
    policy: SkewPolicy,
    positions: DataFrame,
    probes: DataFrame | None = None,
    probe_time: str | None = None,
) -> SkewPolicy:
    """The policy with its heavy users looked up now, over these rows.

    For jobs that process parts of the same data many times (repeated runs
    over growing deliveries): a user heavy in a part is heavy in the whole,
    and cutting a superset of the heavy users is always exact, so one lookup
    over the whole serves every run."""
    return _looked_up(_unify(positions, probes, probe_time), policy)


def deal(rows: DataFrame, policy: SkewPolicy, *keys: str) -> DataFrame:
    """Rows dealt to tasks by `keys`. Few rows are left to as many tasks as
    the session has; for more, Spark would join small partitions by their compressed
    size, and windows need far more memory than that."""
    tasks = -(-policy.rows // policy.rows_per_task)
    number = [tasks] if tasks > rows.sparkSession.sparkContext.defaultParallelism else []
    return rows.repartition(*number, *keys)


def _carry_in(chunked: DataFrame, depth: int, policy: SkewPolicy) -> DataFrame:
    """For split users: the last `depth` positions before each chunk, as rows of that chunk.

    The numbers of all chunks come from the policy, so the positions are read only once."""
    pos = chunked.where(F.col("_chunks").isNotNull() & (F.col("_side") == 0))
    latest = Window.partitionBy(KEY, "_chunk").orderBy(F.col("_t").desc(), F.col("_cell").desc_nulls_last())
    tails = (
        pos.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") <= depth)
        .groupBy(KEY, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("_r")).alias("k"), "_t", "_cell"))).alias("_tail"))
    )
    # Each chunk here has a position at least, so `depth` chunks hold enough of them.
    here = Window.partitionBy(KEY).orderBy("_chunk").rowsBetween(1 - depth, 0)
    upto = tails.select(KEY, "_chunk", tail_slice(F.flatten(F.collect_list("_tail").over(here)), depth).alias("_upto"))
    chunks = _heavy_table(chunked.sparkSession, policy).select(
        KEY, F.explode(F.sequence(F.lit(0).cast("long"), "_chunks")).alias("_chunk"), F.lit(None).cast(upto.schema["_upto"].dataType).alias("_upto")
    )
    before = Window.partitionBy(KEY).orderBy("_chunk", F.col("_upto").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    known = chunks.unionByName(upto).withColumn("_before", F.last("_upto", ignorenulls=True).over(before))
    return (
        known.where(F.col("_upto").isNull())
        .select(KEY, "_chunk", F.explode("_before").alias("c"))
        .select(
            KEY,
            F.col("c._t").alias("_t"),
            F.lit(0).alias("_side"),
            F.col("c._cell").alias("_cell"),
            F.lit(True).alias("_carry"),
            "_chunk",
        )
    )


def _chunk_offsets(chunked: DataFrame) -> DataFrame:
    """For split users: per chunk the offset (positions in earlier chunks) and the
    first arrival in a later chunk."""
    arrival = _position(F.col("_t"))
    stats = chunked.where(F.col("_chunks").isNotNull()).groupBy(KEY, "_chunk").agg(
        F.count(arrival).alias("_npos"), F.min(arrival).alias("_first_t")
    )
    wc = Window.partitionBy(KEY).orderBy("_chunk")
    offset = F.sum("_npos").over(wc.rowsBetween(Window.unboundedPreceding, -1))
    following = F.expr("lead(_first_t, 1) IGNORE NULLS").over(wc)
    return stats.select(KEY, "_chunk", offset.alias("_offset"), following.alias("_next_first"))


def build_timeline(
    positions: DataFrame,
    probes: DataFrame | None = None,
    probe_time: str | None = None,
    *,
    depth: int = 20,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Positions and probes of each user, chunked, ready for windows over `(user_id, _chunk)`.

    `positions` needs user_id, arrival_time and cell_id (prepared);
    `probes` needs user_id and the `probe_time` column; its other columns travel
    in `_probe`. `depth` is how many earlier positions a window must see; chunks get them
    as carry-in rows. With a depth of 0, for ranks and next arrivals, rows get their chunk's
    `_offset` and `_next_first` instead."""
    unified = _unify(positions, probes, probe_time)
    if policy.heavy is None:
        policy = _looked_up(unified, policy)
    chunked, any_heavy = _assign_chunks(unified, policy)
    rows = chunked.drop("_chunks")
    if not any_heavy:
        # All chunks are 0 here; dealing by them as well would cost the windows another exchange.
        rows = deal(rows, policy, KEY)
        if depth > 0:
            return rows
        return rows.withColumn("_offset", F.lit(0).cast("long")).withColumn("_next_first", F.lit(None).cast("timestamp"))
    # Inputs may come partitioned by user alone, which would satisfy the windows
    # and leave a heavy user in one task.
    if depth > 0:
        carry = _carry_in(chunked, depth, policy)
        if "_probe" in rows.columns:
            carry = carry.withColumn("_probe", F.lit(None).cast(rows.schema["_probe"].dataType))
        return deal(rows.unionByName(carry), policy, KEY, "_chunk")
    offsets = deal(_chunk_offsets(chunked), policy, KEY, "_chunk")
    rows = deal(rows, policy, KEY, "_chunk").join(offsets, [KEY, "_chunk"], "left")
    return rows.withColumn("_offset", F.coalesce("_offset", F.lit(0).cast("long")))


def order_window() -> Window:
    return Window.partitionBy(KEY, "_chunk").orderBy("_t", "_side", F.col("_cell").asc_nulls_first())


def with_position_count(timeline: DataFrame) -> DataFrame:
    """_n: positions (carry-in included) at or before each row in its chunk;
    _m: the same without carry-in rows, so `_offset + _m` counts the user's
    positions at or before the row."""
    running = order_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timeline.withColumn("_n", F.count(_position(F.lit(1))).over(running)).withColumn(
        "_m", F.count(F.when(~F.col("_carry") & (F.col("_side") == 0), 1)).over(running)
    )


def with_history(timeline: DataFrame, depth: int) -> DataFrame:
    """_hist: the last `depth` positions up to each row, oldest first.

    Without probes these are simply the last rows. With them, positions have to be
    counted and ordered by their number (`_n`) first."""
    if "_probe" in timeline.columns:
        timeline = with_position_count(timeline)
        w = Window.partitionBy(KEY, "_chunk").orderBy("_n").rangeBetween(-(depth - 1), 0)
    else:
        w = order_window().rowsBetween(-(depth - 1), 0)
    return timeline.withColumn("_hist", F.collect_list(element()).over(w))


def with_next_arrival(timeline: DataFrame) -> DataFrame:
    """_next: arrival of the position that follows each position (NULL for a
    user's last position)."""
    following = timeline.withColumn("_arrival", _position(F.col("_t")))
    nxt = F.expr("lead(_arrival, 1) IGNORE NULLS").over(order_window())
    return following.withColumn("_next", F.coalesce(nxt, F.col("_next_first"))).drop("_arrival")


def newest_first(hist: Column, horizon_ms: int | None) -> Column:
    """Reverse an oldest-first history and keep the elements within `horizon_ms`
    of its newest element (a prefix, since the list is ordered).

    The newest time is read inside the filter, once per element, so it must come
    straight from `hist`. Most histories of busy users lie within the horizon as a
    whole and are not filtered at all."""
    if horizon_ms is None:
        return F.reverse(hist)
    earliest = to_millis(F.element_at(hist, -1)["arrival_time"]) - F.lit(horizon_ms)
    near = F.filter(hist, lambda e: to_millis(e["arrival_time"]) >= earliest)
    whole = to_millis(F.element_at(hist, 1)["arrival_time"]) >= earliest
    return F.reverse(F.when(whole, hist).otherwise(near))
