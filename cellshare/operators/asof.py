"""Position history, as-of matching and dwell intervals on keyed timelines.

These are the DataFrame operators built on `timeline`: each runs one exchange of
its inputs on `(user_id, chunk)` and window functions within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellshare.functions.timefns import DAY_MS, diff_ms, to_millis
from cellshare.operators.timeline import (
    CHUNK,
    DEFAULT_POLICY,
    KEY,
    SkewPolicy,
    build_timeline,
    element,
    newest_first,
    order_window,
    with_heavy_keys,
    with_history,
    with_next_arrival,
    with_position_count,
)


def position_history(
    positions: DataFrame,
    depth: int = 20,
    horizon_ms: int | None = DAY_MS,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Each position with `history`: itself and up to `depth - 1` earlier positions
    of its user, newest first, kept while within `horizon_ms` of the row itself.

    Elements are {cell_id, arrival_time}. Input: prepared positions."""
    tl = build_timeline(positions, depth=depth - 1, policy=policy)
    tl = with_history(tl, depth)
    return tl.where(~F.col("_carry")).select(
        KEY,
        F.col("_t").alias("arrival_time"),
        F.col("_cell").alias("cell_id"),
        newest_first(F.col("_hist"), horizon_ms).alias("history"),
    )


def history_wide(history: DataFrame, depth: int = 20) -> DataFrame:
    """Spread a `history` array over `cell_00..` and `artm_00..` columns."""
    h = F.col("history")
    cells = [F.get(h, i)["cell_id"].alias(f"cell_{i:02d}") for i in range(depth)]
    times = [F.get(h, i)["arrival_time"].alias(f"artm_{i:02d}") for i in range(depth)]
    return history.select(KEY, *cells, *times)


def flows_with_history(
    positions: DataFrame,
    flows: DataFrame,
    *,
    depth: int = 20,
    horizon_ms: int | None = DAY_MS,
    tolerance_ms: int | None = None,
    keep_unmatched: bool = False,
    keep_chunk: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """As-of join of flows to positions, with the history of the match.

    For each flow, slot 0 is its user's last position with
    `arrival_time <= flow_end_time` (ties: positions sort before the flow) and
    `history` lists slot 0 and up to `depth - 1` earlier positions, newest first,
    within `horizon_ms` of slot 0. With `tolerance_ms`, slot 0 must also be at
    most that much older than the flow's end. Flows without slot 0 are dropped,
    or kept with an empty history when `keep_unmatched`. All flow columns are
    kept.

    The output stays partitioned by the timeline's `(user_id, chunk)`, since
    `user_id` is the timeline key itself. With `keep_chunk` the chunk is kept as
    column `CHUNK`; a later window on `(user_id, CHUNK, ...)` then needs no new
    exchange (a flow's chunk is a function of its user and end time)."""
    tl = build_timeline(positions, flows, "flow_end_time", depth=depth, policy=policy)
    tl = with_history(tl, depth)
    matched = F.col("_n") > 0
    if tolerance_ms is not None:
        newest = F.element_at("_hist", -1)["arrival_time"]
        matched = matched & (to_millis(newest) >= to_millis("_t") - F.lit(tolerance_ms))
    hist = newest_first(F.col("_hist"), horizon_ms)
    out = tl.where(F.col("_side") == 1)
    if keep_unmatched:
        hist = F.when(matched, hist).otherwise(F.array().cast("array<struct<cell_id:string,arrival_time:timestamp>>"))
    else:
        out = out.where(matched)
    flow_cols = [
        F.col(KEY) if c == KEY else F.col(f"_probe.{c}").alias(c) for c in flows.columns
    ]
    chunk = [F.col("_chunk").alias(CHUNK)] if keep_chunk else []
    return out.select(*flow_cols, hist.alias("history"), *chunk)


def latest_position(
    positions: DataFrame,
    flows: DataFrame,
    *,
    tolerance_ms: int | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """As-of join: each flow with the cell_id and arrival time (`cell_arrival_time`)
    of its user's last position at or before `flow_end_time`.

    With `tolerance_ms`, only positions at most that much older than the flow's
    end can match (inclusive). Unmatched flows are dropped."""
    tl = build_timeline(positions, flows, "flow_end_time", depth=1, policy=policy)
    w = order_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tl = tl.withColumn("_last", F.last(element(), ignorenulls=True).over(w))
    out = tl.where((F.col("_side") == 1) & F.col("_last").isNotNull()).select(
        "_probe.*",
        F.col("_last.cell_id").alias("cell_id"),
        F.col("_last.arrival_time").alias("cell_arrival_time"),
    )
    if tolerance_ms is not None:
        out = out.where(
            to_millis("cell_arrival_time") >= to_millis("flow_end_time") - F.lit(tolerance_ms)
        )
    return out


def dwell_intervals(positions: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each position as a visit that lasts until its user's next position.

    `departure_time` is the next arrival in timeline order (a copy departs at its
    own arrival); NULL for the user's last position, as is `dwell_ms`."""
    tl = build_timeline(positions, depth=0, policy=policy)
    tl = with_next_arrival(tl)
    return tl.where(~F.col("_carry")).select(
        KEY,
        F.col("_cell").alias("cell_id"),
        F.col("_t").alias("arrival_time"),
        F.col("_next").alias("departure_time"),
        diff_ms(F.col("_next"), F.col("_t")).alias("dwell_ms"),
    )


def ranked_positions_and_probes(
    positions: DataFrame,
    probes: DataFrame,
    probe_time: str,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Ranks without history arrays, for unbounded look-back.

    Returns (ranked, counted): `ranked` has one row per position with `rank`
    (0-based ordinal in its user's timeline), cell_id, arrival_time and
    `next_arrival`; `counted` has each probe row with `n_le`, the number of its
    user's positions at or before `probe_time`. Both keep the timeline's own
    `user_id`, so a later grouping by user needs no new exchange when no user
    is cut into chunks."""
    if policy.heavy is None:
        policy = with_heavy_keys(policy, positions, probes, probe_time)
    # Ranks need positions alone. Taken from the timeline with probes, they would shuffle those again.
    tl = with_next_arrival(with_position_count(build_timeline(positions, depth=0, policy=policy)))
    ranked = tl.select(
        KEY,
        (F.col("_offset") + F.col("_m") - 1).alias("rank"),
        F.col("_cell").alias("cell_id"),
        F.col("_t").alias("arrival_time"),
        F.col("_next").alias("next_arrival"),
    )
    tl = with_position_count(build_timeline(positions, probes, probe_time, depth=0, policy=policy))
    probe_cols = [
        F.col(KEY) if c == KEY else F.col(f"_probe.{c}").alias(c) for c in probes.columns
    ]
    counted = tl.where(F.col("_side") == 1).select(
        *probe_cols, (F.col("_offset") + F.col("_m")).alias("n_le")
    )
    return ranked, counted
