"""Split flows into visits (sub-flows): one row per flow and position slot.

Slot 0 is the position matched as of the flow's end; slot i is the i-th earlier
position. A slot's visit runs from `max(arrival, flow_start_time)` to the next
newer slot's arrival (the flow's end for slot 0). Visits that ended before the
flow began come out inverted and zero-length ones empty; `positive_visits`
drops both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.functions.timefns import DAY_MS, diff_ms
from cellshare.operators.asof import flows_with_history, ranked_positions_and_probes
from cellshare.operators.timeline import CHUNK, DEFAULT_POLICY, KEY, SkewPolicy
from cellshare.sources.schemas import SUB_FLOW_COLUMNS

_FLOW_KEY = ["user_id", "flow_id", "flow_start_time", "flow_end_time", "bytes"]


def _sub_flow_columns(
    slot: F.Column, cell: F.Column, arrival: F.Column, departure: F.Column
) -> list[F.Column]:
    return [
        F.col("user_id"),
        F.col("flow_id"),
        F.col("flow_start_time"),
        F.col("flow_end_time"),
        F.col("bytes").alias("flow_bytes"),
        diff_ms("flow_end_time", "flow_start_time").alias("flow_ms"),
        F.concat(F.col("flow_id"), F.lit("-"), slot.cast("string")).alias("sub_flow_id"),
        cell.alias("cell_id"),
        F.greatest(arrival, F.col("flow_start_time")).alias("sub_flow_start_time"),
        departure.alias("sub_flow_end_time"),
    ]


def explode_history(flows_hist: DataFrame) -> DataFrame:
    """One sub-flow row per element of each flow's `history` (newest first).

    A timeline chunk column (`CHUNK`) on the input is kept.

    For a plain `posexplode`, Spark would first drop rows with an empty history, and to find
    them build each history twice more."""
    x = flows_hist.select("*", F.posexplode_outer("history").alias("_slot", "_visit")).where("_slot IS NOT NULL")
    departure = F.when(F.col("_slot") == 0, F.col("flow_end_time")).otherwise(
        F.element_at("history", F.col("_slot"))["arrival_time"]
    )
    extra = [CHUNK] if CHUNK in flows_hist.columns else []
    return x.select(
        *_sub_flow_columns(
            F.col("_slot"), F.col("_visit.cell_id"), F.col("_visit.arrival_time"), departure
        ),
        *extra,
    )


def sub_flows(
    positions: DataFrame,
    flows: DataFrame,
    *,
    depth: int = 20,
    horizon_ms: int | None = DAY_MS,
    tolerance_ms: int | None = None,
    keep_chunk: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Every slot of every matched flow, inverted and empty visits included.

    Inputs are prepared positions and flows; output has the sub-flow columns,
    and the timeline chunk (`CHUNK`) with `keep_chunk`."""
    fh = flows_with_history(
        positions,
        flows,
        depth=depth,
        horizon_ms=horizon_ms,
        tolerance_ms=tolerance_ms,
        keep_chunk=keep_chunk,
        policy=policy,
    )
    return explode_history(fh)


def positive_visits(sub: DataFrame) -> DataFrame:
    return sub.where(F.col("sub_flow_start_time") < F.col("sub_flow_end_time"))


_RANK_BLOCK = 512


def _position_blocks(ranked: DataFrame) -> DataFrame:
    """Each user's ranked positions in rows of up to `_RANK_BLOCK` consecutive ranks."""
    position = F.struct("rank", "cell_id", "arrival_time", "next_arrival")
    block = F.floor(F.col("rank") / _RANK_BLOCK).alias("_b")
    return ranked.groupBy(KEY, block).agg(F.sort_array(F.collect_list(position)).alias("_positions"))


def uncapped_visits(
    positions: DataFrame, flows: DataFrame, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Visits of each flow with no slot depth and no history horizon: every earlier
    position of the user is a slot. Only positive-length visits are returned, so
    a flow's rows tile `[max(start, first arrival), end)`.

    Works with ranks instead of history arrays: the slots of a flow that can
    overlap it are the ranks from the last position at or before its start to the
    last at or before its end, found with two probes per flow. They are fetched with an
    equi-join on the user and blocks of ranks, which spreads a heavy user over all tasks.
    A long flow is dealt out once per block, and its visits come from the join itself:
    there can be far more of them than rows in both feeds, and none is shuffled.
    Copies of a flow row are evaluated once and multiplied back at the end."""
    distinct = flows.groupBy(*_FLOW_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    probes = distinct.select("*", F.col("flow_end_time").alias("_pt"), F.lit(1).alias("_kind")).unionByName(
        distinct.select("*", F.col("flow_start_time").alias("_pt"), F.lit(0).alias("_kind"))
    )
    ranked, counted = ranked_positions_and_probes(positions, probes, "_pt", policy)
    per_flow = counted.groupBy(*_FLOW_KEY, "_copies").agg(
        F.max(F.when(F.col("_kind") == 1, F.col("n_le"))).alias("_n_end"),
        F.max(F.when(F.col("_kind") == 0, F.col("n_le"))).alias("_n_start"),
    )
    per_flow = (
        per_flow.where(F.col("_n_end") > 0)
        .withColumn("_hi", F.col("_n_end") - 1)
        .withColumn("_lo", F.greatest(F.col("_n_start") - 1, F.lit(0).cast("long")))
        .where(F.col("_lo") <= F.col("_hi"))
    )
    first, last = (F.floor(F.col(x) / _RANK_BLOCK) for x in ("_lo", "_hi"))
    met = per_flow.select("*", F.explode(F.sequence(first, last)).alias("_b")).join(_position_blocks(ranked), [KEY, "_b"])
    low = F.greatest(F.col("_lo") - F.col("_b") * _RANK_BLOCK, F.lit(0))
    high = F.least(F.col("_hi") - F.col("_b") * _RANK_BLOCK, F.lit(_RANK_BLOCK - 1))
    slots = F.slice("_positions", (low + 1).cast("int"), (high - low + 1).cast("int"))
    joined = met.select(*per_flow.columns, F.inline(slots))
    departure = F.when(F.col("rank") == F.col("_hi"), F.col("flow_end_time")).otherwise(
        F.col("next_arrival")
    )
    out = joined.select(
        *_sub_flow_columns(
            F.col("_hi") - F.col("rank"), F.col("cell_id"), F.col("arrival_time"), departure
        ),
        F.col("_copies"),
    )
    out = positive_visits(out)
    out = out.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    return out.select(*SUB_FLOW_COLUMNS)
