"""Aggregates and checks over the report: load per cell, reconciliation, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellshare.functions.allocation import bucket_indexes, piece_end, piece_start, prorate
from cellshare.functions.timefns import (
    HALF_HOUR_MS,
    diff_ms,
    floor_to,
    from_millis,
    to_millis,
    truncate_ms,
    utc_wall_clock,
)
from cellshare.operators.asof import flows_with_history, position_history
from cellshare.operators.slicing import running_total, split_by_clock, with_prorated
from cellshare.operators.timeline import DEFAULT_POLICY, SkewPolicy, deal, with_heavy_keys
from cellshare.plans.report import slices_from_sub_flows
from cellshare.operators.visits import positive_visits, sub_flows
from cellshare.sources.tables import prepare_flows, prepare_positions, read_flows, read_positions


def cell_load(slices: DataFrame, width_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Attributed bytes per cell and clock bucket: total, slice count and distinct
    users. Works on report rows or on slices (no running total needed)."""
    x = slices.withColumn("period_start", floor_to("interval_start_time", width_ms))
    return x.groupBy("cell_id", "period_start").agg(
        F.sum("interval_bytes").cast("long").alias("total_bytes"),
        F.count(F.lit(1)).alias("slices"),
        F.countDistinct("user_id").alias("users"),
    )


def report_slices(spark, base_dir: str) -> DataFrame:
    """The report's slices without running totals or ordering."""
    pos = prepare_positions(read_positions(spark, base_dir))
    fl = prepare_flows(read_flows(spark, base_dir))
    return slices_from_sub_flows(positive_visits(sub_flows(pos, fl)))


def cell_half_hour_usage(spark, base_dir: str) -> DataFrame:
    """Load per cell and half hour: the attributed bytes of all flows."""
    return cell_load(report_slices(spark, base_dir))


def allocation_per_flow(
    flows_hist: DataFrame, *, width_ms: int = HALF_HOUR_MS, max_buckets: int | None = 8
) -> DataFrame:
    """For each flow row with its `history`: the number of report slices it yields
    and the sum of their bytes, computed inside the row with array functions (no
    explode and regroup, so copies of a flow need no identity)."""
    h = F.col("history")
    s, e = F.col("flow_start_time"), F.col("flow_end_time")
    flow_ms = diff_ms(e, s)
    idx = F.when(F.size(h) > 0, F.sequence(F.lit(0), F.size(h) - 1)).otherwise(F.array().cast("array<int>"))

    def visit(i):
        start = F.greatest(F.get(h, i)["arrival_time"], s)
        end = F.when(i == 0, e).otherwise(F.get(h, i - 1)["arrival_time"])
        return F.struct(start.alias("a"), end.alias("b"))

    visits = F.transform(idx, visit)

    def piece_bytes(v):
        ks = bucket_indexes(v["a"], v["b"], width_ms, max_buckets)
        return F.transform(
            ks,
            lambda k: prorate(
                F.col("bytes"), diff_ms(piece_end(v["a"], v["b"], k, width_ms), piece_start(v["a"], k, width_ms)), flow_ms
            ),
        )

    shares = F.flatten(F.transform(visits, piece_bytes))
    allocated = F.aggregate(shares, F.lit(0).cast("long"), lambda acc, x: acc + x)
    allocated = F.when(F.col("bytes").isNull(), F.lit(None).cast("long")).otherwise(allocated)
    return flows_hist.select(
        "flow_id",
        "user_id",
        "flow_start_time",
        "flow_end_time",
        F.col("bytes").alias("flow_bytes"),
        F.size(shares).cast("long").alias("slices"),
        allocated.alias("allocated_bytes"),
        (F.col("bytes") - allocated).alias("unallocated_bytes"),
    )


def flow_allocation_reconciliation(spark, base_dir: str) -> DataFrame:
    """Each flow's bytes against what the report attributed to it: slices,
    allocated and unallocated bytes (caps, rounding and missing positions)."""
    pos = prepare_positions(read_positions(spark, base_dir))
    fl = prepare_flows(read_flows(spark, base_dir))
    return allocation_per_flow(flows_with_history(pos, fl, keep_unmatched=True))


def cell_dwell_per_flow(flows_hist: DataFrame) -> DataFrame:
    """For each flow row with its `history`: one row per distinct cell of its
    positive visits, with the number of visits merged, their total time
    (`dwell_ms`) and that time's share of the flow (`dwell_share`).

    Visits are the report's (slot i runs from `max(arrival_i, start)` to the
    next newer arrival, the flow's end for slot 0); repeated visits of one cell
    are merged, an unknown cell counts as one cell. The work stays inside the
    row (at most `depth` visits), so copies of a flow need no identity and the
    rows keep the timeline's partitioning. Shares add up to the part of the
    flow the positions cover; flows with no positive visit give no rows."""
    h = F.col("history")
    s, e = F.col("flow_start_time"), F.col("flow_end_time")
    idx = F.when(F.size(h) > 0, F.sequence(F.lit(0), F.size(h) - 1)).otherwise(F.array().cast("array<int>"))

    def visit(i):
        start = F.greatest(F.get(h, i)["arrival_time"], s)
        end = F.when(i == 0, e).otherwise(F.get(h, i - 1)["arrival_time"])
        return F.struct(F.get(h, i)["cell_id"].alias("cell_id"), diff_ms(end, start).alias("ms"))

    visits = F.filter(F.transform(idx, visit), lambda v: v["ms"] > 0)
    cells = F.array_distinct(F.transform(visits, lambda v: v["cell_id"]))

    def per_cell(c):
        mine = F.filter(visits, lambda v: v["cell_id"].eqNullSafe(c))
        dwell = F.aggregate(mine, F.lit(0).cast("long"), lambda acc, v: acc + v["ms"])
        return F.struct(c.alias("cell_id"), F.size(mine).alias("visits"), dwell.alias("dwell_ms"))

    flow_ms = diff_ms(e, s)
    x = flows_hist.select(
        "user_id", "flow_id", "flow_start_time", "flow_end_time",
        flow_ms.alias("flow_ms"),
        F.explode(F.transform(cells, per_cell)).alias("_c"),
    )
    return x.select(
        "user_id",
        "flow_id",
        "flow_start_time",
        "flow_end_time",
        "flow_ms",
        F.col("_c.cell_id").alias("cell_id"),
        F.col("_c.visits").alias("visits"),
        F.col("_c.dwell_ms").alias("dwell_ms"),
        (F.col("_c.dwell_ms").cast("double") / F.col("flow_ms").cast("double")).alias("dwell_share"),
    )


def flow_cell_dwell_share(spark, base_dir: str) -> DataFrame:
    """For each flow the report places, the share of its duration spent in each
    distinct cell: a per-flow cell profile, next to the byte attribution."""
    pos = prepare_positions(read_positions(spark, base_dir))
    fl = prepare_flows(read_flows(spark, base_dir))
    return cell_dwell_per_flow(flows_with_history(pos, fl))


def flows_without_position(positions: DataFrame, flows: DataFrame) -> DataFrame:
    """Flow rows (as given) that no position can place: no user id, or no position
    of exactly that user at or before the flow's end (times truncated to ms).

    Needs only each user's first arrival: an aggregation, then a left join."""
    first = (
        prepare_positions(positions)
        .groupBy("user_id")
        .agg(F.min("arrival_time").alias("_first"))
    )
    j = flows.join(first, "user_id", "left")
    cond = (
        F.col("user_id").isNull()
        | F.col("_first").isNull()
        | (F.col("_first") > truncate_ms("flow_end_time"))
    )
    return j.where(cond).select(*flows.columns)


def unmatched_flows(spark, base_dir: str) -> DataFrame:
    """Flows the report cannot place."""
    return flows_without_position(read_positions(spark, base_dir), read_flows(spark, base_dir))


def flow_clock_usage(flows: DataFrame, width_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Every flow row cut at clock buckets (no cap), bytes shared by duration, with
    a running total per (user_id, flow_id, flow_end_time)."""
    x = flows.withColumn("flow_start_time", truncate_ms("flow_start_time")).withColumn(
        "flow_end_time", truncate_ms("flow_end_time")
    )
    x = x.where(F.col("flow_start_time").isNotNull() & F.col("flow_end_time").isNotNull())
    x = x.withColumn("_flow_ms", diff_ms("flow_end_time", "flow_start_time"))
    x = split_by_clock(x, "flow_start_time", "flow_end_time", width_ms=width_ms, max_buckets=None)
    x = with_prorated(x, "bytes", "_flow_ms")
    order = ["interval_start_time", "interval_end_time", "flow_start_time", "bytes", "interval_bytes"]
    x = running_total(
        x,
        "interval_bytes",
        ["user_id", "flow_id", "flow_end_time"],
        [F.col(c).asc_nulls_first() for c in order],
    )
    return x.select(
        "flow_id",
        "user_id",
        "flow_start_time",
        "flow_end_time",
        "bytes",
        "interval_start_time",
        "interval_end_time",
        "interval_bytes",
        "cumulative_bytes",
    )


def flow_half_hour_usage(spark, base_dir: str) -> DataFrame:
    """Every flow cut at clock half hours, cell aside, with bytes shared by duration."""
    return flow_clock_usage(read_flows(spark, base_dir))


def user_load(slices: DataFrame, width_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Attributed bytes per user and clock bucket: total, slice count and the
    number of distinct cells the bytes were attributed to."""
    x = slices.withColumn("period_start", floor_to("interval_start_time", width_ms))
    return x.groupBy("user_id", "period_start").agg(
        F.sum("interval_bytes").cast("long").alias("total_bytes"),
        F.count(F.lit(1)).alias("slices"),
        F.countDistinct("cell_id").alias("cells"),
    )


def user_half_hour_usage(spark, base_dir: str) -> DataFrame:
    """Bytes attributed per subscriber and half hour (the per-user view of the
    cell load), for usage and billing checks."""
    return user_load(report_slices(spark, base_dir))


def handovers(positions: DataFrame, width_ms: int = HALF_HOUR_MS, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Moves between cells: for each position whose user's previous position (in
    timeline order, any age) was in another cell, one move from that cell to this
    one, counted per clock bucket of the arrival. Positions with an unknown cell
    on either side are not moves.

    The previous position comes from the keyed history with depth 2, so a heavy
    user is spread over chunks like everywhere else. Few moves are alike, so they are
    counted in as many tasks as their number asks for, after one exchange."""
    positions = prepare_positions(positions)
    policy = with_heavy_keys(policy, positions)
    hist = position_history(positions, depth=2, horizon_ms=None, policy=policy)
    prev = F.get(F.col("history"), 1)["cell_id"]
    moves = hist.where(prev.isNotNull() & F.col("cell_id").isNotNull() & (prev != F.col("cell_id")))
    moves = moves.select(
        prev.alias("from_cell"),
        F.col("cell_id").alias("to_cell"),
        floor_to("arrival_time", width_ms).alias("period_start"),
        "user_id",
    )
    keys = ["from_cell", "to_cell", "period_start"]
    return deal(moves, policy, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("user_id").alias("users")
    )


def cell_handover_counts(spark, base_dir: str) -> DataFrame:
    """Cell-to-cell moves per half hour from consecutive position reports: the
    mobility load next to the data load."""
    return handovers(read_positions(spark, base_dir))


def daily_peaks(slices: DataFrame) -> DataFrame:
    """Per cell and UTC day: attributed bytes, the clock half hour with the most of
    them, and the most slices at one instant with the first such instant.

    No slice crosses a clock half hour, so concurrency is counted within each one:
    slices add one at their start and take one away at their end. Changes at the same
    instant are summed before the shuffle, and a busy cell spreads over its half hours."""
    # Both changes come from the slice itself; a union would compute all slices twice.
    start = F.struct(F.col("interval_start_time").alias("at"), F.lit(1).alias("change"), "interval_bytes")
    end = F.struct(
        F.col("interval_end_time").alias("at"), F.lit(-1).alias("change"), F.lit(None).cast("long").alias("interval_bytes")
    )
    half_hour = floor_to("interval_start_time", HALF_HOUR_MS).alias("half_hour")
    changes = slices.select("cell_id", half_hour, F.inline(F.array(start, end))).groupBy("cell_id", "half_hour", "at").agg(
        F.sum("change").alias("change"), F.sum("interval_bytes").alias("bytes")
    )
    so_far = Window.partitionBy("cell_id", "half_hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    flows = F.struct(F.sum("change").over(so_far).alias("flows"), (-to_millis("at")).alias("earliest"))
    per_half_hour = changes.withColumn("flows", flows).groupBy("cell_id", "half_hour").agg(
        F.sum("bytes").alias("bytes"), F.max("flows").alias("flows")
    )
    busiest = F.max(F.struct("bytes", (-to_millis("half_hour")).alias("earliest")))
    days = per_half_hour.groupBy("cell_id", F.to_date(utc_wall_clock("half_hour")).alias("day")).agg(
        F.sum("bytes").alias("day_bytes"), busiest.alias("busiest"), F.max("flows").alias("most")
    )
    return days.select(
        "cell_id",
        "day",
        "day_bytes",
        from_millis(-F.col("busiest.earliest")).alias("peak_start"),
        F.col("busiest.bytes").alias("peak_bytes"),
        F.col("most.flows").alias("peak_flows"),
        from_millis(-F.col("most.earliest")).alias("peak_flows_time"),
    )


def cell_daily_peaks(spark, base_dir: str) -> DataFrame:
    """Capacity planning: each cell's busiest half hour per day and the most flows it
    carried at one moment."""
    return daily_peaks(report_slices(spark, base_dir))
