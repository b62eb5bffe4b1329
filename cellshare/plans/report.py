"""The usage report: each flow's bytes shared across cells and clock half hours.

The report composes the operators in three stages:

1. split each flow by the cells its user was in (`sub_flows`): an as-of match at
   the flow's end plus the bounded history behind it;
2. cut each positive visit at clock half hours and prorate the flow's bytes by
   duration (`slices_from_sub_flows`);
3. add the running total per flow and order the rows (`report_from_slices`).

The written report is stored unordered and sorted when read back: the range
exchange that orders it then samples a plain scan instead of re-running the
timeline stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cellshare.functions.timefns import DAY_MS, HALF_HOUR_MS
from cellshare.operators.slicing import running_total, split_by_clock, with_prorated
from cellshare.operators.timeline import CHUNK, DEFAULT_POLICY, SkewPolicy
from cellshare.operators.visits import positive_visits, sub_flows, uncapped_visits
from cellshare.sources.schemas import REPORT_COLUMNS
from cellshare.sources.tables import prepare_flows, prepare_positions

SLICE_COLUMNS = [
    "user_id",
    "cell_id",
    "flow_id",
    "flow_start_time",
    "flow_end_time",
    "flow_bytes",
    "flow_ms",
    "flow_interval",
    "interval_start_time",
    "interval_end_time",
    "interval_ms",
    "interval_bytes",
]

REPORT_ORDER = ["rowtime", "flow_id", "interval_start_time"]

# Order of slices within a flow for the running total. Slices of one flow row
# never share a start; the later keys only make ties between different rows
# that share (user_id, flow_id, flow_end_time) deterministic.
SLICE_ORDER = [
    "interval_start_time",
    "interval_end_time",
    "flow_interval",
    "flow_start_time",
    "flow_bytes",
    "interval_bytes",
    "cell_id",
]


def slices_from_sub_flows(
    sub: DataFrame, *, width_ms: int = HALF_HOUR_MS, max_buckets: int | None = 8
) -> DataFrame:
    """Cut sub-flows at clock buckets and prorate `flow_bytes` by `flow_ms`.

    Inverted and empty sub-flows yield nothing; `flow_interval` is
    `<sub_flow_id>-<bucket>`. A timeline chunk column (`CHUNK`) is kept."""
    x = split_by_clock(
        sub,
        "sub_flow_start_time",
        "sub_flow_end_time",
        width_ms=width_ms,
        max_buckets=max_buckets,
        bucket_col="_k",
    )
    x = x.withColumn(
        "flow_interval", F.concat(F.col("sub_flow_id"), F.lit("-"), F.col("_k").cast("string"))
    )
    x = with_prorated(x, "flow_bytes", "flow_ms")
    return x.select(*SLICE_COLUMNS, *([CHUNK] if CHUNK in sub.columns else []))


def report_from_slices(slices: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Running total of interval_bytes per (user_id, flow_id, flow_end_time) in
    order of the slice, rowtime = flow_end_time; with `ordered`, rows sorted by
    rowtime, flow_id, interval_start_time.

    The running total clusters on (user_id, flow_id, flow_end_time). When the
    slices carry their timeline chunk (`CHUNK`), the window also partitions by
    it: a flow's chunk follows from its user and end time, so the groups are
    the same, and the rows are already clustered that way by the timeline's
    exchange, so no new shuffle is planned. The global order is a separate
    range exchange."""
    partition = ["user_id", "flow_id", "flow_end_time"]
    if CHUNK in slices.columns:
        partition = ["user_id", CHUNK, "flow_id", "flow_end_time"]
    x = running_total(
        slices,
        "interval_bytes",
        partition,
        [F.col(c).asc_nulls_first() for c in SLICE_ORDER],
    )
    x = x.withColumn("rowtime", F.col("flow_end_time")).select(*REPORT_COLUMNS)
    if ordered:
        x = x.orderBy(*REPORT_ORDER)
    return x


def usage_report_frames(
    positions: DataFrame,
    flows: DataFrame,
    *,
    depth: int | None = 20,
    horizon_ms: int | None = DAY_MS,
    tolerance_ms: int | None = None,
    width_ms: int = HALF_HOUR_MS,
    max_buckets: int | None = 8,
    ordered: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The report from raw position and flow DataFrames.

    depth: slots per flow (slot 0 and depth-1 earlier positions); None for all.
    horizon_ms: how far behind slot 0 earlier slots may lie; None for no limit.
    tolerance_ms: how far behind the flow's end slot 0 may lie; None for any age.
    width_ms, max_buckets: clock bucket width and the cap on buckets per visit.
    With depth and horizon both None the rank-based splitter is used, which
    needs no history arrays."""
    pos = prepare_positions(positions)
    fl = prepare_flows(flows)
    if depth is None and horizon_ms is None and tolerance_ms is None:
        visits = uncapped_visits(pos, fl, policy)
    else:
        if depth is None:
            raise ValueError("an unbounded depth needs horizon_ms=None and tolerance_ms=None")
        visits = positive_visits(
            sub_flows(
                pos,
                fl,
                depth=depth,
                horizon_ms=horizon_ms,
                tolerance_ms=tolerance_ms,
                keep_chunk=True,
                policy=policy,
            )
        )
    slices = slices_from_sub_flows(visits, width_ms=width_ms, max_buckets=max_buckets)
    return report_from_slices(slices, ordered=ordered)


def sub_flow_table(
    positions: DataFrame,
    flows: DataFrame,
    *,
    depth: int = 20,
    horizon_ms: int | None = DAY_MS,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The splitting stage: every slot of every matched flow, as stored in the
    sub-flow table (inverted and empty visits included)."""
    return sub_flows(
        prepare_positions(positions), prepare_flows(flows), depth=depth, horizon_ms=horizon_ms, policy=policy
    )


def flow_visit_table(
    positions: DataFrame,
    flows: DataFrame,
    *,
    depth: int | None = 20,
    horizon_ms: int | None = DAY_MS,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Sub-flows that overlap their flow for a positive time; uncapped when depth
    and horizon are None."""
    pos, fl = prepare_positions(positions), prepare_flows(flows)
    if depth is None and horizon_ms is None:
        return uncapped_visits(pos, fl, policy)
    return positive_visits(sub_flows(pos, fl, depth=depth, horizon_ms=horizon_ms, policy=policy))


def prepare_sub_flows(sub: DataFrame) -> DataFrame:
    """Stored sub-flows with their times truncated to milliseconds."""
    from cellshare.functions.timefns import truncate_ms

    out = sub
    for c in ("flow_start_time", "flow_end_time", "sub_flow_start_time", "sub_flow_end_time"):
        out = out.withColumn(c, truncate_ms(c))
    return out


def report_from_sub_flows(sub: DataFrame) -> DataFrame:
    """The report over stored sub-flows, unordered.

    Visits are brought together by flow before they are cut: there are fewer of them than
    slices, and they are narrower. The running total then needs no exchange of its own."""
    visits = positive_visits(prepare_sub_flows(sub)).repartition("user_id", "flow_id", "flow_end_time")
    return report_from_slices(slices_from_sub_flows(visits), ordered=False)


# Jobs over a folder of feed tables (`<base_dir>/<table>.parquet`).


def _feeds(spark, base_dir):
    from cellshare.sources.tables import read_flows, read_positions

    return read_positions(spark, base_dir), read_flows(spark, base_dir)


def usage_report_unwritten(spark, base_dir: str) -> DataFrame:
    """The flagship report as a lazy DataFrame (nothing written)."""
    pos, fl = _feeds(spark, base_dir)
    return usage_report_frames(pos, fl)


def usage_report(spark, base_dir: str) -> DataFrame:
    """Flagship: each flow's bytes shared across the cells its user passed through
    and the clock half hours it spans, with a running total per flow.

    Writes the report table (a fresh folder under the work folder) and returns
    it read back, in order rowtime, flow_id, interval_start_time."""
    from cellshare.sources.sinks import write_and_read

    pos, fl = _feeds(spark, base_dir)
    written = write_and_read(usage_report_frames(pos, fl, ordered=False), "usage_report")
    return written.orderBy(*REPORT_ORDER)


def usage_report_tolerance(spark, base_dir: str) -> DataFrame:
    """The report with slot 0 limited to positions at most 24 hours before the
    flow's end (the reading of the as-of window as a join bound)."""
    pos, fl = _feeds(spark, base_dir)
    return usage_report_frames(pos, fl, tolerance_ms=DAY_MS, ordered=False)


def usage_report_uncapped(spark, base_dir: str) -> DataFrame:
    """The report with no slot depth, no history horizon and no bucket cap, so a
    matched flow's bytes are spread over all of the time it has positions for."""
    pos, fl = _feeds(spark, base_dir)
    return usage_report_frames(pos, fl, depth=None, horizon_ms=None, max_buckets=None, ordered=False)


def report_for_day(spark, base_dir: str, day: str, snapshots: str | None = None) -> DataFrame:
    """Report rows of flows ending on UTC `day` (yyyy-MM-dd), with a `day` column.

    Flows are filtered to the day and positions to those before its end, both
    at the scan; every earlier position still counts. With the path of daily
    `snapshots` (see `plans.snapshots`), the newest one before the day stands for
    all earlier positions, and only the day's own are read."""
    import datetime as dt

    from cellshare.functions.timefns import utc_literal

    pos, fl = _feeds(spark, base_dir)
    d0 = dt.datetime.strptime(day, "%Y-%m-%d")
    d1 = d0 + dt.timedelta(days=1)
    lo, hi = utc_literal(f"{d0:%Y-%m-%d %H:%M:%S}"), utc_literal(f"{d1:%Y-%m-%d %H:%M:%S}")
    fl = fl.where((F.col("flow_end_time") >= lo) & (F.col("flow_end_time") < hi))
    pos = pos.where(F.col("arrival_time") < hi)
    if snapshots is not None:
        from cellshare.plans.snapshots import positions_in, snapshot_before

        earlier = positions_in(snapshot_before(spark, snapshots, d0.date()))
        pos = pos.where(F.col("arrival_time") >= lo).select(*earlier.columns).unionByName(earlier)
    rep = usage_report_frames(pos, fl, ordered=False)
    return rep.select(F.lit(d0.date()).alias("day"), *REPORT_COLUMNS)


def write_day_partition(report_day: DataFrame, table_path: str, day: str) -> None:
    """Replace partition `day` of the report table at `table_path`, also by an empty
    one. Other days are left alone; rerunning a day gives the same partition."""
    report_day.drop("day").write.mode("overwrite").parquet(f"{table_path}/day={day}")


BACKFILL_DAY = "2024-03-06"


def usage_report_by_day(
    spark, base_dir: str, day: str = BACKFILL_DAY, table: str | None = None, snapshots: str | None = None
) -> DataFrame:
    """Daily backfill of one UTC day, written as that day's partition of the report
    table at path `table` (a new one if None) and read back. `snapshots` is the path of
    daily position snapshots to read instead of older positions, if there are any."""
    from cellshare.sources.schemas import REPORT
    from cellshare.sources.sinks import new_path

    path = table or new_path(spark, "usage_report_by_day")
    write_day_partition(report_for_day(spark, base_dir, day, snapshots), path, day)
    schema = StructType([*REPORT.fields, StructField("day", DateType())])
    out = spark.read.schema(schema).parquet(path).where(F.col("day") == F.lit(day).cast("date"))
    return out.select("day", *REPORT_COLUMNS)


def sub_flow_pump(spark, base_dir: str) -> DataFrame:
    """The splitting stage: writes the sub-flow table (every slot of every
    matched flow, inverted and empty visits included) and returns it."""
    from cellshare.sources.sinks import write_and_read

    pos, fl = _feeds(spark, base_dir)
    return write_and_read(sub_flow_table(pos, fl), "sub_flows")


def flow_visits(spark, base_dir: str) -> DataFrame:
    """Each flow split by the cells its user was in: visits of positive length."""
    pos, fl = _feeds(spark, base_dir)
    return flow_visit_table(pos, fl)


def flow_visits_uncapped(spark, base_dir: str) -> DataFrame:
    """Each flow split by cell with every earlier position of its user as a slot."""
    pos, fl = _feeds(spark, base_dir)
    return flow_visit_table(pos, fl, depth=None, horizon_ms=None)


def _stored_sub_flows(spark, base_dir):
    from cellshare.sources.tables import read_sub_flows

    return prepare_sub_flows(read_sub_flows(spark, base_dir))


def sub_flow_slices(spark, base_dir: str) -> DataFrame:
    """Stored sub-flows cut at clock half hours (at most 8 per sub-flow) with the
    flow's bytes prorated."""
    return slices_from_sub_flows(_stored_sub_flows(spark, base_dir))


def sub_flow_slices_uncapped(spark, base_dir: str) -> DataFrame:
    """Stored sub-flows cut at every clock half hour they span."""
    return slices_from_sub_flows(_stored_sub_flows(spark, base_dir), max_buckets=None)


def sub_flow_report(spark, base_dir: str) -> DataFrame:
    """The report query over the stored sub-flow table, written and read back in
    report order."""
    from cellshare.sources.sinks import write_and_read
    from cellshare.sources.tables import read_sub_flows

    report = report_from_sub_flows(read_sub_flows(spark, base_dir))
    return write_and_read(report, "sub_flow_report").orderBy(*REPORT_ORDER)


def usage_report_via_sub_flows(spark, base_dir: str) -> DataFrame:
    """Two stages through storage: the splitting stage writes the sub-flow table,
    then the report query reads the written table back."""
    from cellshare.sources.sinks import new_path, write_and_read, write_parquet
    from cellshare.sources.schemas import SUB_FLOWS

    pos, fl = _feeds(spark, base_dir)
    path = new_path(spark, "sub_flows")
    write_parquet(sub_flow_table(pos, fl), path)
    stored = spark.read.schema(SUB_FLOWS).parquet(path)
    report = report_from_sub_flows(stored)
    return write_and_read(report, "usage_report_via_sub_flows").orderBy(*REPORT_ORDER)


def delivery_time(file_col: str) -> "F.Column":
    """The delivery time in a file name (`..._yyyyMMdd_HHmm_...`), read as UTC."""
    key = F.regexp_extract(F.col(file_col), r"(\d{8}_\d{4})", 1)
    return F.to_timestamp(F.concat(key, F.lit("Z")), "yyyyMMdd_HHmmX")


def merge_report_run(previous: DataFrame | None, positions: DataFrame, flows: DataFrame,
                     new_positions: DataFrame, new_flows: DataFrame,
                     policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """One incremental run: the report table after merging what arrived since the
    previous run.

    A position that arrives at `a` can only change flows of its user that end at
    or after `a`, and a new flow only its own rows. So per touched user, `t_u` is
    the earliest new arrival or new flow end; that user's rows with
    `flow_end_time >= t_u` are replaced by a recomputation of those flows over
    all positions so far, and every other row is kept as it is. `positions` and
    `flows` are everything delivered up to this run's cut-off."""
    touched = (
        prepare_positions(new_positions).select("user_id", F.col("arrival_time").alias("_t"))
        .unionByName(prepare_flows(new_flows).select("user_id", F.col("flow_end_time").alias("_t")))
        .groupBy("user_id")
        .agg(F.min("_t").alias("_since"))
    )
    fl = prepare_flows(flows).join(touched, "user_id").where(F.col("flow_end_time") >= F.col("_since"))
    pos = prepare_positions(positions).join(touched.select("user_id"), "user_id", "left_semi")
    fresh = usage_report_frames(pos, fl.drop("_since"), ordered=False, policy=policy)
    if previous is None:
        return fresh
    old = previous.join(touched, "user_id", "left")
    kept = old.where(F.col("_since").isNull() | (F.col("flow_end_time") < F.col("_since"))).select(*REPORT_COLUMNS)
    return kept.unionByName(fresh)


def delivery_run(cuts: list) -> "F.Column":
    """A row's run: the number of cut-offs before the delivery of its `source_file`."""
    passed = lambda at: F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < at))
    # In an array of its own, so that the name is parsed once and not for every cut-off.
    return F.get(F.transform(F.array(delivery_time("source_file")), passed), 0)


def incremental_cutoffs(spark, positions: DataFrame, flows: DataFrame, every_hours: int) -> list:
    """Cut-offs every `every_hours` of delivery time from the first delivery, and a
    last one after the final delivery."""
    times = positions.select(delivery_time("source_file").alias("d")).unionByName(
        flows.select(delivery_time("source_file").alias("d"))
    )
    lo, hi = times.agg(F.min("d"), F.max("d")).first()
    if lo is None:
        return []
    import datetime as dt

    cuts, c = [], lo
    while c < hi:
        cuts.append(c)
        c = c + dt.timedelta(hours=every_hours)
    cuts.append(hi)
    return cuts
