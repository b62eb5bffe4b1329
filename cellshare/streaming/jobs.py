"""Streaming jobs: live feeds read from a drop folder, results in tables.

Each `*_stream` job reads delivery files as they land (Structured Streaming
file source, `maxFilesPerTrigger` files per micro-batch), processes every
micro-batch with `engine.DeliveryProcessor` or a feed processor, and returns
the table it wrote. Event-time rules are those of `deliveries`; emitted rows are
produced by the same operators as the batch jobs.

Delivery files are Parquet files of the unified feed layout
(`deliveries.UNIFIED_SCHEMA`) or of raw CSV lines (`file_name, line_no, line`),
one file per delivery, landing in delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cellshare.functions.timefns import HALF_HOUR_MS, floor_to, to_millis, utc_wall_clock
from cellshare.operators import asof
from cellshare.operators.visits import explode_history
from cellshare.plans.report import (
    REPORT_ORDER,
    prepare_sub_flows,
    report_from_slices,
    slices_from_sub_flows,
    sub_flow_table,
    usage_report_frames,
)
from cellshare.sources.feed_lines import flow_lines, position_lines, rejected_lines
from cellshare.sources.schemas import FEED_LINES, REPORT_COLUMNS, SUB_FLOW_COLUMNS, SUB_FLOWS
from cellshare.sources.schemas import FLOWS as FLOWS_SCHEMA
from cellshare.sources.tables import prepare_flows, prepare_positions, read_flows, read_positions
from cellshare.streaming.changelog import END_OF_STREAM, ChangeLog
from cellshare.streaming.deliveries import (
    FLOWS,
    POSITIONS,
    UNIFIED_SCHEMA,
    delivery_key,
    late_rows,
    unify,
    with_watermark,
)
from cellshare.streaming.engine import LATE, DeliveryProcessor, Held, StreamLayout, read_output, run_delivery_stream

DEFAULT_FILES_PER_TRIGGER = 200


# -- sources ----------------------------------------------------------------


def delivery_stream(spark: SparkSession, drop_dir: str, files_per_trigger: int) -> DataFrame:
    """Unified position and flow rows from the delivery files of `drop_dir`."""
    return (
        spark.readStream.schema(UNIFIED_SCHEMA + ", delivery string")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(drop_dir)
    )


def line_stream(spark: SparkSession, drop_dir: str, files_per_trigger: int) -> DataFrame:
    """Raw CSV lines of the delivery files of `drop_dir`."""
    schema = FEED_LINES.simpleString()[len("struct<"):-1].replace(":", " ")
    return (
        spark.readStream.schema(schema + ", delivery string")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(drop_dir)
    )


# -- emitters ---------------------------------------------------------------


def _emit_report(pos, released, lo, hi):
    return usage_report_frames(pos, released, ordered=False)


def _emit_asof(pos, released, lo, hi):
    out = asof.latest_position(prepare_positions(pos), prepare_flows(released))
    return out.select(
        "flow_id", "user_id", "flow_start_time", "flow_end_time", "bytes", "cell_id", "cell_arrival_time"
    )


def _emit_sub_flows(pos, released, lo, hi):
    return sub_flow_table(pos, released)


def _emit_history(pos, released, lo, hi):
    hist = asof.position_history(prepare_positions(pos))
    a = to_millis("arrival_time")
    return hist.where((a >= F.lit(lo)) & (a < F.lit(hi)))


def _emit_matches(pos, released, lo, hi):
    return asof.flows_with_history(prepare_positions(pos), prepare_flows(released))


def _parts(report_rows: DataFrame, *keys: str) -> DataFrame:
    """Report rows summed up by cell, half hour, user and `keys`."""
    half_hours = report_rows.withColumn("period_start", floor_to("interval_start_time", HALF_HOUR_MS))
    return half_hours.groupBy("cell_id", "period_start", *keys, "user_id").agg(
        F.sum("interval_bytes").alias("b"), F.count(F.lit(1)).alias("n")
    )


def _emit_cell_parts(pos, released, lo, hi):
    return _parts(_emit_report(pos, released, lo, hi))


def cell_totals(parts: DataFrame, *keys: str) -> DataFrame:
    """Sums of `_parts` by cell, half hour and `keys`."""
    return parts.groupBy("cell_id", "period_start", *keys).agg(
        F.sum("b").cast("long").alias("total_bytes"),
        F.sum("n").cast("long").alias("slices"),
        F.countDistinct("user_id").alias("users"),
    )


# -- jobs over unified delivery files ---------------------------------------


def _run(spark, drop_dir, root, files_per_trigger, ended, outputs, **kwargs) -> DeliveryProcessor:
    proc = DeliveryProcessor(spark, StreamLayout(root), outputs, **kwargs)
    run_delivery_stream(delivery_stream(spark, drop_dir, files_per_trigger), proc.process, proc.layout)
    if ended:
        proc.finish()
    return proc


def run_usage_report_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """The report on live feeds: each flow's slices emitted once, together, after
    the watermark passes its end. Returns (report, late rows)."""
    proc = _run(spark, drop_dir, root, files_per_trigger, ended, {"report": _emit_report})
    return proc.read("report", ended).orderBy(*REPORT_ORDER), proc.read(LATE)


def run_latest_position_asof_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """Stream-to-stream as-of join of live flows to live positions."""
    return _run(spark, drop_dir, root, files_per_trigger, ended, {"asof": _emit_asof}).read("asof", ended)


def run_sub_flow_pump_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """The continuous insert: sub-flow rows appended as flows close."""
    return _run(spark, drop_dir, root, files_per_trigger, ended, {"sub_flows": _emit_sub_flows}).read("sub_flows", ended)


def run_position_history_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """Keyed sliding history of a live position feed (watermark of positions only)."""
    proc = _run(spark, drop_dir, root, files_per_trigger, ended, {"history": _emit_history}, feeds=(POSITIONS,))
    return proc.read("history", ended)


def run_cell_half_hour_usage_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """Live load per cell and half hour. Each micro-batch appends what it adds per user,
    and readers sum it up, so no total is ever written again."""
    proc = _run(spark, drop_dir, root, files_per_trigger, ended, {"cells": _emit_cell_parts})
    return cell_totals(proc.read("cells", ended))


# -- closed books of the cell load ------------------------------------------------

BOOKS_CLOSE_MS = 9 * HALF_HOUR_MS  # from the start of a half hour: four hours after its end


def _emit_ledger_parts(pos, released, lo, hi):
    """Slices summed up by the time at which their half hour's books close: four hours
    after it ended, or when the flow ended if that was later."""
    start, end = to_millis(floor_to("interval_start_time", HALF_HOUR_MS)), to_millis("flow_end_time")
    flow_end = F.ceil(end / HALF_HOUR_MS) * HALF_HOUR_MS
    report = _emit_report(pos, released, lo, hi)
    return _parts(report.withColumn("closes_ms", F.greatest(start + BOOKS_CLOSE_MS, flow_end)), "closes_ms")


def _ledger_rows(parts: DataFrame) -> DataFrame:
    in_time = F.col("closes_ms") == to_millis("period_start") + BOOKS_CLOSE_MS
    rows = cell_totals(parts, "closes_ms")
    return rows.select(
        "cell_id", "period_start", F.timestamp_millis("closes_ms").alias("closed_at"), (~in_time).alias("correction"),
        "total_bytes", "slices", "users",
    )


_LEDGER = Held(
    "cell_id string, period_start timestamp, closes_ms bigint, user_id string, b bigint, n bigint", lambda x: x, _ledger_rows
)


def run_cell_usage_ledger_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """Append-only ledger of the load per cell and half hour.

    A half hour is published once, four hours after its end, and leaves the state. Flows
    that end later follow as corrections of their own. So the state holds open books
    only, however long the stream has run."""
    proc = _run(spark, drop_dir, root, files_per_trigger, ended, {"ledger": _emit_ledger_parts}, held={"ledger": _LEDGER})
    return proc.read("ledger_published", ended)


# -- every stage under a name ------------------------------------------------------

LIVE_STAGES = {"history": "arrival_time", "asof_match": "flow_end_time", "sub_flows": "flow_end_time",
               "slices": "flow_end_time", "report": "flow_end_time"}


def register_live_views(proc: DeliveryProcessor, ended: bool = False, prefix: str = "live_") -> None:
    """Name every stage in SQL, `live_history` to `live_report`, as of the newest
    committed micro-batch; with `ended`, with what was pending at the end.

    The stream stores the history and the matched flows. The other stages follow
    from the matched flows of each row alone, or of one flow, so they are plain views."""
    matches = proc.read("matches", ended)
    newest = F.get("history", F.lit(0))
    sub = explode_history(matches)
    slices = slices_from_sub_flows(sub)
    stages = {
        "history": proc.read("history", ended),
        "asof_match": matches.select(
            "flow_id", "user_id", "flow_start_time", "flow_end_time", "bytes", newest["cell_id"].alias("cell_id"),
            newest["arrival_time"].alias("cell_arrival_time"),
        ),
        "sub_flows": sub,
        "slices": slices,
        "report": report_from_slices(slices, ordered=False),
    }
    for name, stage in stages.items():
        stage.createOrReplaceTempView(prefix + name)


def live_stage_summary(spark: SparkSession, prefix: str = "live_") -> DataFrame:
    """Rows, users and the latest event time of every live view, read through SQL."""
    parts = [
        f"SELECT '{name}' AS stage, count(*) AS row_count, count(DISTINCT user_id) AS users, max({time}) AS last_event_time "
        f"FROM {prefix}{name}"
        for name, time in LIVE_STAGES.items()
    ]
    return spark.sql(" UNION ALL ".join(parts))


def run_live_stage_views(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False) -> DataFrame:
    """Run the live report with a SQL view of every stage; returns their summary.

    The views exist before the first micro-batch and move on with each one, so they
    can be queried at any time while the stream runs, also after a restart."""
    outputs = {"history": _emit_history, "matches": _emit_matches}
    proc = DeliveryProcessor(spark, StreamLayout(root), outputs)
    proc.committed = lambda: register_live_views(proc)
    register_live_views(proc)
    run_delivery_stream(delivery_stream(spark, drop_dir, files_per_trigger), proc.process, proc.layout)
    if ended:
        proc.finish()
        register_live_views(proc, ended)
    return live_stage_summary(spark)


# -- a flow feed without resends ----------------------------------------------------


def run_distinct_flows_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Each flow once, as its first delivery sent it, however late it is sent again.

    Copies are equal in all columns but `source_file`, so they end on the same day. The
    output is stored by that day and is the memory of the stream: a micro-batch looks
    its flows up in the days that they ended on, and needs no state that grows with age."""
    layout = StreamLayout(root)
    content = [x for x in FLOWS_SCHEMA.names if x != "source_file"]
    stored = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLOWS_SCHEMA) + ", day date, batch_id bigint"

    def output() -> DataFrame:
        try:
            return spark.read.schema(stored).parquet(layout.output("flows"))
        except AnalysisException:
            return spark.createDataFrame([], stored)

    def handle(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(delivery_key("source_file").alias("delivery"), "source_file")
        flows = batch.where(F.col("feed") == FLOWS).groupBy(*content).agg(F.min(order)["source_file"].alias("source_file"))
        flows = flows.withColumn("day", F.to_date(utc_wall_clock("flow_end_time"))).cache()
        days = [x[0] for x in flows.select("day").distinct().collect()]
        known = output().where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select(*[F.col(x).alias(f"_{x}") for x in content])
        same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in content]
        new = flows.join(known, same, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        writer = new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "batch_id").parquet(layout.output("flows"))
        flows.unpersist()

    run_delivery_stream(delivery_stream(spark, drop_dir, files_per_trigger), handle, layout)
    return output().select(*FLOWS_SCHEMA.names)


# -- jobs over raw CSV delivery files -----------------------------------------


def _lines_to_unified(lines: DataFrame) -> DataFrame:
    return unify(position_lines(lines), flow_lines(lines))


class _LinesToDeliveries:
    """Parses each micro-batch of raw lines, quarantines rejects, then hands the
    accepted rows to a delivery processor."""

    def __init__(self, processor: DeliveryProcessor):
        self.processor = processor

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rejected_lines(batch).write.mode("overwrite").parquet(
            self.processor.layout.batch("rejects", batch_id)
        )
        self.processor.process(_lines_to_unified(batch), batch_id)


def run_usage_report_from_files_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """The project live: CSV delivery files parsed as they land, rejects
    quarantined, usage attributed with event-time watermarks."""
    proc = DeliveryProcessor(spark, StreamLayout(root), {"report": _emit_report})
    run_delivery_stream(line_stream(spark, drop_dir, files_per_trigger), _LinesToDeliveries(proc), proc.layout)
    if ended:
        proc.finish()
    return proc.read("report", ended).orderBy(*REPORT_ORDER)


def _run_ingest(spark, drop_dir, root, files_per_trigger, parse, name):
    layout = StreamLayout(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parse(batch).write.mode("overwrite").parquet(layout.batch(name, batch_id))
        rejected_lines(batch).write.mode("overwrite").parquet(layout.batch("rejects", batch_id))

    run_delivery_stream(line_stream(spark, drop_dir, files_per_trigger), handle, layout)
    return read_output(spark, layout, name, parse(spark.createDataFrame([], FEED_LINES)))


def run_position_feed_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Position files ingested as they land, each file once, into a validated table."""
    return _run_ingest(spark, drop_dir, root, files_per_trigger, position_lines, "positions")


def run_flow_feed_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Flow files ingested as they land, each file once, into a validated table."""
    return _run_ingest(spark, drop_dir, root, files_per_trigger, flow_lines, "flows")


# -- the report query over a live sub-flow table --------------------------------


def run_sub_flow_report_stream(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, ended=False):
    """The report query reading the sub-flow table as a stream.

    A flow's rows are held until a later flow end time has been seen (the table
    is written in flow-end order), then emitted together with their running
    totals; nothing is dropped as late, and the rest is flushed at the end."""
    layout = StreamLayout(root)
    log = ChangeLog(spark, layout.state)
    sub_schema = SUB_FLOWS.simpleString()[len("struct<"):-1].replace(":", " ")
    end = to_millis("flow_end_time")

    def report(released: DataFrame) -> DataFrame:
        return report_from_slices(slices_from_sub_flows(prepare_sub_flows(released)), ordered=False)

    def pending(before: int = END_OF_STREAM) -> tuple[DataFrame, int | None]:
        """Rows held before a micro-batch, and the latest flow end seen so far."""
        versions = log.versions(before)
        seen = log.read("seen", "latest bigint", versions[-1:]).first()
        latest = seen[0] if seen else None
        rows = log.read("pending", sub_schema, versions)
        return (rows if latest is None else rows.where(end >= F.lit(latest))), latest

    def handle(batch: DataFrame, batch_id: int) -> None:
        held, latest = pending(batch_id)
        new = batch.select(*SUB_FLOW_COLUMNS).cache()
        top = max((x for x in (latest, new.agg(F.max(end)).first()[0]) if x is not None), default=None)
        rows = held.unionByName(new)
        report(rows.where(end < F.lit(top))).write.mode("overwrite").parquet(layout.batch("report", batch_id))
        seen = {"seen": spark.createDataFrame([(top,)], "latest bigint")}
        log.write(batch_id, {"pending": new.where(end >= F.lit(top))} | seen, lambda: {"pending": rows.where(end >= F.lit(top))} | seen)
        new.unpersist()

    source = spark.readStream.schema(sub_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(drop_dir)
    run_delivery_stream(source, handle, layout)
    out = read_output(spark, layout, "report", report(spark.createDataFrame([], SUB_FLOWS)))
    if ended:
        out = out.unionByName(report(pending()[0]))
    return out.orderBy(*REPORT_ORDER)


# -- a lookup table kept current ----------------------------------------------


def latest_cells(positions: DataFrame) -> DataFrame:
    """Each user's last position in order of arrival time, then cell (null first)."""
    last = F.max(F.struct("arrival_time", "cell_id")).alias("last")
    return prepare_positions(positions).groupBy("user_id").agg(last).select("user_id", "last.cell_id", "last.arrival_time")


_CELLS = "user_id string, cell_id string, arrival_time timestamp"


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    """The lookup table of `run_current_user_cells` after its newest micro-batch."""
    log = ChangeLog(spark, StreamLayout(root).state)
    return latest_cells(log.read("cells", _CELLS, log.versions()))


def run_current_user_cells(spark, drop_dir, root, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """The latest cell of each user, kept current as position reports land.

    A micro-batch writes the latest cells of its own users, and the whole table only when
    these changes outnumber it. Readers take the latest entry per user of all versions
    that are committed, so they never see a user twice or missing. A late report counts
    but never replaces a newer one."""
    layout = StreamLayout(root)
    log = ChangeLog(spark, layout.state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = latest_cells(batch.where(F.col("feed") == POSITIONS))
        known = log.read("cells", _CELLS, log.versions(batch_id))
        log.write(batch_id, {"cells": new}, lambda: {"cells": latest_cells(known.unionByName(new))})

    run_delivery_stream(delivery_stream(spark, drop_dir, files_per_trigger), handle, layout)
    return current_cells(spark, root)


# -- the side output as a batch job ----------------------------------------------


def late_feed_rows(positions: DataFrame, flows: DataFrame) -> DataFrame:
    """Rows of either feed that arrive too late for the watermark of their
    delivery, computed over whole tables (the streaming jobs write the same rows
    batch by batch)."""
    return late_rows(with_watermark(unify(positions, flows), {}))


def stream_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the live report: position and flow rows left out as late."""
    return late_feed_rows(read_positions(spark, base_dir), read_flows(spark, base_dir))


def on_time_feeds(positions: DataFrame, flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both feeds the live report uses: those not late for the
    watermark of their delivery (as decided over whole tables)."""
    tagged = with_watermark(unify(positions, flows), {}).where(~F.col("_late"))
    pos = tagged.where(F.col("feed") == POSITIONS).select("arrival_time", "user_id", "cell_id", "source_file")
    fl = tagged.where(F.col("feed") == FLOWS).select(
        "flow_start_time", "flow_end_time", "flow_id", "user_id", "bytes", "source_file"
    )
    return pos, fl


def report_revisions(positions: DataFrame, flows: DataFrame) -> DataFrame:
    """Report rows that a backfill over all rows revises against the live report,
    which leaves late rows out: `revision` is 'added' for a row only the backfill
    has and 'removed' for a row only the live report has, each repeated as often
    as the difference holds (late flows are only added; flows that late
    positions change have their old rows removed and new rows added).

    One aggregation: rows of both reports are counted +1 and -1 per distinct
    row (copies combine map-side), and a nonzero net count is expanded again."""
    live = usage_report_frames(*on_time_feeds(positions, flows), ordered=False)
    full = usage_report_frames(positions, flows, ordered=False)
    both = full.select(*REPORT_COLUMNS, F.lit(1).alias("_n")).unionByName(
        live.select(*REPORT_COLUMNS, F.lit(-1).alias("_n"))
    )
    net = both.groupBy(*REPORT_COLUMNS).agg(F.sum("_n").alias("_net")).where(F.col("_net") != 0)
    revision = F.when(F.col("_net") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return net.select(
        *REPORT_COLUMNS,
        revision.alias("revision"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.abs(F.col("_net")))).alias("_copy"),
    ).drop("_copy")


def usage_report_late_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the batch backfill would revise in the live report: the report rows
    that late deliveries add or remove."""
    return report_revisions(read_positions(spark, base_dir), read_flows(spark, base_dir))
