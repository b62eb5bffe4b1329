"""Jobs on the position timeline alone or matched to flows: history, as-of, dwell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.functions.timefns import DAY_MS, HALF_HOUR_MS, floor_to
from cellshare.operators import asof
from cellshare.operators.slicing import split_by_clock
from cellshare.sources.tables import prepare_flows, prepare_positions, read_flows, read_positions


def position_history(spark, base_dir: str) -> DataFrame:
    """Each position report with its user's previous 19 positions within 24 hours,
    newest first (the report itself is the first element)."""
    return asof.position_history(prepare_positions(read_positions(spark, base_dir)))


def position_history_wide(spark, base_dir: str) -> DataFrame:
    """The history in a wide layout: cell_00..cell_19 and artm_00..artm_19."""
    return asof.history_wide(position_history(spark, base_dir))


def _asof(spark, base_dir, tolerance_ms):
    pos = prepare_positions(read_positions(spark, base_dir))
    fl = prepare_flows(read_flows(spark, base_dir))
    out = asof.latest_position(pos, fl, tolerance_ms=tolerance_ms)
    return out.select(
        "flow_id", "user_id", "flow_start_time", "flow_end_time", "bytes", "cell_id", "cell_arrival_time"
    )


def latest_position_asof(spark, base_dir: str) -> DataFrame:
    """As-of join: each flow with its user's newest position at or before the
    flow's end, however old."""
    return _asof(spark, base_dir, None)


def latest_position_asof_tolerance(spark, base_dir: str) -> DataFrame:
    """As-of join limited to positions at most 24 hours before the flow's end."""
    return _asof(spark, base_dir, DAY_MS)


def cell_dwell_intervals(spark, base_dir: str) -> DataFrame:
    """Point position reports turned into visits that last until the user's next
    report."""
    return asof.dwell_intervals(prepare_positions(read_positions(spark, base_dir)))


def occupancy_from_dwell(dwell: DataFrame, width_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Presence per cell and clock bucket from dwell intervals: total time, distinct
    users and number of visit pieces. Open visits (no departure) are left out."""
    visits = dwell.where(F.col("departure_time").isNotNull())
    pieces = split_by_clock(visits, "arrival_time", "departure_time", width_ms=width_ms, max_buckets=None)
    pieces = pieces.withColumn("period_start", floor_to("interval_start_time", width_ms))
    return pieces.groupBy("cell_id", "period_start").agg(
        F.sum("interval_ms").cast("long").alias("presence_ms"),
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("pieces"),
    )


def cell_occupancy_half_hour(spark, base_dir: str) -> DataFrame:
    """How long users stayed in each cell in each clock half hour, from position
    reports alone."""
    return occupancy_from_dwell(cell_dwell_intervals(spark, base_dir))
