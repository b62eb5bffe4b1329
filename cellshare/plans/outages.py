"""Flows that ran while position reports were being lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellshare.functions.allocation import prorate
from cellshare.functions.timefns import from_millis, to_millis, truncate_ms
from cellshare.operators.overlaps import overlapping
from cellshare.sources.tables import read_flows, read_table

_FLOW = ["flow_id", "user_id", "flow_start_time", "flow_end_time", "bytes"]


def flows_in_outages(flows: DataFrame, outages: DataFrame) -> DataFrame:
    """One row per flow and outage of its collector that overlap, with the common period
    and the flow's bytes in it by duration.

    The collector is the `nNNN` at the end of the flow's file name. An outage without
    an end lasts until the last flow ends. Flows and outages without a length, and
    outages without a collector, match nothing."""
    times = [truncate_ms(x).alias(x) for x in ("flow_start_time", "flow_end_time")]
    a = flows.select("flow_id", "user_id", *times, "bytes", F.regexp_extract("source_file", r"(n\d{3})\.csv\z", 1).alias("node"))
    a = a.withColumns({"a_start_ms": to_millis("flow_start_time"), "a_end_ms": to_millis("flow_end_time")})
    last = a.agg(F.max("a_end_ms")).first()[0]
    end = F.least(F.coalesce(to_millis("end_time"), F.lit(last).cast("long")), F.lit(last).cast("long"))
    b = outages.select("outage_id", "node", to_millis("start_time").alias("b_start_ms"), end.alias("b_end_ms"))
    met = overlapping(a, b, ["node"])
    start, end = F.greatest("a_start_ms", "b_start_ms"), F.least("a_end_ms", "b_end_ms")
    return met.select(
        "outage_id", *_FLOW, from_millis(start).alias("overlap_start_time"), from_millis(end).alias("overlap_end_time"),
        prorate(F.col("bytes"), end - start, F.col("a_end_ms") - F.col("a_start_ms")).alias("overlap_bytes"),
    )


def flows_during_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows whose usage is in doubt, as their collector was losing position reports."""
    return flows_in_outages(read_flows(spark, base_dir), read_table(spark, base_dir, "feed_outages"))


FLOWS_DURING_OUTAGES_SQL = """
WITH f AS (
  SELECT *, regexp_extract(source_file, '(n\\d{3})\\.csv$', 1) AS node,
         epoch_us(flow_start_time) // 1000 AS s, epoch_us(flow_end_time) // 1000 AS e FROM data_flows
),
o AS (SELECT *, epoch_us(start_time) // 1000 AS os, coalesce(epoch_us(end_time) // 1000, 99999999999999) AS oe FROM feed_outages)
SELECT outage_id, flow_id, user_id, make_timestamp(s * 1000) AS flow_start_time, make_timestamp(e * 1000) AS flow_end_time,
       bytes, make_timestamp(greatest(s, os) * 1000) AS overlap_start_time,
       make_timestamp(least(e, oe) * 1000) AS overlap_end_time,
       CAST(round(CAST(bytes AS DOUBLE) * (least(e, oe) - greatest(s, os)) / (e - s)) AS BIGINT) AS overlap_bytes
FROM f JOIN o ON o.node = f.node AND greatest(s, os) < least(e, oe)"""
