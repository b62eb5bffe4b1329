"""How the delivery files of both feeds arrived: replays, outages and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellshare.functions.timefns import diff_ms, truncate_ms
from cellshare.plans.report import delivery_time
from cellshare.sources.tables import read_flows, read_positions


def audit_deliveries(rows: DataFrame, feed: str, event_time: str) -> DataFrame:
    """One row per delivery file of a feed.

    resent_rows: rows equal to one of an earlier file or to another one of the same
        file, in all columns but `source_file`.
    gap_ms: time since the delivery before; null for the first.
    max_delay_ms, p99_delay_ms: the greatest delay of the file's rows, and the smallest
        that 99% of them don't exceed.

    Copies and equal delays are counted before they are shuffled, so neither a row sent
    many times nor a large file weighs on one task."""
    delivered = delivery_time("source_file")
    content = [c for c in rows.columns if c != "source_file"]
    first = F.min(F.struct(delivered.alias("delivered_at"), "source_file")).alias("first")
    originals = (
        rows.groupBy(*content).agg(first)
        .groupBy(F.col("first.source_file").alias("source_file"))
        .agg(F.count("*").alias("originals"))
    )
    delays = rows.groupBy("source_file", diff_ms(delivered, truncate_ms(event_time)).alias("delay")).agg(
        F.count("*").alias("rows")
    )
    file = Window.partitionBy("source_file")
    up_to = F.sum("rows").over(file.orderBy("delay"))
    files = (
        delays.select("*", up_to.alias("up_to"), F.sum("rows").over(file).alias("row_count"))
        .groupBy("source_file")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("delay").alias("max_delay_ms"),
            F.min(F.when(F.col("up_to") * 100 >= F.col("row_count") * 99, F.col("delay"))).alias("p99_delay_ms"),
        )
        .withColumn("delivered_at", delivered)
    )
    # One row per delivery time, so this window stays small.
    before = F.lag("delivered_at").over(Window.orderBy("delivered_at"))
    gaps = files.select("delivered_at").distinct().select("delivered_at", diff_ms("delivered_at", before).alias("gap_ms"))
    return (
        files.join(originals, "source_file", "left")
        .join(gaps, "delivered_at", "left")
        .select(
            F.lit(feed).alias("feed"),
            "source_file",
            "delivered_at",
            "row_count",
            (F.col("row_count") - F.coalesce("originals", F.lit(0))).alias("resent_rows"),
            "gap_ms",
            "max_delay_ms",
            "p99_delay_ms",
        )
    )


def feed_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds' delivery files, to find replays and outages and to set the watermark."""
    positions = audit_deliveries(read_positions(spark, base_dir), "positions", "arrival_time")
    return positions.unionByName(audit_deliveries(read_flows(spark, base_dir), "flows", "flow_end_time"))
