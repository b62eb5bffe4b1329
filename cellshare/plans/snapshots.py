"""Each user's recent positions at the end of every day, stored by day.

A daily report needs the snapshot of the day before and its own day's positions, not
all positions so far. Snapshots follow from each other in the same way: those from
some day on need the one before it and the positions since. So late positions cost
a rewrite of the days since they arrived, and nothing older is read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellshare.functions.timefns import DAY_MS, from_millis, to_millis, utc_literal, utc_wall_clock
from cellshare.operators.asof import flows_with_history
from cellshare.operators.timeline import DEFAULT_POLICY, SkewPolicy, with_heavy_keys
from cellshare.plans.report import delivery_run, incremental_cutoffs
from cellshare.sources.sinks import new_path
from cellshare.sources.tables import prepare_positions, read_flows, read_positions

_COLUMNS = ["user_id", "arrival_time", "cell_id", "history"]
_SCHEMA = "user_id string, arrival_time timestamp, cell_id string, history array<struct<cell_id:string,arrival_time:timestamp>>"


def _day(time: str) -> Column:
    return F.to_date(utc_wall_clock(time))


def _start_of(day: dt.date) -> Column:
    return utc_literal(f"{day} 00:00:00")


def snapshot_before(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    """The newest snapshot of a day before `day`; empty if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [x.getPath().getName().removeprefix("day=") for x in files.listStatus(path)] if files.exists(path) else []
    days = [x for x in found if x[:1].isdigit() and x < str(day)]
    if not days:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(f"{table}/day={max(days)}")


def positions_in(snapshot: DataFrame) -> DataFrame:
    """The positions that a snapshot holds, as rows of the feed."""
    return snapshot.select("user_id", F.inline("history"))


def last_of_days(positions: DataFrame, depth: int = 20) -> DataFrame:
    """Each user's last `depth` positions of every day: no others can be among the last
    `depth` at the end of a day."""
    latest = Window.partitionBy("user_id", _day("arrival_time")).orderBy(F.desc("arrival_time"), F.desc_nulls_last("cell_id"))
    return positions.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= depth).drop("_r")


def snapshots_since(before: DataFrame, positions: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """`day` and snapshot rows for every day on which one of `positions` arrived.

    before: the snapshot that `positions` (those of `last_of_days`, all later) follow. Every
    user known by a day has a row for it, also without a report that day."""
    active = positions.select("user_id", _day("arrival_time").alias("day")).distinct()
    days = sorted(x[0] for x in active.select("day").distinct().collect())
    end = from_millis(to_millis(F.to_timestamp(F.concat(F.col("day").cast("string"), F.lit(" 00:00:00Z")), "yyyy-MM-dd HH:mm:ssX")) + DAY_MS - 1)
    known = positions_in(before).unionByName(positions)
    found = flows_with_history(known, active.withColumn("flow_end_time", end), policy=policy)
    newest = F.get("history", F.lit(0))
    found = found.select("day", "user_id", newest["arrival_time"].alias("arrival_time"), newest["cell_id"].alias("cell_id"), "history")
    carried = before.select(F.lit(None).cast("date").alias("day"), *_COLUMNS)
    # A row holds until the user's next one.
    until = F.lead("day").over(Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_first()))
    covers = lambda x: F.coalesce(x >= F.col("day"), F.lit(True)) & F.coalesce(x < F.col("_until"), F.lit(True))
    every = F.array(*[F.lit(x) for x in days]).cast("array<date>")
    held = found.unionByName(carried).withColumn("_until", until)
    return held.select(F.explode(F.filter(every, covers)).alias("_day"), *_COLUMNS).withColumnRenamed("_day", "day").select("day", *_COLUMNS)


def refresh_snapshots(delivered: DataFrame, new: DataFrame, table: str, policy: SkewPolicy = DEFAULT_POLICY) -> None:
    """Bring the snapshots at path `table` up to date with `new` positions.

    delivered: all positions so far, the new ones included. Rewrites the days from the
    earliest new position on; running it again changes nothing."""
    spark = delivered.sparkSession
    first = prepare_positions(new).agg(F.min(_day("arrival_time"))).first()[0]
    if first is None:
        return
    since = last_of_days(prepare_positions(delivered.where(F.col("arrival_time") >= _start_of(first)))).persist()
    # With so few positions a day, no user is heavy any more.
    snapshots = snapshots_since(snapshot_before(spark, table, first), since, replace(policy, heavy=()))
    writer = snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(table)
    since.unpersist()


def position_day_snapshots(spark: SparkSession, base_dir: str, every_hours: int = 24) -> DataFrame:
    """The table of daily snapshots after repeated runs over newly delivered files."""
    positions = read_positions(spark, base_dir)
    cuts = incremental_cutoffs(spark, positions, read_flows(spark, base_dir), every_hours)
    if not cuts:
        return spark.createDataFrame([], f"day date, {_SCHEMA}")
    table, stored = new_path(spark, "position_day_snapshots"), new_path(spark, "delivered_positions")
    # Stored by run, so that a run reads no later deliveries and looks for new ones only in its own.
    by_run = positions.withColumn("run", delivery_run(cuts))
    by_run.write.partitionBy("run").parquet(stored)
    positions = spark.read.schema(by_run.schema).parquet(stored)
    policy = with_heavy_keys(DEFAULT_POLICY, prepare_positions(positions))
    for run in range(len(cuts)):
        refresh_snapshots(positions.where(F.col("run") <= run), positions.where(F.col("run") == run), table, policy)
    return spark.read.schema(f"{_SCHEMA}, day date").parquet(table).select("day", *_COLUMNS)
