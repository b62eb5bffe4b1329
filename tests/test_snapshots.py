"""Daily position snapshots: late positions, repeated runs, and the report built on them."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from cellshare.plans.report import delivery_time, report_for_day
from cellshare.plans.snapshots import last_of_days, refresh_snapshots
from cellshare.sources.sinks import new_path
from cellshare.sources.tables import read_positions


def _files(table):
    return {d: os.listdir(os.path.join(table, d)) for d in os.listdir(table) if d.startswith("day=")}


def test_daily_report_reads_snapshots_instead_of_older_positions(spark, sf0001):
    positions, table = read_positions(spark, sf0001), new_path(spark, "snapshots")
    at, cuts = delivery_time("source_file"), ["2024-03-06 12:00:00", "2024-03-20 00:00:00"]
    early = positions.where(at <= F.lit(cuts[0]).cast("timestamp"))
    refresh_snapshots(early, early, table)
    before = _files(table)
    late = positions.where((at > F.lit(cuts[0]).cast("timestamp")) & (F.col("arrival_time") >= "2024-03-06"))
    refresh_snapshots(early.unionByName(late), late, table)
    after = _files(table)
    assert all(after[d] == before[d] for d in before if d < "day=2024-03-06") and len(after) > len(before)

    refresh_snapshots(positions, positions, table)
    rows = lambda: Counter(map(str, spark.read.parquet(table).collect()))
    first = rows()
    refresh_snapshots(positions, positions.where("arrival_time >= '2024-03-08'"), table)
    assert rows() == first
    for day in ("2024-03-04", "2024-03-07"):
        want = Counter(map(str, report_for_day(spark, sf0001, day).collect()))
        assert Counter(map(str, report_for_day(spark, sf0001, day, table).collect())) == want and want


def test_busy_days_are_cut_to_the_positions_that_can_count(spark):
    """A user with 500 positions a day; the snapshots need the last 20 of each."""
    positions = spark.range(1000).selectExpr(
        "timestamp_millis(1709510400000 + id * 172800) AS arrival_time", "'u' AS user_id", "concat('c', id) AS cell_id"
    )
    kept = sorted(int(r.cell_id[1:]) for r in last_of_days(positions).collect())
    assert kept == [*range(480, 500), *range(980, 1000)]
