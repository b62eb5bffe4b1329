"""Cutting heavy users into chunks must not change any result."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from cellshare.operators import asof
from cellshare.operators.timeline import SkewPolicy, build_timeline, heavy_keys
from cellshare.operators.visits import sub_flows, uncapped_visits
from cellshare.plans.report import usage_report_frames
from cellshare.sources.tables import prepare_flows, prepare_positions, read_flows, read_positions
from tests.compare import _norm
from tests.conftest import data_root

TINY = SkewPolicy(rows_per_chunk=40, max_heavy_keys=50, max_chunks_per_key=64)


def _bag(df):
    import collections

    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _feeds(spark, folder):
    base = os.path.join(data_root(), folder)
    return prepare_positions(read_positions(spark, base)), prepare_flows(read_flows(spark, base))


def test_heavy_keys_are_bounded(spark):
    pos, _ = _feeds(spark, "sf0.001")
    rows = pos.selectExpr("user_id", "arrival_time AS _t")
    heavy = heavy_keys(rows, SkewPolicy(rows_per_chunk=1, max_heavy_keys=3))
    assert heavy.count() == 3


def test_chunked_history_equals_plain(spark):
    pos, _ = _feeds(spark, "odd")
    assert _bag(asof.position_history(pos, policy=TINY)) == _bag(asof.position_history(pos))


def test_chunked_sub_flows_equal_plain(spark):
    pos, fl = _feeds(spark, "odd")
    assert _bag(sub_flows(pos, fl, policy=TINY)) == _bag(sub_flows(pos, fl))


def test_chunked_asof_and_dwell_equal_plain(spark):
    pos, fl = _feeds(spark, "sf0.001")
    assert _bag(asof.latest_position(pos, fl, policy=TINY)) == _bag(asof.latest_position(pos, fl))
    assert _bag(asof.dwell_intervals(pos, policy=TINY)) == _bag(asof.dwell_intervals(pos))


def test_chunked_uncapped_equals_plain(spark):
    pos, fl = _feeds(spark, "odd")
    assert _bag(uncapped_visits(pos, fl, TINY)) == _bag(uncapped_visits(pos, fl))


def test_chunked_report_equals_plain(spark):
    """The running total partitions by timeline chunk when the report is cut
    into chunks; totals must still run over each whole flow, copies included."""
    pos, fl = _feeds(spark, "odd")
    chunked = usage_report_frames(pos, fl, ordered=False, policy=TINY)
    assert _bag(chunked) == _bag(usage_report_frames(pos, fl, ordered=False))


def test_sampled_detection_finds_clearly_heavy_users(spark):
    pos, _ = _feeds(spark, "sf0.001")
    rows = pos.selectExpr("user_id", "arrival_time AS _t")
    sampled = SkewPolicy(rows_per_chunk=100, sampled_rows_per_chunk=25)
    found = {r.user_id for r in heavy_keys(rows, sampled).collect()}
    counts = rows.groupBy("user_id").count().collect()
    clearly_heavy = {r.user_id for r in counts if r["count"] > 3 * sampled.rows_per_chunk}
    assert clearly_heavy <= found


def test_sampled_chunking_equals_plain(spark):
    pos, fl = _feeds(spark, "odd")
    sampled = SkewPolicy(rows_per_chunk=40, sampled_rows_per_chunk=10, max_chunks_per_key=64)
    assert _bag(sub_flows(pos, fl, policy=sampled)) == _bag(sub_flows(pos, fl))
    assert _bag(uncapped_visits(pos, fl, sampled)) == _bag(uncapped_visits(pos, fl))


def test_odd_times_and_bursts_do_not_fill_a_chunk(spark):
    """One user with 20,000 reports, half of them within a minute, and one of 1970."""
    pos = spark.range(20_000).selectExpr(
        "'u' AS user_id",
        "timestamp_millis(1709500000000 + if(id % 2 = 0, id, id * 30000)) AS arrival_time",
        "'c' AS cell_id",
    )
    pos = pos.unionByName(spark.sql("SELECT 'u' AS user_id, TIMESTAMP '1970-01-02' AS arrival_time, 'c' AS cell_id"))
    timeline = build_timeline(pos, depth=0, policy=SkewPolicy(rows_per_chunk=500))
    chunks = [r["count"] for r in timeline.groupBy("_chunk").count().collect()]
    assert sum(chunks) == 20_001 and max(chunks) <= 1000


def test_heavy_users_are_dealt_by_chunk_after_joins_on_the_user(spark):
    pos, _ = _feeds(spark, "sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        some = pos.join(pos.select("user_id").distinct(), "user_id", "left_semi")
        plan = asof.position_history(some, policy=TINY)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"hashpartitioning\(user_id#\d+, _chunk#\d+L", plan)


def test_tasks_follow_the_number_of_rows(spark):
    """8 partitions are set for the session; a task must not get more rows as tables grow."""
    pos = spark.range(40_000).selectExpr(
        "concat('u', id % 5000) AS user_id", "timestamp_millis(1709500000000 + id) AS arrival_time", "'c' AS cell_id"
    )
    timeline = build_timeline(pos, depth=0, policy=SkewPolicy(rows_per_task=1000))
    tasks = [r["count"] for r in timeline.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 40_000 and max(tasks) <= 2000


def test_long_flows_meet_blocks_of_positions(spark):
    """A flow over 2,000 positions is dealt out by blocks, not once per position."""
    pos = spark.range(3000).selectExpr(
        "'u' AS user_id", "timestamp_millis(1709500000000 + id * 1000) AS arrival_time", "concat('c', id) AS cell_id"
    )
    flow = spark.sql(
        "SELECT 'u' AS user_id, 'f' AS flow_id, timestamp_millis(1709500500500) AS flow_start_time, "
        "timestamp_millis(1709502500500) AS flow_end_time, 7L AS bytes"
    )
    visits = uncapped_visits(pos, flow)
    rows = sorted((int(r.cell_id[1:]), int(r.sub_flow_id[2:])) for r in visits.collect())
    assert rows == [(cell, 2500 - cell) for cell in range(500, 2501)]
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*rank", plan)
