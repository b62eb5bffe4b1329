"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cellshare.functions.timefns import DAY_MS
from cellshare.operators import asof
from cellshare.operators.timeline import SkewPolicy, build_timeline, newest_first
from cellshare.plans import analytics, report, timelines
from cellshare.sources.tables import read_sub_flows
from cellshare.streaming.jobs import stream_late_rows
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_product_or_python(spark):
    plan = _plan(report.usage_report_unwritten(spark, os.path.join(data_root(), "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_report_shuffles_once(spark):
    """Timeline windows and the running total share one exchange on the user."""
    pos, fl = report._feeds(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(report.usage_report_frames(pos, fl, ordered=False))
    assert plan.count("Exchange") == 1


def test_daily_report_pushes_the_day_filter_to_the_scan(spark):
    df = report.report_for_day(spark, os.path.join(data_root(), "sf0.001"), "2024-03-06")
    plan = _plan(df)
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(flow_end_time" in line for line in pushed)
    assert any("LessThan(arrival_time" in line for line in pushed)


def test_history_scan_reads_only_needed_columns(spark):
    plan = _plan(timelines.position_history(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<arrival_time:timestamp,user_id:string,cell_id:string>" in plan


def test_watermarks_reach_the_feeds_without_an_exchange(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(stream_late_rows(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_history_is_not_reversed_again_for_each_of_its_elements(spark):
    history = spark.createDataFrame([], "h array<struct<cell_id:string,arrival_time:timestamp>>")
    plan = history.select(newest_first(F.col("h"), DAY_MS).alias("kept"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("reverse(") == 1


def test_positions_alone_are_sorted_once(spark):
    base = os.path.join(data_root(), "sf0.001")
    for job in (timelines.position_history, timelines.cell_dwell_intervals):
        plan = _plan(job(spark, base))
        assert plan.count("Sort [") == 1 and plan.count("Window [") == 1


def test_sub_flows_build_each_history_once(spark):
    pos, fl = report._feeds(spark, os.path.join(data_root(), "sf0.001"))
    plan = report.sub_flow_table(pos, fl)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("reverse(") == 1


def test_table_of_heavy_users_needs_no_python_rows(spark):
    """A list of rows would be an RDD that Python workers have to serialise in every job."""
    positions = report.prepare_positions(report._feeds(spark, os.path.join(data_root(), "sf0.001"))[0])
    plan = _plan(build_timeline(positions, policy=SkewPolicy(rows_per_chunk=100)))
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_cutting_a_heavy_user_reads_each_feed_once_more_at_most(spark):
    """Chunks need a few rows from before them, not the feeds again for every detail."""
    pos, fl = report._feeds(spark, os.path.join(data_root(), "sf0.001"))
    pos, fl = report.prepare_positions(pos), report.prepare_flows(fl)
    for depth, scans in ((20, 3), (0, 4)):
        timeline = build_timeline(pos, fl, "flow_end_time", depth=depth, policy=SkewPolicy(rows_per_chunk=100))
        assert _plan(timeline).count("FileScan") == scans


def test_daily_peaks_compute_the_report_once(spark):
    plan = _plan(analytics.cell_daily_peaks(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("FileScan") == 2


def test_moves_are_counted_after_one_exchange(spark):
    """One exchange for the histories and one for the counts."""
    plan = _plan(analytics.cell_handover_counts(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_stored_sub_flows_are_shuffled_before_they_are_cut(spark):
    sub = read_sub_flows(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(report.report_from_sub_flows(sub))
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_ranks_come_from_positions_alone(spark):
    pos, fl = report._feeds(spark, os.path.join(data_root(), "sf0.001"))
    ranked, _ = asof.ranked_positions_and_probes(report.prepare_positions(pos), report.prepare_flows(fl), "flow_end_time")
    assert "flow_end_time" not in _plan(ranked)
