"""Hand-worked cases for the attribution rules, one user each."""

from __future__ import annotations

import datetime as dt

import pytest

from cellshare.functions.timefns import DAY_MS
from cellshare.operators.timeline import SkewPolicy
from cellshare.plans.report import usage_report_frames
from cellshare.sources.schemas import FLOWS, POSITIONS

D = dt.datetime(2024, 3, 5)


def t(hhmm: str, day: int = 0) -> dt.datetime:
    h, m = map(int, hhmm.split(":"))
    return D + dt.timedelta(days=day, hours=h, minutes=m)


def run(spark, positions, flow, policy=SkewPolicy(), **kw):
    """positions: [(time, cell)], flow: (start, end, bytes); returns
    [(slot-bucket, cell, bytes, cumulative)] in report order."""
    pos = spark.createDataFrame([(a, "u1", c, "f") for a, c in positions], POSITIONS)
    s, e, b = flow
    fl = spark.createDataFrame([(s, e, "F", "u1", b, "g")], FLOWS)
    rows = usage_report_frames(pos, fl, policy=policy, **kw).collect()
    return [(r.flow_interval[2:], r.cell_id, r.interval_bytes, r.cumulative_bytes) for r in rows]


def test_no_position_yet(spark):
    assert run(spark, [(t("10:00"), "A")], (t("09:00"), t("09:30"), 30)) == []


def test_first_position_mid_flow(spark):
    assert run(spark, [(t("09:10"), "A")], (t("09:00"), t("09:20"), 20)) == [("0-0", "A", 10, 10)]


def test_position_at_the_end_is_visible(spark):
    got = run(spark, [(t("09:00"), "A"), (t("09:20"), "B")], (t("09:10"), t("09:20"), 10))
    assert got == [("1-0", "A", 10, 10)]


def test_equal_arrivals_order_by_cell(spark):
    got = run(spark, [(t("09:00"), "A"), (t("09:00"), "B")], (t("09:00"), t("09:20"), 20))
    assert got == [("0-0", "B", 20, 20)]


def test_past_the_horizon(spark):
    got = run(spark, [(t("08:00", -1), "A"), (t("09:10"), "B")], (t("09:00"), t("09:20"), 20))
    assert got == [("0-0", "B", 10, 10)]


def test_on_the_horizon(spark):
    got = run(spark, [(t("09:10", -1), "A"), (t("09:10"), "B")], (t("09:00"), t("09:20"), 20))
    assert got == [("1-0", "A", 10, 10), ("0-0", "B", 10, 20)]


def test_old_slot_zero_and_tolerance(spark):
    pos, flow = [(t("09:00", -2), "A")], (t("09:00"), t("09:20"), 20)
    assert run(spark, pos, flow) == [("0-0", "A", 20, 20)]
    assert run(spark, pos, flow, tolerance_ms=DAY_MS) == []


def test_same_cell_twice_is_two_slots(spark):
    got = run(spark, [(t("09:00"), "A"), (t("09:10"), "A")], (t("09:00"), t("09:20"), 20))
    assert got == [("1-0", "A", 10, 10), ("0-0", "A", 10, 20)]


def test_visit_ended_before_the_flow(spark):
    got = run(spark, [(t("09:00"), "A"), (t("09:10"), "B")], (t("09:15"), t("09:25"), 10))
    assert got == [("0-0", "B", 10, 10)]


def test_bucket_cap_and_uncapped(spark):
    pos, flow = [(t("08:00"), "A")], (t("09:10"), t("14:10"), 300)
    capped = run(spark, pos, flow)
    assert len(capped) == 8 and capped[-1][3] == 230
    uncapped = run(spark, pos, flow, depth=None, horizon_ms=None, max_buckets=None)
    assert len(uncapped) == 11 and uncapped[-1][3] == 300


@pytest.mark.parametrize("policy", [SkewPolicy(), SkewPolicy(rows_per_chunk=3)], ids=["plain", "chunked"])
def test_depth_cap(spark, policy):
    pos = [(D + dt.timedelta(hours=9, minutes=i), "C%02d" % i) for i in range(25)]
    got = run(spark, pos, (t("09:00"), t("09:25"), 25), policy=policy)
    assert len(got) == 20 and all(b == 1 for _, _, b, _ in got)
    assert got[0][1] == "C05"


def test_rounding_half_away_from_zero(spark):
    assert [r[2:] for r in run(spark, [(t("09:00"), "A")], (t("09:20"), t("09:50"), 10))] == [(3, 3), (7, 10)]
    assert [r[2:] for r in run(spark, [(t("09:00"), "A")], (t("09:00"), t("10:00"), 5))] == [(3, 3), (3, 6)]


def test_midnight(spark):
    got = run(spark, [(t("23:00"), "A")], (t("23:50"), t("00:10", 1), 20))
    assert got == [("0-0", "A", 10, 10), ("0-1", "A", 10, 20)]


def test_empty_flow(spark):
    assert run(spark, [(t("08:00"), "A")], (t("09:10"), t("09:10"), 5)) == []


def test_null_cell_and_bytes(spark):
    got = run(spark, [(t("09:00"), None)], (t("09:00"), t("09:20"), None))
    assert got == [("0-0", None, None, None)]


def test_null_user_on_both_feeds(spark):
    pos = spark.createDataFrame([(t("09:00"), None, "A", "f")], POSITIONS)
    fl = spark.createDataFrame([(t("09:00"), t("09:20"), "F", None, 20, "g")], FLOWS)
    assert usage_report_frames(pos, fl).count() == 0
