"""Properties of the slices on generated inputs (one user, random positions and
flows, including equal times and repeated rows)."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellshare.plans.report import usage_report_frames
from cellshare.sources.schemas import FLOWS, POSITIONS

T0 = dt.datetime(2024, 3, 5, 8, 0)
HALF = dt.timedelta(minutes=30)

minutes = st.integers(min_value=0, max_value=600)
positions_st = st.lists(st.tuples(minutes, st.sampled_from(["A", "B", "C", None])), min_size=1, max_size=30)
flows_st = st.lists(
    st.tuples(minutes, st.integers(min_value=1, max_value=400), st.integers(min_value=0, max_value=10_000)),
    min_size=1,
    max_size=6,
)


def _frames(spark, positions, flows):
    pos = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=m), "u", c, "f") for m, c in positions], POSITIONS
    )
    fl = spark.createDataFrame(
        [
            (T0 + dt.timedelta(minutes=s), T0 + dt.timedelta(minutes=s + d), f"F{i}", "u", b, "g")
            for i, (s, d, b) in enumerate(flows)
        ],
        FLOWS,
    )
    return pos, fl


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(positions=positions_st, flows=flows_st)
def test_uncapped_slices_tile_each_flow(spark, positions, flows):
    pos, fl = _frames(spark, positions, flows)
    rows = usage_report_frames(pos, fl, depth=None, horizon_ms=None, max_buckets=None).collect()
    first = T0 + dt.timedelta(minutes=min(m for m, _ in positions))
    by_flow = collections.defaultdict(list)
    for r in rows:
        assert r.interval_start_time < r.interval_end_time
        bucket = T0.replace(minute=0) + HALF * ((r.interval_start_time - T0.replace(minute=0)) // HALF)
        assert r.interval_end_time <= bucket + HALF
        by_flow[r.flow_id].append(r)
    for i, (s, d, b) in enumerate(flows):
        start, end = T0 + dt.timedelta(minutes=s), T0 + dt.timedelta(minutes=s + d)
        got = sorted(by_flow.get(f"F{i}", []), key=lambda r: r.interval_start_time)
        lo = max(start, first)
        if lo >= end or not any(T0 + dt.timedelta(minutes=m) <= end for m, _ in positions):
            assert got == []
            continue
        assert got[0].interval_start_time == lo and got[-1].interval_end_time == end
        for a, c in zip(got, got[1:]):
            assert a.interval_end_time == c.interval_start_time
        if lo == start:
            assert abs(sum(r.interval_bytes for r in got) - b) <= 0.5 * len(got)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(positions=positions_st, flows=flows_st)
def test_partition_count_changes_nothing(spark, positions, flows):
    pos, fl = _frames(spark, positions, flows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = collections.Counter(map(tuple, usage_report_frames(pos, fl).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = collections.Counter(
            map(tuple, usage_report_frames(pos.repartition(5), fl.repartition(3)).collect())
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
