"""The published worked example: 19 positions, 7 flows and the report rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cellshare.operators.timeline import SkewPolicy
from cellshare.plans.report import usage_report_frames
from cellshare.sources.schemas import FLOWS, POSITIONS

POSITION_ROWS = """\
2021-06-21 03:05:00,user_2,cell_4
2021-06-21 03:30:00,user_3,cell_3
2021-06-21 04:00:00,user_1,cell_1
2021-06-21 04:18:00,user_1,cell_2
2021-06-21 04:25:00,user_1,cell_3
2021-06-21 05:00:00,user_4,cell_1
2021-06-21 05:05:00,user_1,cell_1
2021-06-21 05:30:00,user_1,cell_2
2021-06-21 06:30:00,user_1,cell_1
2021-06-21 06:40:00,user_2,cell_1
2021-06-21 06:50:00,user_1,cell_3
2021-06-21 07:00:00,user_3,cell_1
2021-06-21 07:30:00,user_5,cell_5
2021-06-21 08:00:00,user_1,cell_4
2021-06-21 09:00:00,user_5,cell_1
2021-06-21 10:00:00,user_5,cell_2
2021-06-21 11:00:00,user_5,cell_3
2021-06-21 12:00:00,user_1,cell_5
2021-06-21 12:05:00,user_7,cell_5"""

FLOW_ROWS = """\
2021-06-21 04:15:00,2021-06-21 05:15:00,flow_1,user_1,60
2021-06-21 04:20:00,2021-06-21 06:40:00,flow_2,user_1,140
2021-06-21 06:10:00,2021-06-21 06:50:00,flow_3,user_2,20
2021-06-21 06:12:00,2021-06-21 06:50:00,flow_4,user_3,20
2021-06-21 09:01:00,2021-06-21 09:50:00,flow_5,user_5,40
2021-06-21 10:00:00,2021-06-21 11:00:00,flow_6,user_5,50
2021-06-21 09:00:00,2021-06-21 12:00:00,flow_7,user_1,350"""

# (flow_interval, cell_id, interval start, interval end, interval_bytes, cumulative_bytes):
# flows 1 to 4 as published, flows 5 to 7 worked by hand from the same rules.
EXPECTED = """\
flow_1-3-0 cell_1 04:15 04:18 3 3
flow_1-2-0 cell_2 04:18 04:25 7 10
flow_1-1-0 cell_3 04:25 04:30 5 15
flow_1-1-1 cell_3 04:30 05:00 30 45
flow_1-1-2 cell_3 05:00 05:05 5 50
flow_1-0-0 cell_1 05:05 05:15 10 60
flow_2-4-0 cell_2 04:20 04:25 5 5
flow_2-3-0 cell_3 04:25 04:30 5 10
flow_2-3-1 cell_3 04:30 05:00 30 40
flow_2-3-2 cell_3 05:00 05:05 5 45
flow_2-2-0 cell_1 05:05 05:30 25 70
flow_2-1-0 cell_2 05:30 06:00 30 100
flow_2-1-1 cell_2 06:00 06:30 30 130
flow_2-0-0 cell_1 06:30 06:40 10 140
flow_3-1-0 cell_4 06:10 06:30 10 10
flow_3-1-1 cell_4 06:30 06:40 5 15
flow_3-0-0 cell_1 06:40 06:50 5 20
flow_4-0-0 cell_3 06:12 06:30 9 9
flow_4-0-1 cell_3 06:30 06:50 11 20
flow_5-0-0 cell_1 09:01 09:30 24 24
flow_5-0-1 cell_1 09:30 09:50 16 40
flow_6-1-0 cell_2 10:00 10:30 25 25
flow_6-1-1 cell_2 10:30 11:00 25 50
flow_7-1-0 cell_4 09:00 09:30 58 58
flow_7-1-1 cell_4 09:30 10:00 58 116
flow_7-1-2 cell_4 10:00 10:30 58 174
flow_7-1-3 cell_4 10:30 11:00 58 232
flow_7-1-4 cell_4 11:00 11:30 58 290
flow_7-1-5 cell_4 11:30 12:00 58 348"""


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def sample(spark):
    pos = [(ts(a), u, c, "cp.csv") for a, u, c in (r.split(",") for r in POSITION_ROWS.splitlines())]
    fl = [
        (ts(s), ts(e), f, u, int(b), "flow.csv")
        for s, e, f, u, b in (r.split(",") for r in FLOW_ROWS.splitlines())
    ]
    return spark.createDataFrame(pos, POSITIONS), spark.createDataFrame(fl, FLOWS)


def expected_rows():
    out = []
    for line in EXPECTED.splitlines():
        fi, cell, a, b, ib, cb = line.split()
        out.append((fi, cell, a, b, int(ib), int(cb)))
    return out


def as_tuples(rows):
    return [
        (
            r.flow_interval,
            r.cell_id,
            r.interval_start_time.strftime("%H:%M"),
            r.interval_end_time.strftime("%H:%M"),
            r.interval_bytes,
            r.cumulative_bytes,
        )
        for r in rows
    ]


@pytest.mark.parametrize(
    "policy", [SkewPolicy(), SkewPolicy(rows_per_chunk=2, max_heavy_keys=10)], ids=["plain", "chunked"]
)
def test_published_rows_in_order(spark, policy):
    pos, fl = sample(spark)
    rows = usage_report_frames(pos, fl, policy=policy).collect()
    assert as_tuples(rows) == expected_rows()
    assert all(r.rowtime == r.flow_end_time for r in rows)


def test_uncapped_agrees_on_the_sample(spark):
    pos, fl = sample(spark)
    rows = usage_report_frames(pos, fl, depth=None, horizon_ms=None, max_buckets=None).collect()
    assert sorted(as_tuples(rows)) == sorted(expected_rows())
