"""Text form of timestamps in the CSV report, against Python's own formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellshare.functions.timefns import ts_text_ms

UTC = dt.timezone.utc
TIMES = [
    dt.datetime(2024, 3, 5, 4, 15, 0, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 4, 15, 0, 250000, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 5, 15, 0, 1000, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 5, 15, 0, 10000, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 5, 15, 0, 100000, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 5, 15, 0, 999000, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 5, 15, 0, 999999, tzinfo=UTC),
    dt.datetime(2024, 3, 5, 5, 15, 0, 1, tzinfo=UTC),
    dt.datetime(2024, 3, 10, 7, 30, 0, 120000, tzinfo=UTC),
    dt.datetime(2024, 11, 3, 6, 30, 0, 5000, tzinfo=UTC),
    dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=UTC),
]


def expected(t: dt.datetime) -> str:
    ms = t.microsecond // 1000
    return t.strftime("%Y-%m-%d %H:%M:%S") + "." + (f"{ms:03d}".rstrip("0") or "0")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_millisecond_text_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "t timestamp")
        got = [r[0] for r in df.select(ts_text_ms("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [expected(t) for t in TIMES]


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t timestamp")
    assert df.select(ts_text_ms(F.col("t"))).first()[0] is None
