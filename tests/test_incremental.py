"""Repeated batch runs that keep one report table current."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cellshare.plans import report
from cellshare.sources.tables import prepare_flows, prepare_positions
from tests.compare import _norm
from tests.conftest import data_root


def _bag(df):
    import collections

    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _feeds(spark, folder):
    return report._feeds(spark, os.path.join(data_root(), folder))


BUCKETS = 8


def test_a_repeated_run_changes_nothing(spark):
    pos, fl = _feeds(spark, "odd")
    pos = pos.withColumn("_d", report.delivery_time("source_file"))
    fl = fl.withColumn("_d", report.delivery_time("source_file"))
    mid = pos.select(F.percentile_approx("_d", 0.5).alias("m")).first()["m"]

    def upto(df, c):
        return df.where(F.col("_d") <= F.lit(c)).drop("_d")

    def after(df, c):
        return df.where(F.col("_d") > F.lit(c)).drop("_d")

    first = report.merge_report_run(None, upto(pos, mid), upto(fl, mid), upto(pos, mid), upto(fl, mid))
    first = spark.createDataFrame(first.collect(), first.schema)
    all_pos, all_fl = pos.drop("_d"), fl.drop("_d")
    second = report.merge_report_run(first, all_pos, all_fl, after(pos, mid), after(fl, mid))
    second = spark.createDataFrame(second.collect(), second.schema)
    again = report.merge_report_run(second, all_pos, all_fl, after(pos, mid), after(fl, mid))
    assert _bag(again) == _bag(second)
    whole = report.usage_report_frames(all_pos, all_fl, ordered=False)
    assert _bag(second) == _bag(whole)
