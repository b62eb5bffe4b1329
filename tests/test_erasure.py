"""Erasing subscribers reads no more than it has to."""

from __future__ import annotations

from cellshare.plans.erasure import of_askers


def test_rows_are_counted_for_subscribers_with_a_request_only(spark):
    """Ids match whatever their case and outer spaces; several requests don't double a row."""
    rows = spark.createDataFrame([("u1", 1), ("U1 ", 2), ("u2", 3), (None, 4)], "user_id string, n int")
    requests = spark.createDataFrame([(" U1",), ("u1",), (None,)], "user_id string")
    assert sorted(r.n for r in of_askers(rows, requests).collect()) == [1, 2]
