"""Range maxima and interval overlaps against plain versions, on made-up rows."""

from __future__ import annotations

import random

from cellshare.operators.overlaps import overlapping


def test_overlaps_are_those_of_a_nested_loop(spark):
    rng = random.Random(5)

    def intervals(n):
        starts = [rng.randrange(-50, 400) for _ in range(n)]
        return [(i, rng.choice(["x", "y", None]), s, s + rng.choice([-5, 0, 1, 7, 30, 300])) for i, s in enumerate(starts)]

    one, other = intervals(80), intervals(60)
    a = spark.createDataFrame(one, "a long, k string, a_start_ms long, a_end_ms long")
    b = spark.createDataFrame(other, "b long, k string, b_start_ms long, b_end_ms long")
    met = overlapping(a, b, ["k"], width_ms=10)
    want = [(i, j) for i, k, s, e in one for j, m, t, f in other if k and k == m and s < e and t < f and max(s, t) < min(e, f)]
    assert sorted((r.a, r.b) for r in met.collect()) == sorted(want)
    plan = met._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
