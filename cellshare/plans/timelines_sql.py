"""DuckDB SQL that states what the timeline jobs return, for tests.

Positions are numbered per user with `row_number` in timeline order; history and
as-of come from joins on those numbers, dwell from `lead`.
"""

from __future__ import annotations

from cellshare.plans.report_sql import (
    LATEST_POSITION_ASOF_SQL,
    LATEST_POSITION_ASOF_TOLERANCE_SQL,
    _POSITIONS,
    _ts,
)

_PAIRS = f"""
WITH {_POSITIONS},
pairs AS (
  SELECT p.user_id, p.rn, p.a AS a00, p.cell_id AS cell00, p.rn - q.rn AS slot, q.cell_id, q.a
  FROM pos p JOIN pos q ON q.user_id = p.user_id AND q.rn BETWEEN p.rn - 19 AND p.rn
  WHERE q.a >= p.a - 86400000
)"""

POSITION_HISTORY_SQL = f"""{_PAIRS}
SELECT user_id, {_ts('a00')} AS arrival_time, cell00 AS cell_id,
       list(struct_pack(cell_id := cell_id, arrival_time := {_ts('a')}) ORDER BY slot) AS history
FROM pairs GROUP BY user_id, rn, a00, cell00"""

POSITION_HISTORY_WIDE_SQL = (
    f"""{_PAIRS}
SELECT user_id, """
    + ", ".join(f"max(CASE WHEN slot = {i} THEN cell_id END) AS cell_{i:02d}" for i in range(20))
    + ", "
    + ", ".join(f"max(CASE WHEN slot = {i} THEN {_ts('a')} END) AS artm_{i:02d}" for i in range(20))
    + "\nFROM pairs GROUP BY user_id, rn"
)

_DWELL = f"""
WITH {_POSITIONS},
dw AS (
  SELECT user_id, cell_id, a, lead(a) OVER (PARTITION BY user_id ORDER BY rn) AS d FROM pos
)"""

CELL_DWELL_INTERVALS_SQL = f"""{_DWELL}
SELECT user_id, cell_id, {_ts('a')} AS arrival_time, {_ts('d')} AS departure_time, d - a AS dwell_ms FROM dw"""

CELL_OCCUPANCY_HALF_HOUR_SQL = f"""{_DWELL},
pieces AS (
  SELECT user_id, cell_id, a, d, k,
         greatest(a, a - a % 1800000 + k * 1800000) AS ps,
         least(d, a - a % 1800000 + (k + 1) * 1800000) AS pe
  FROM (SELECT *, unnest(range(0, (d - 1 - (a - a % 1800000)) // 1800000 + 1)) AS k
        FROM dw WHERE d IS NOT NULL AND a < d) x
)
SELECT cell_id, {_ts('ps - ps % 1800000')} AS period_start, CAST(sum(pe - ps) AS BIGINT) AS presence_ms,
       count(DISTINCT user_id) AS users, count(*) AS pieces
FROM pieces GROUP BY cell_id, ps - ps % 1800000"""

POSITION_DAY_SNAPSHOTS_SQL = f"""{_PAIRS},
days AS (SELECT DISTINCT a // 86400000 AS d FROM pos),
last AS (SELECT d, user_id, max(rn) AS rn FROM days JOIN pos ON a // 86400000 <= d GROUP BY d, user_id)
SELECT CAST({_ts('d * 86400000')} AS DATE) AS day, user_id, {_ts('a00')} AS arrival_time, cell00 AS cell_id,
       list(struct_pack(cell_id := cell_id, arrival_time := {_ts('a')}) ORDER BY slot) AS history
FROM last JOIN pairs USING (user_id, rn) GROUP BY d, user_id, rn, a00, cell00"""
