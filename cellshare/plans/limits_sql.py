"""DuckDB SQL that states what the check of the report's limits returns, for tests.

Every flow meets all its positions, and every visit is measured on its own."""

from __future__ import annotations

from cellshare.plans.report_sql import _FLOWS, _POSITIONS, _ts

REPORT_LIMIT_BREACHES_SQL = f"""
WITH {_POSITIONS}, {_FLOWS},
known AS (SELECT * FROM fl WHERE s < e),
ends AS (
  SELECT k.fid, max(p.rn) AS last, max(p.rn) FILTER (p.a <= k.s) AS at_start, min(p.rn) AS oldest
  FROM known k JOIN pos p ON p.user_id = k.user_id AND p.a <= k.e GROUP BY k.fid
),
needed AS (
  SELECT k.fid, k.s, k.e, p.rn, p.a, lead(p.a, 1, k.e) OVER (PARTITION BY k.fid ORDER BY p.rn) AS b
  FROM known k JOIN ends USING (fid)
  JOIN pos p ON p.user_id = k.user_id AND p.rn BETWEEN coalesce(at_start, oldest) AND last
),
needs AS (
  SELECT fid, count(*) AS n, max(a) AS newest, min(a) AS first,
         max(CASE WHEN greatest(a, s) < b THEN (b - 1) // 1800000 - greatest(a, s) // 1800000 + 1 ELSE 0 END) AS half_hours
  FROM needed GROUP BY fid
),
measured AS (
  SELECT k.*, at_start IS NULL AS unplaced, k.e - newest AS age, coalesce(n, 0) AS n, newest - first AS history,
         coalesce(half_hours, 0) AS half_hours
  FROM known k LEFT JOIN ends USING (fid) LEFT JOIN needs USING (fid)
)
SELECT flow_id, user_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time, bytes, unplaced AS starts_unplaced,
       age AS latest_age_ms, n AS positions_needed, history AS history_needed_ms, half_hours AS half_hours_needed
FROM measured
WHERE unplaced OR age > 86400000 OR history > 86400000 OR n > 20 OR half_hours > 8"""
