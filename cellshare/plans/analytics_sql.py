"""DuckDB SQL that states what the analytics jobs return, for tests."""

from __future__ import annotations

from cellshare.plans.report_sql import USAGE_REPORT_SQL, _ms, _ts, slices_sql, visits_sql

CELL_HALF_HOUR_USAGE_SQL = f"""
SELECT cell_id, {_ts('p')} AS period_start, CAST(sum(interval_bytes) AS BIGINT) AS total_bytes,
       count(*) AS slices, count(DISTINCT user_id) AS users
FROM (SELECT *, epoch_us(interval_start_time) // 1000 - (epoch_us(interval_start_time) // 1000) % 1800000 AS p
      FROM ({USAGE_REPORT_SQL}) r) x
GROUP BY cell_id, p"""

FLOW_ALLOCATION_RECONCILIATION_SQL = f"""
WITH pieces AS (
  SELECT user_id, flow_id, s, e, bytes,
         CAST(round(CAST(bytes AS DOUBLE) * CAST(pe - ps AS DOUBLE) / CAST(e - s AS DOUBLE)) AS BIGINT) AS ib
  FROM ({slices_sql(visits_sql())}) x
),
per_key AS (
  SELECT user_id, flow_id, s, e, bytes, count(*) AS n, sum(ib) AS tot FROM pieces GROUP BY ALL
),
fk AS (
  SELECT user_id, flow_id, {_ms('flow_start_time')} AS s, {_ms('flow_end_time')} AS e, bytes, count(*) AS copies
  FROM data_flows
  WHERE user_id IS NOT NULL AND flow_start_time IS NOT NULL AND flow_end_time IS NOT NULL
  GROUP BY ALL
),
joined AS (
  SELECT fk.*, coalesce(p.n, 0) AS n, p.tot
  FROM fk LEFT JOIN per_key p
    ON p.user_id = fk.user_id AND p.flow_id IS NOT DISTINCT FROM fk.flow_id AND p.s = fk.s AND p.e = fk.e
   AND p.bytes IS NOT DISTINCT FROM fk.bytes
)
SELECT flow_id, user_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time, bytes AS flow_bytes,
       CAST(n // copies AS BIGINT) AS slices,
       CASE WHEN bytes IS NULL THEN NULL ELSE CAST(coalesce(tot, 0) // copies AS BIGINT) END AS allocated_bytes,
       CASE WHEN bytes IS NULL THEN NULL ELSE bytes - CAST(coalesce(tot, 0) // copies AS BIGINT) END
         AS unallocated_bytes
FROM joined, range(copies) c(i)"""

UNMATCHED_FLOWS_SQL = f"""
SELECT * FROM data_flows f
WHERE f.user_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM cell_reports c
  WHERE c.user_id = f.user_id AND c.arrival_time IS NOT NULL
    AND {_ms('c.arrival_time')} <= {_ms('f.flow_end_time')})"""

FLOW_HALF_HOUR_USAGE_SQL = f"""
WITH f AS (
  SELECT flow_id, user_id, bytes, {_ms('flow_start_time')} AS s, {_ms('flow_end_time')} AS e
  FROM data_flows WHERE flow_start_time IS NOT NULL AND flow_end_time IS NOT NULL
),
p AS (
  SELECT *, greatest(s, s - s % 1800000 + k * 1800000) AS ps, least(e, s - s % 1800000 + (k + 1) * 1800000) AS pe
  FROM (SELECT *, unnest(range(0, (e - 1 - (s - s % 1800000)) // 1800000 + 1)) AS k FROM f WHERE s < e) x
),
b AS (
  SELECT *, CAST(round(CAST(bytes AS DOUBLE) * CAST(pe - ps AS DOUBLE) / CAST(e - s AS DOUBLE)) AS BIGINT) AS ib
  FROM p
)
SELECT flow_id, user_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time, bytes,
       {_ts('ps')} AS interval_start_time, {_ts('pe')} AS interval_end_time, ib AS interval_bytes,
       CAST(sum(ib) OVER (PARTITION BY user_id, flow_id, e ORDER BY ps, pe, s, bytes NULLS FIRST, ib NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_bytes
FROM b"""

USER_HALF_HOUR_USAGE_SQL = f"""
SELECT user_id, {_ts('p')} AS period_start, CAST(sum(interval_bytes) AS BIGINT) AS total_bytes,
       count(*) AS slices, count(DISTINCT cell_id) AS cells
FROM (SELECT *, epoch_us(interval_start_time) // 1000 - (epoch_us(interval_start_time) // 1000) % 1800000 AS p
      FROM ({USAGE_REPORT_SQL}) r) x
GROUP BY user_id, p"""

CELL_HANDOVER_COUNTS_SQL = f"""
WITH p AS (
  SELECT user_id, cell_id, {_ms('arrival_time')} AS a,
         lag(cell_id) OVER (PARTITION BY user_id
                            ORDER BY {_ms('arrival_time')}, cell_id NULLS FIRST, source_file) AS prev
  FROM cell_reports WHERE user_id IS NOT NULL AND arrival_time IS NOT NULL
)
SELECT prev AS from_cell, cell_id AS to_cell, {_ts('a - a % 1800000')} AS period_start,
       count(*) AS moves, count(DISTINCT user_id) AS users
FROM p WHERE prev IS NOT NULL AND cell_id IS NOT NULL AND prev <> cell_id
GROUP BY prev, cell_id, a - a % 1800000"""

FLOW_CELL_DWELL_SHARE_SQL = f"""
SELECT user_id, flow_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time, e - s AS flow_ms,
       cell_id, count(*) AS visits, CAST(sum(ve - vs) AS BIGINT) AS dwell_ms,
       CAST(sum(ve - vs) AS DOUBLE) / CAST(e - s AS DOUBLE) AS dwell_share
FROM ({visits_sql()}) v
GROUP BY fid, user_id, flow_id, s, e, cell_id"""

CELL_DAILY_PEAKS_SQL = f"""
WITH r AS (SELECT *, CAST(interval_start_time AS DATE) AS day FROM ({USAGE_REPORT_SQL}) x),
h AS (
  SELECT cell_id, day, time_bucket(INTERVAL 30 MINUTE, interval_start_time) AS p, sum(interval_bytes) AS b
  FROM r GROUP BY ALL
),
peak AS (
  SELECT *, row_number() OVER (PARTITION BY cell_id, day ORDER BY b DESC NULLS LAST, p) AS n,
         sum(b) OVER (PARTITION BY cell_id, day) AS day_bytes
  FROM h
),
-- The count only rises when a slice starts, so looking at the starts is enough.
at_start AS (
  SELECT t.cell_id, t.day, t.instant, count(*) AS flows
  FROM (SELECT DISTINCT cell_id, day, interval_start_time AS instant FROM r) t
  JOIN r ON r.cell_id IS NOT DISTINCT FROM t.cell_id AND r.day = t.day
        AND r.interval_start_time <= t.instant AND r.interval_end_time > t.instant
  GROUP BY ALL
),
most AS (SELECT *, row_number() OVER (PARTITION BY cell_id, day ORDER BY flows DESC, instant) AS n FROM at_start)
SELECT p.cell_id, p.day, CAST(p.day_bytes AS BIGINT) AS day_bytes, p.p AS peak_start,
       CAST(p.b AS BIGINT) AS peak_bytes, m.flows AS peak_flows, m.instant AS peak_flows_time
FROM peak p JOIN most m ON m.cell_id IS NOT DISTINCT FROM p.cell_id AND m.day = p.day
WHERE p.n = 1 AND m.n = 1"""
