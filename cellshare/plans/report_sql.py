"""DuckDB SQL that states what the report jobs return, for tests.

Written independently of the Spark code: slot 0 and the slots behind it come
from an inequality join and `row_number`, the clock buckets from a join with
`range(...)`. Times are handled as epoch milliseconds (`epoch_ms`) and returned
as naive UTC timestamps. Tables are read from views named after them
(`cell_reports`, `data_flows`, `sub_flows`).
"""

from __future__ import annotations


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def _ms(ts: str) -> str:
    """Epoch milliseconds, truncated (DuckDB's epoch_ms rounds to the nearest)."""
    return f"(epoch_us({ts}) // 1000)"


_POSITIONS = f"""
pos AS (
  SELECT user_id, cell_id, {_ms('arrival_time')} AS a,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY {_ms('arrival_time')}, cell_id NULLS FIRST, source_file) AS rn
  FROM cell_reports
  WHERE user_id IS NOT NULL AND arrival_time IS NOT NULL
)"""

_FLOWS = f"""
fl AS (
  SELECT row_number() OVER (ORDER BY user_id, flow_id, flow_start_time, flow_end_time, bytes, source_file) AS fid,
         flow_id, user_id, bytes,
         {_ms('flow_start_time')} AS s, {_ms('flow_end_time')} AS e
  FROM data_flows
  WHERE user_id IS NOT NULL AND flow_start_time IS NOT NULL AND flow_end_time IS NOT NULL
)"""


def visits_sql(depth: int | None = 20, horizon_ms: int | None = 86_400_000,
               tolerance_ms: int | None = None, positive: bool = True) -> str:
    """CTE chain ending in `visits(fid, flow_id, user_id, bytes, s, e, slot, cell_id, vs, ve)`."""
    depth_pred = "" if depth is None else f" AND p.rn > z.rn0 - {depth}"
    tol_pred = "" if tolerance_ms is None else f" AND a0 >= e - {tolerance_ms}"
    hor_pred = "" if horizon_ms is None else f" AND a >= a0 - {horizon_ms}"
    pos_pred = " AND vs < ve" if positive else ""
    return f"""
WITH {_POSITIONS},
{_FLOWS},
slot0 AS (
  SELECT f.fid, max(p.rn) AS rn0
  FROM fl f JOIN pos p ON p.user_id = f.user_id AND p.a <= f.e
  GROUP BY f.fid
),
slots AS (
  SELECT f.fid, f.flow_id, f.user_id, f.bytes, f.s, f.e, p.rn, z.rn0 - p.rn AS slot, p.cell_id, p.a
  FROM fl f JOIN slot0 z ON z.fid = f.fid
  JOIN pos p ON p.user_id = f.user_id AND p.rn <= z.rn0{depth_pred}
),
slots2 AS (
  SELECT *, coalesce(lead(a) OVER (PARTITION BY fid ORDER BY rn), e) AS dep,
         max(a) OVER (PARTITION BY fid) AS a0
  FROM slots
),
visits AS (
  SELECT fid, flow_id, user_id, bytes, s, e, slot, cell_id, greatest(a, s) AS vs, dep AS ve
  FROM slots2
  WHERE TRUE{hor_pred}{tol_pred}
)
SELECT * FROM visits WHERE TRUE{pos_pred}"""


def slices_sql(source: str, max_buckets: int | None = 8) -> str:
    """Cut `source(…, vs, ve, …)` at clock half hours: one row per bucket k."""
    nb = (
        "(ve - 1 - (vs - vs % 1800000)) // 1800000 + 1"
        if max_buckets is None
        else f"least({max_buckets}, (ve - 1 - (vs - vs % 1800000)) // 1800000 + 1)"
    )
    return f"""
SELECT *,
       greatest(vs, vs - (vs % 1800000) + k * 1800000) AS ps,
       least(ve, vs - (vs % 1800000) + (k + 1) * 1800000) AS pe
FROM (SELECT v.*, unnest(range(0, {nb})) AS k FROM ({source}) v WHERE vs < ve) b"""


def report_sql(depth: int | None = 20, horizon_ms: int | None = 86_400_000,
               tolerance_ms: int | None = None, max_buckets: int | None = 8) -> str:
    sl = slices_sql(visits_sql(depth, horizon_ms, tolerance_ms), max_buckets)
    return f"""
SELECT {_ts('e')} AS rowtime, flow_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time,
       bytes AS flow_bytes, user_id, cell_id,
       flow_id || '-' || CAST(slot AS VARCHAR) || '-' || CAST(k AS VARCHAR) AS flow_interval,
       {_ts('ps')} AS interval_start_time, {_ts('pe')} AS interval_end_time,
       interval_bytes,
       CAST(sum(interval_bytes) OVER (PARTITION BY user_id, flow_id, e ORDER BY ps, pe,
            flow_id || '-' || CAST(slot AS VARCHAR) || '-' || CAST(k AS VARCHAR) NULLS FIRST,
            s, bytes NULLS FIRST, interval_bytes NULLS FIRST, cell_id NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_bytes
FROM (
  SELECT *, CAST(round(CAST(bytes AS DOUBLE) * CAST(pe - ps AS DOUBLE) / CAST(e - s AS DOUBLE)) AS BIGINT)
            AS interval_bytes
  FROM ({sl}) x
) y"""


USAGE_REPORT_SQL = report_sql()
USAGE_REPORT_TOLERANCE_SQL = report_sql(tolerance_ms=86_400_000)
USAGE_REPORT_UNCAPPED_SQL = report_sql(depth=None, horizon_ms=None, max_buckets=None)

USAGE_REPORT_BY_DAY_SQL = f"""
SELECT DATE '2024-03-06' AS day, * FROM ({USAGE_REPORT_SQL}) r
WHERE flow_end_time >= TIMESTAMP '2024-03-06' AND flow_end_time < TIMESTAMP '2024-03-07'"""


def _sub_flow_select(source: str) -> str:
    return f"""
SELECT user_id, flow_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time,
       bytes AS flow_bytes, e - s AS flow_ms, flow_id || '-' || CAST(slot AS VARCHAR) AS sub_flow_id,
       cell_id, {_ts('vs')} AS sub_flow_start_time, {_ts('ve')} AS sub_flow_end_time
FROM ({source}) v"""


SUB_FLOW_PUMP_SQL = _sub_flow_select(visits_sql(positive=False))
FLOW_VISITS_SQL = _sub_flow_select(visits_sql())
FLOW_VISITS_UNCAPPED_SQL = _sub_flow_select(visits_sql(depth=None, horizon_ms=None))

LATEST_POSITION_ASOF_SQL = f"""
WITH {_POSITIONS},
{_FLOWS},
slot0 AS (
  SELECT f.fid, max(p.rn) AS rn0
  FROM fl f JOIN pos p ON p.user_id = f.user_id AND p.a <= f.e
  GROUP BY f.fid
)
SELECT f.flow_id, f.user_id, {_ts('f.s')} AS flow_start_time, {_ts('f.e')} AS flow_end_time, f.bytes,
       p.cell_id, {_ts('p.a')} AS cell_arrival_time
FROM fl f JOIN slot0 z ON z.fid = f.fid JOIN pos p ON p.user_id = f.user_id AND p.rn = z.rn0"""

LATEST_POSITION_ASOF_TOLERANCE_SQL = f"""
SELECT * FROM ({LATEST_POSITION_ASOF_SQL}) m
WHERE epoch_us(cell_arrival_time) // 1000 >= epoch_us(flow_end_time) // 1000 - 86400000"""


_STORED = f"""
SELECT user_id, cell_id, flow_id, flow_bytes AS bytes, flow_ms, sub_flow_id,
       {_ms('flow_start_time')} AS s, {_ms('flow_end_time')} AS e,
       {_ms('sub_flow_start_time')} AS vs, {_ms('sub_flow_end_time')} AS ve
FROM sub_flows"""


def stored_slices_sql(max_buckets: int | None = 8) -> str:
    return f"""
SELECT user_id, cell_id, flow_id, {_ts('s')} AS flow_start_time, {_ts('e')} AS flow_end_time,
       bytes AS flow_bytes, flow_ms, sub_flow_id || '-' || CAST(k AS VARCHAR) AS flow_interval,
       {_ts('ps')} AS interval_start_time, {_ts('pe')} AS interval_end_time, pe - ps AS interval_ms,
       CASE WHEN flow_ms = 0 THEN NULL ELSE
         CAST(round(CAST(bytes AS DOUBLE) * CAST(pe - ps AS DOUBLE) / CAST(flow_ms AS DOUBLE)) AS BIGINT)
       END AS interval_bytes
FROM ({slices_sql(_STORED, max_buckets)}) x"""


SUB_FLOW_SLICES_SQL = stored_slices_sql()
SUB_FLOW_SLICES_UNCAPPED_SQL = stored_slices_sql(None)

SUB_FLOW_REPORT_SQL = f"""
SELECT flow_end_time AS rowtime, flow_id, flow_start_time, flow_end_time, flow_bytes, user_id, cell_id,
       flow_interval, interval_start_time, interval_end_time, interval_bytes,
       CAST(sum(interval_bytes) OVER (PARTITION BY user_id, flow_id, flow_end_time
            ORDER BY interval_start_time, interval_end_time, flow_interval NULLS FIRST,
                     flow_start_time, flow_bytes NULLS FIRST, interval_bytes NULLS FIRST, cell_id NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_bytes
FROM ({SUB_FLOW_SLICES_SQL}) s"""
