"""DuckDB SQL that states what the streaming jobs end with, for tests.

Deliveries, marks and the watermark are computed over whole tables with window
functions; the streaming results are then the batch results over the rows that
are not late.
"""

from __future__ import annotations

from cellshare.plans.analytics_sql import CELL_HALF_HOUR_USAGE_SQL
from cellshare.plans.feeds_sql import FLOW_FEED_INGEST_SQL, POSITION_FEED_INGEST_SQL
from cellshare.plans.report_sql import LATEST_POSITION_ASOF_SQL, SUB_FLOW_PUMP_SQL, USAGE_REPORT_SQL, _ms, _ts
from cellshare.plans.timelines_sql import POSITION_HISTORY_SQL

_KEY = r"regexp_extract(source_file, '(\d{8}_\d{4})', 1)"


def _tagged(positions: str, flows: str, both_feeds: bool = True) -> str:
    """Rows of both feeds with their delivery's watermark (`wm`, ms)."""
    flows_part = (
        f"UNION ALL SELECT 'flows' AS feed, source_file, user_id, epoch_us(flow_end_time) // 1000 AS ev, "
        f"'f' AS k FROM ({flows}) f"
        if both_feeds
        else ""
    )
    fmark = (
        "max(fm) OVER (ORDER BY dk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000"
        if both_feeds
        else "max(pm) OVER (ORDER BY dk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000"
    )
    return f"""
rows_ AS (
  SELECT 'positions' AS feed, source_file, user_id, epoch_us(arrival_time) // 1000 AS ev, 'p' AS k
  FROM ({positions}) p
  {flows_part}
),
d_ AS (
  SELECT {_KEY} AS dk, max(CASE WHEN feed = 'positions' THEN ev END) AS pm,
         max(CASE WHEN feed = 'flows' THEN ev END) AS fm
  FROM rows_ GROUP BY 1
),
w_ AS (
  SELECT dk, max(pm) OVER (ORDER BY dk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000 AS pmark,
         {fmark} AS fmark
  FROM d_
),
wm_ AS (
  SELECT dk, CASE WHEN pmark IS NULL OR fmark IS NULL THEN NULL ELSE least(pmark, fmark) END AS wm FROM w_
)"""


def _not_late(table: str, time_col: str, wm_cte: str) -> str:
    return f"""
SELECT t.* FROM {table} t JOIN wm_ ON {_KEY.replace('source_file', 't.source_file')} = wm_.dk
WHERE wm_.wm IS NULL OR epoch_us(t.{time_col}) // 1000 >= wm_.wm"""


STREAM_LATE_ROWS_SQL = f"""
WITH {_tagged('SELECT * FROM cell_reports', 'SELECT * FROM data_flows')}
SELECT feed, source_file, make_timestamp(ev * 1000) AS event_time, user_id, make_timestamp(wm * 1000) AS watermark
FROM rows_ JOIN wm_ ON {_KEY} = wm_.dk WHERE ev < wm"""


def _over_not_late(sql: str, positions="cell_reports", flows="data_flows", both=True) -> str:
    """`sql` (which reads cell_reports and data_flows) over the rows that are not late."""
    tagged = _tagged(f"SELECT * FROM {positions}", f"SELECT * FROM {flows}", both)
    pos_ok = f"(WITH {tagged} {_not_late(positions, 'arrival_time', 'wm_')})"
    fl_ok = f"(WITH {tagged} {_not_late(flows, 'flow_end_time', 'wm_')})"
    return sql.replace("FROM cell_reports", f"FROM {pos_ok} cr").replace("FROM data_flows", f"FROM {fl_ok} df")


USAGE_REPORT_STREAM_SQL = _over_not_late(USAGE_REPORT_SQL)
LATEST_POSITION_ASOF_STREAM_SQL = _over_not_late(LATEST_POSITION_ASOF_SQL)
SUB_FLOW_PUMP_STREAM_SQL = _over_not_late(SUB_FLOW_PUMP_SQL)
CELL_HALF_HOUR_USAGE_STREAM_SQL = _over_not_late(CELL_HALF_HOUR_USAGE_SQL)
POSITION_HISTORY_STREAM_SQL = _over_not_late(POSITION_HISTORY_SQL, both=False)

_PARSED_POS = f"SELECT * FROM ({POSITION_FEED_INGEST_SQL}) pp"
_PARSED_FL = f"SELECT * FROM ({FLOW_FEED_INGEST_SQL}) ff"
USAGE_REPORT_FROM_FILES_STREAM_SQL = _over_not_late(
    USAGE_REPORT_SQL, positions=f"({_PARSED_POS})", flows=f"({_PARSED_FL})"
)

USAGE_REPORT_LATE_REVISIONS_SQL = f"""
SELECT *, 'added' AS revision FROM (
  SELECT * FROM ({USAGE_REPORT_SQL}) a EXCEPT ALL SELECT * FROM ({USAGE_REPORT_STREAM_SQL}) b) x
UNION ALL
SELECT *, 'removed' AS revision FROM (
  SELECT * FROM ({USAGE_REPORT_STREAM_SQL}) b EXCEPT ALL SELECT * FROM ({USAGE_REPORT_SQL}) a) y"""

CURRENT_USER_CELLS_SQL = """
SELECT user_id, cell_id, arrival_time
FROM (
  SELECT user_id, cell_id, make_timestamp(epoch_us(arrival_time) // 1000 * 1000) AS arrival_time,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY epoch_us(arrival_time) // 1000 DESC, cell_id DESC NULLS LAST) AS n
  FROM cell_reports WHERE user_id IS NOT NULL
) p WHERE n = 1"""


_HALF_HOUR = 1_800_000
CELL_USAGE_LEDGER_STREAM_SQL = f"""
WITH slices AS (
  SELECT *, {_ms('interval_start_time')} // {_HALF_HOUR} * {_HALF_HOUR} AS p,
         ({_ms('flow_end_time')} + {_HALF_HOUR - 1}) // {_HALF_HOUR} * {_HALF_HOUR} AS done
  FROM ({USAGE_REPORT_STREAM_SQL}) r
)
SELECT cell_id, {_ts('p')} AS period_start, {_ts(f'greatest(p + 9 * {_HALF_HOUR}, done)')} AS closed_at,
       done > p + 9 * {_HALF_HOUR} AS correction, CAST(sum(interval_bytes) AS BIGINT) AS total_bytes,
       count(*) AS slices, count(DISTINCT user_id) AS users
FROM slices GROUP BY cell_id, p, greatest(p + 9 * {_HALF_HOUR}, done), done > p + 9 * {_HALF_HOUR}"""


def _stage(name: str, sql: str, time: str) -> str:
    return f"""SELECT '{name}' AS stage, count(*) AS row_count, count(DISTINCT user_id) AS users, max({time}) AS last_event_time
FROM ({sql}) s"""


LIVE_STAGE_VIEWS_SQL = " UNION ALL ".join(
    [
        _stage("history", _over_not_late(POSITION_HISTORY_SQL), "arrival_time"),
        _stage("asof_match", LATEST_POSITION_ASOF_STREAM_SQL, "flow_end_time"),
        _stage("sub_flows", SUB_FLOW_PUMP_STREAM_SQL, "flow_end_time"),
        _stage("slices", USAGE_REPORT_STREAM_SQL, "flow_end_time"),
        _stage("report", USAGE_REPORT_STREAM_SQL, "flow_end_time"),
    ]
)

DISTINCT_FLOWS_STREAM_SQL = f"""
SELECT flow_start_time, flow_end_time, flow_id, user_id, bytes, arg_min(source_file, ({_KEY}, source_file)) AS source_file
FROM data_flows GROUP BY flow_start_time, flow_end_time, flow_id, user_id, bytes"""
