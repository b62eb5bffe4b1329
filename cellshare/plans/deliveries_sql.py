"""DuckDB SQL that states what the delivery audit returns, for tests."""

from __future__ import annotations


def _audit_sql(table: str, feed: str, event_time: str, content: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_file, d AS delivered_at, count(*) AS row_count,
       count(*) FILTER (n > 1) AS resent_rows,
       (epoch_us(d) - epoch_us((SELECT max(x) FROM times WHERE feed = '{feed}' AND x < d))) // 1000 AS gap_ms,
       max(delay) AS max_delay_ms,
       list_sort(list(delay))[CAST((count(*) * 99 + 99) // 100 AS BIGINT)] AS p99_delay_ms
FROM (
  SELECT *, epoch_us(d) // 1000 - epoch_us({event_time}) // 1000 AS delay,
         row_number() OVER (PARTITION BY {content} ORDER BY d, source_file) AS n
  FROM (SELECT *, strptime(regexp_extract(source_file, '[0-9]{{8}}_[0-9]{{4}}'), '%Y%m%d_%H%M') AS d FROM {table}) t
) x
GROUP BY source_file, d"""


FEED_DELIVERY_AUDIT_SQL = f"""
WITH times AS (
  SELECT DISTINCT feed, strptime(regexp_extract(source_file, '[0-9]{{8}}_[0-9]{{4}}'), '%Y%m%d_%H%M') AS x
  FROM (SELECT 'positions' AS feed, source_file FROM cell_reports
        UNION ALL SELECT 'flows', source_file FROM data_flows) f
)
{_audit_sql("cell_reports", "positions", "arrival_time", "arrival_time, user_id, cell_id")}
UNION ALL
{_audit_sql("data_flows", "flows", "flow_end_time", "flow_start_time, flow_end_time, flow_id, user_id, bytes")}"""
