"""DuckDB SQL that states what each erasure request removes, for tests."""

from __future__ import annotations

from cellshare.plans.report_sql import USAGE_REPORT_SQL


def _removed(table: str, time: str) -> str:
    return f"""(
  SELECT request_id, count(*) AS n FROM (
    SELECT t.i, arg_min(r.request_id, (r.requested_at, r.request_id)) AS request_id
    FROM (SELECT *, row_number() OVER () AS i FROM {table}) t
    JOIN erasure_requests r ON lower(trim(r.user_id, ' ')) = lower(trim(t.user_id, ' '))
     AND epoch_us(t.{time}) // 1000 < epoch_us(r.requested_at) // 1000
    GROUP BY t.i) x GROUP BY request_id)"""


SUBSCRIBER_ERASURE_SQL = f"""
SELECT q.request_id, q.user_id, q.requested_at, coalesce(p.n, 0) AS position_rows, coalesce(f.n, 0) AS flow_rows,
       coalesce(u.n, 0) AS report_rows
FROM erasure_requests q
LEFT JOIN {_removed('cell_reports', 'arrival_time')} p USING (request_id)
LEFT JOIN {_removed('data_flows', 'flow_end_time')} f USING (request_id)
LEFT JOIN {_removed(f'({USAGE_REPORT_SQL})', 'rowtime')} u USING (request_id)"""
