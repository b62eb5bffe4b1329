"""DuckDB SQL that states what the feed jobs return, for tests (RE2 patterns)."""

from __future__ import annotations

from cellshare.plans.report_sql import report_sql

_F = '("(?:[^"]|"")*"|[^,"]*)'
_TS = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _unq(x: str) -> str:
    return f"CASE WHEN starts_with({x}, '\"') THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"


def _fields(n: int) -> str:
    pat = "'^" + ",".join([_F] * n) + "$'"
    cols = [_unq(f"regexp_extract(body, {pat}, {i})") + f" AS f{i}" for i in range(1, n + 1)]
    return ", ".join(cols) + f", regexp_full_match(body, {pat}) AS shape_ok"


def _ts_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '{_TS}') AND TRY_CAST({x} AS TIMESTAMP) IS NOT NULL)"


def _lines(pattern: str, n: int) -> str:
    return f"""
SELECT *, {_fields(n)} FROM (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM feed_files
  WHERE regexp_full_match(file_name, '{pattern}') AND line_no <> 1
) x WHERE body <> ''"""


_POS = f"""
SELECT *, shape_ok AND {_ts_ok('f1')} AS ok FROM ({_lines('cp_.*[.]csv', 3)}) y"""

_FLOW = f"""
SELECT *, shape_ok AND {_ts_ok('f1')} AND {_ts_ok('f2')}
          AND (f5 = '' OR (regexp_full_match(f5, '-?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL)) AS ok
FROM ({_lines('flow_.*[.]csv', 5)}) y"""

POSITION_FEED_INGEST_SQL = f"""
SELECT CAST(f1 AS TIMESTAMP) AS arrival_time, nullif(f2, '') AS user_id, nullif(f3, '') AS cell_id,
       file_name AS source_file
FROM ({_POS}) z WHERE ok"""

FLOW_FEED_INGEST_SQL = f"""
SELECT CAST(f1 AS TIMESTAMP) AS flow_start_time, CAST(f2 AS TIMESTAMP) AS flow_end_time,
       nullif(f3, '') AS flow_id, nullif(f4, '') AS user_id, TRY_CAST(nullif(f5, '') AS BIGINT) AS bytes,
       file_name AS source_file
FROM ({_FLOW}) z WHERE ok"""

FEED_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM ({_POS}) z WHERE NOT ok
UNION ALL
SELECT file_name, line_no, line FROM ({_FLOW}) z WHERE NOT ok"""

USAGE_REPORT_FROM_FILES_SQL = (
    report_sql()
    .replace("FROM cell_reports", f"FROM ({POSITION_FEED_INGEST_SQL}) cr")
    .replace("FROM data_flows", f"FROM ({FLOW_FEED_INGEST_SQL}) df")
)


def _csv_ts(c: str) -> str:
    ms = f"CAST(epoch_us({c}) // 1000 % 1000 AS VARCHAR)"
    frac = f"coalesce(nullif(rtrim(lpad({ms}, 3, '0'), '0'), ''), '0')"
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S') || '.' || {frac}"


def _csv_field(expr: str) -> str:
    return f"coalesce('''' || replace({expr}, '''', '''''') || '''', '')"


_CSV_COLUMNS = [
    ("rowtime", True), ("flow_id", False), ("flow_start_time", True), ("flow_end_time", True),
    ("flow_bytes", False), ("user_id", False), ("cell_id", False), ("flow_interval", False),
    ("interval_start_time", True), ("interval_end_time", True), ("interval_bytes", False),
    ("cumulative_bytes", False),
]

REPORT_CSV_EXPORT_SQL = (
    "SELECT '''ROWTIME'',''flow_id'',''flow_start_time'',''flow_end_time'',''flow_bytes'',''user_id'',"
    "''cell_id'',''flow_interval'',''interval_start_time'',''interval_end_time'',''interval_bytes'',"
    "''cumulative_bytes''' AS line\nUNION ALL\nSELECT "
    + " || ',' || ".join(
        _csv_field(_csv_ts(c) if is_ts else f"CAST({c} AS VARCHAR)") for c, is_ts in _CSV_COLUMNS
    )
    + f" AS line FROM ({report_sql()}) r"
)
