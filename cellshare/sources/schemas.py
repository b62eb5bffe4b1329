"""Declared schemas of the feeds and of the tables the jobs write.

Nothing is inferred from data: every reader passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()

POSITIONS = T.StructType(
    [
        T.StructField("arrival_time", _TS, True),
        T.StructField("user_id", _S, True),
        T.StructField("cell_id", _S, True),
        T.StructField("source_file", _S, True),
    ]
)

FLOWS = T.StructType(
    [
        T.StructField("flow_start_time", _TS, True),
        T.StructField("flow_end_time", _TS, True),
        T.StructField("flow_id", _S, True),
        T.StructField("user_id", _S, True),
        T.StructField("bytes", _L, True),
        T.StructField("source_file", _S, True),
    ]
)

SUB_FLOWS = T.StructType(
    [
        T.StructField("user_id", _S, True),
        T.StructField("flow_id", _S, True),
        T.StructField("flow_start_time", _TS, True),
        T.StructField("flow_end_time", _TS, True),
        T.StructField("flow_bytes", _L, True),
        T.StructField("flow_ms", _L, True),
        T.StructField("sub_flow_id", _S, True),
        T.StructField("cell_id", _S, True),
        T.StructField("sub_flow_start_time", _TS, True),
        T.StructField("sub_flow_end_time", _TS, True),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", _S, True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", _S, True),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", _L, True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", _L, True),
        T.StructField("event_type", _S, True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", _S, True),
    ]
)

OUTAGES = T.StructType(
    [
        T.StructField("outage_id", _S, True),
        T.StructField("node", _S, True),
        T.StructField("start_time", _TS, True),
        T.StructField("end_time", _TS, True),
    ]
)

ERASURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", _S, True),
        T.StructField("user_id", _S, True),
        T.StructField("requested_at", _TS, True),
    ]
)

HISTORY_ELEMENT = T.StructType(
    [T.StructField("cell_id", _S, True), T.StructField("arrival_time", _TS, True)]
)

REPORT = T.StructType(
    [
        T.StructField("rowtime", _TS, True),
        T.StructField("flow_id", _S, True),
        T.StructField("flow_start_time", _TS, True),
        T.StructField("flow_end_time", _TS, True),
        T.StructField("flow_bytes", _L, True),
        T.StructField("user_id", _S, True),
        T.StructField("cell_id", _S, True),
        T.StructField("flow_interval", _S, True),
        T.StructField("interval_start_time", _TS, True),
        T.StructField("interval_end_time", _TS, True),
        T.StructField("interval_bytes", _L, True),
        T.StructField("cumulative_bytes", _L, True),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT.fields]
SUB_FLOW_COLUMNS = [f.name for f in SUB_FLOWS.fields]

TABLE_SCHEMAS = {
    "cell_reports": POSITIONS,
    "data_flows": FLOWS,
    "sub_flows": SUB_FLOWS,
    "feed_files": FEED_LINES,
    "events": EVENTS,
    "feed_outages": OUTAGES,
    "erasure_requests": ERASURE_REQUESTS,
}
