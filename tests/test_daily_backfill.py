"""The daily backfill replaces its own day, also by nothing, and no other."""

from __future__ import annotations

import os

from cellshare.plans.report import usage_report_by_day
from cellshare.sources.sinks import new_path

POSITIONS = "SELECT TIMESTAMP '2024-03-04 08:00:00' AS arrival_time, 'u' AS user_id, 'c' AS cell_id, 'cp' AS source_file"
FLOWS = """SELECT TIMESTAMP '2024-03-0{0} 09:00:00' AS flow_start_time, TIMESTAMP '2024-03-0{0} 09:10:00' AS flow_end_time,
           'f{0}' AS flow_id, 'u' AS user_id, 10L AS bytes, 'flow' AS source_file"""


def _tables(spark, *days):
    folder = new_path(spark, "feeds")
    spark.sql(POSITIONS).write.parquet(os.path.join(folder, "cell_reports.parquet"))
    flows = spark.sql(" UNION ALL ".join(FLOWS.format(d) for d in days))
    flows.write.parquet(os.path.join(folder, "data_flows.parquet"))
    return folder


def test_backfill_replaces_only_its_day(spark):
    table = new_path(spark, "report")
    both, later = _tables(spark, 4, 5), _tables(spark, 5)

    def run(feeds, day):
        return [r.flow_id for r in usage_report_by_day(spark, feeds, day, table).collect()]

    assert run(both, "2024-03-04") == ["f4"]
    assert run(both, "2024-03-05") == ["f5"]
    assert run(both, "2024-03-06") == []
    assert run(later, "2024-03-04") == []
    assert [(str(r.day), r.flow_id) for r in spark.read.parquet(table).collect()] == [("2024-03-05", "f5")]
