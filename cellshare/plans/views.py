"""Every stage of the report under a stable SQL name.

Positions, flows, position history, as-of match, sub-flows, slices and report are
registered as temporary views named `cellshare_<stage>`, so analysts can query any
stage with SQL. `streaming.jobs.run_live_stage_views` does the same for live feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellshare.operators import asof
from cellshare.operators.visits import explode_history, positive_visits
from cellshare.plans.report import report_from_slices, slices_from_sub_flows
from cellshare.sources.tables import prepare_flows, prepare_positions, read_flows, read_positions

PREFIX = "cellshare_"


def register_stage_views(positions: DataFrame, flows: DataFrame, prefix: str = PREFIX) -> list[str]:
    """Register the batch stages as temporary views; returns their names."""
    pos, fl = prepare_positions(positions), prepare_flows(flows)
    matched = asof.flows_with_history(pos, fl)
    sub = explode_history(matched)
    slices = slices_from_sub_flows(positive_visits(sub))
    stages = {
        "positions": pos,
        "flows": fl,
        "position_history": asof.position_history(pos),
        "asof_match": asof.latest_position(pos, fl),
        "sub_flows": sub,
        "slices": slices,
        "report": report_from_slices(slices),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in stages]


def stage_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the stage views over the feed tables and return the report read
    through SQL from its view."""
    register_stage_views(read_positions(spark, base_dir), read_flows(spark, base_dir))
    return spark.sql(f"SELECT * FROM {PREFIX}report")
