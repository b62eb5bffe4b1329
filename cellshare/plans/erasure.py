"""Erase subscribers from stored tables on request, and certify what was removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellshare.functions.timefns import to_millis
from cellshare.plans.report import usage_report_frames
from cellshare.sources.sinks import new_path, write_parquet
from cellshare.sources.tables import read_flows, read_positions, read_table

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def subscriber(user_id: str) -> Column:
    """A user id as people type it: case of A to Z and outer spaces don't matter."""
    return F.translate(F.trim(F.col(user_id)), _CAPITALS, _CAPITALS.lower())


def with_request(rows: DataFrame, time: str, requests: DataFrame) -> DataFrame:
    """Add `erased_by`: the first request, by time and id, of the row's subscriber that
    was made after `time` (in ms); null if there is none.

    A subscriber's requests come as one list, so no row is multiplied, and Spark can
    split the rows of a very frequent id."""
    listed = F.sort_array(F.collect_list(F.struct("requested_at", "request_id", to_millis("requested_at").alias("ms"))))
    asked = requests.where("user_id is not null").groupBy(subscriber("user_id").alias("_who")).agg(listed.alias("_requests"))
    met = rows.join(asked, subscriber("user_id") == F.col("_who"), "left")
    first = F.get(F.filter("_requests", lambda x: to_millis(time) < x["ms"]), F.lit(0))
    return met.withColumn("erased_by", first["request_id"]).drop("_who", "_requests")


def of_askers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of subscribers with a request, at whatever time."""
    askers = requests.select(subscriber("user_id").alias("_who"))
    return rows.join(askers, subscriber("user_id") == F.col("_who"), "left_semi")


def erase(tables: dict[str, tuple[DataFrame, DataFrame, str]], requests: DataFrame, folder: str) -> DataFrame:
    """Write each table without the rows that requests cover, and count those per request.

    tables: by name, the rows, those of subscribers with a request (see `of_askers`), and
    the column that dates them. `<folder>/<name>` gets the rows that stay, unchanged.
    Returns the requests with a column `<name>_rows` each.
    Erased rows are counted in a pass of their own and never written."""
    out = requests
    for name, (rows, asked, time) in tables.items():
        stay = with_request(rows, time, requests).where("erased_by is null").drop("erased_by")
        write_parquet(stay, f"{folder}/{name}")
        gone = with_request(asked, time, requests).where("erased_by is not null")
        counts = gone.groupBy("erased_by").agg(F.count("*").alias("_rows"))
        out = out.join(counts, F.col("request_id") == F.col("erased_by"), "left")
        out = out.withColumn(f"{name}_rows", F.coalesce("_rows", F.lit(0).cast("long"))).drop("erased_by", "_rows")
    return out


def subscriber_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions, flows and usage report without the subscribers who asked for it, as new
    tables in the work folder; returns each request with the rows that it removed."""
    positions, flows = read_positions(spark, base_dir), read_flows(spark, base_dir)
    requests = read_table(spark, base_dir, "erasure_requests")
    # A user's part of the report needs nothing of other users, so it is not computed for all again.
    asked_positions, asked_flows = of_askers(positions, requests), of_askers(flows, requests)
    asked_report = usage_report_frames(asked_positions, asked_flows, ordered=False)
    tables = {
        "position": (positions, asked_positions, "arrival_time"),
        "flow": (flows, asked_flows, "flow_end_time"),
        "report": (usage_report_frames(positions, flows, ordered=False), asked_report, "rowtime"),
    }
    return erase(tables, requests, new_path(spark, "subscriber_erasure"))
