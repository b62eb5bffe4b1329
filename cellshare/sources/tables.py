"""Readers for the feeds stored as Parquet tables, and their normalisation.

`read_table` always passes the declared schema, so a file with a different
layout fails loudly instead of being inferred. The `prepare_*` functions apply
the rules every job shares: rows without a user or a required timestamp are
dropped, and times are truncated to milliseconds. Ids are kept exactly as
delivered (case and blanks matter).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellshare.functions.timefns import truncate_ms
from cellshare.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with the declared schema of `name`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_reports")


def read_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "data_flows")


def read_sub_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sub_flows")


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_files")


def prepare_positions(positions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep positions with a user and an arrival time; truncate times to ms."""
    out = positions.where(F.col("user_id").isNotNull() & F.col("arrival_time").isNotNull())
    out = out.withColumn("arrival_time", truncate_ms("arrival_time"))
    return out.select("arrival_time", "user_id", "cell_id", *keep)


def prepare_flows(flows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep flows with a user and both times; truncate times to ms."""
    out = flows.where(
        F.col("user_id").isNotNull()
        & F.col("flow_start_time").isNotNull()
        & F.col("flow_end_time").isNotNull()
    )
    out = out.withColumn("flow_start_time", truncate_ms("flow_start_time")).withColumn(
        "flow_end_time", truncate_ms("flow_end_time")
    )
    cols = ["flow_start_time", "flow_end_time", "flow_id", "user_id", "bytes", *keep]
    return out.select(*cols)
