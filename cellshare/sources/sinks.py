"""Where jobs write their tables, and how.

Tables go under the shared folder the session names in `spark.checkpoint.dir`
(on a cluster that is a distributed file system every executor can reach).
Each write gets a fresh sub-folder, so nothing a previous run wrote is removed.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When a local session names none, a fresh folder is made and set on the session.
    On a cluster that folder would differ from machine to machine, so there the
    setting is required."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="cellshare-work-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for table `name` under the work folder."""
    return os.path.join(work_dir(spark), "cellshare", name, uuid.uuid4().hex)


_COMPACT = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS", "spark.sql.parquet.compression.codec": "zstd"}


@contextmanager
def compact_files(spark: SparkSession) -> Iterator[None]:
    """Parquet files written meanwhile store times as 8-byte integers, and are packed with zstd.

    Spark's default for times is a 12-byte format of old, which takes several times longer to write
    and has no minimum and maximum to skip row groups by. Its default packing leaves files larger."""
    before = {name: spark.conf.get(name) for name in _COMPACT}
    for name, value in _COMPACT.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with compact_files(df.sparkSession):
        w.parquet(path)


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a new Parquet table and return the table read back.

    Cuts the lineage: later readers do not recompute the job."""
    spark = df.sparkSession
    path = new_path(spark, name)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df.checkpoint()` in the work folder: the rows are computed once, in
    parallel, stored partition by partition, and later stages read partition i
    back as partition i (so a sorted range stays in its place)."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint(eager=True)
