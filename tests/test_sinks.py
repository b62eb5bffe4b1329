"""Tables are stored in a compact form, and the session stays as it was."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from cellshare.sources.sinks import new_path, write_parquet


def test_times_are_stored_as_integers(spark):
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    table = spark.sql("SELECT TIMESTAMP '2024-03-05 04:15:00.001' AS t")
    path = new_path(spark, "times")
    write_parquet(table, path)
    (file,) = glob.glob(f"{path}/*.parquet")
    assert pq.ParquetFile(file).schema.column(0).physical_type == "INT64"
    assert spark.read.parquet(path).collect() == table.collect()
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before


def test_stored_tables_are_packed_well(spark):
    before = spark.conf.get("spark.sql.parquet.compression.codec")
    path = new_path(spark, "packed")
    write_parquet(spark.range(10), path)
    for file in glob.glob(f"{path}/*.parquet"):
        groups = pq.ParquetFile(file).metadata
        assert all(groups.row_group(i).column(0).compression == "ZSTD" for i in range(groups.num_row_groups))
    assert spark.conf.get("spark.sql.parquet.compression.codec") == before
