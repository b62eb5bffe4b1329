"""Merge small delivery files into one CSV file per feed and day, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellshare.plans.feeds_sql import _FLOW, _POS
from cellshare.sources.feed_lines import FLOW_FIELDS, FLOW_FILES, POSITION_FIELDS, POSITION_FILES, accepted, numbered_lines
from cellshare.sources.sinks import new_path
from cellshare.sources.tables import read_feed_lines


def write_day_archives(lines: DataFrame, folder: str) -> None:
    """Write the lines of both feeds' files as `<folder>/archive_file=<name>`, one text
    file each: the feed's header, then all lines but the sources' headers, in order of
    delivery, file name and line number.

    Lines stay as they are but for a final CR. One task writes a day of one feed, as it
    becomes a single file; its sort can spill."""
    name = F.col("file_name")
    feed = F.when(name.rlike(POSITION_FILES), "cp").when(name.rlike(FLOW_FILES), "flow")
    day = F.regexp_extract(name, r"(\d{8})", 1)
    archive = F.concat(feed, F.lit("_"), F.when(day == "", "undated").otherwise(day), F.lit(".csv"))
    kept = lines.select(
        archive.alias("archive_file"), F.regexp_extract(name, r"(\d{8}_\d{4})", 1).alias("delivery"), "file_name", "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    ).where("archive_file is not null")
    # The sources' first lines give each archive its header, also if it has no other line.
    header = F.when(F.col("archive_file").startswith("cp"), ",".join(POSITION_FIELDS)).otherwise(",".join(FLOW_FIELDS))
    headers = kept.select("archive_file").distinct().withColumn("line", header)
    (
        kept.where("line_no != 1")
        .unionByName(headers, allowMissingColumns=True)
        .repartition("archive_file")
        .sortWithinPartitions("archive_file", *[F.col(x).asc_nulls_first() for x in ("delivery", "file_name", "line_no")])
        .select("archive_file", "line")
        .write.partitionBy("archive_file").option("lineSep", "\n").text(folder)
    )


def read_day_archives(spark: SparkSession, folder: str) -> DataFrame:
    """`archive_file`, `line_no` and `line` of all archives, however they are split."""
    files = (
        spark.read.schema("value string, archive_file string").option("lineSep", "\n").text(folder)
        .select("archive_file", F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
    )
    return numbered_lines(files, "archive_file").select("archive_file", "line_no", "line")


def feed_day_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's delivery files as one CSV file per feed, read back with line numbers and
    whether the feed's ingest accepts the line."""
    folder = new_path(spark, "feed_day_archive")
    write_day_archives(read_feed_lines(spark, base_dir), folder)
    return read_day_archives(spark, folder).withColumn("accepted", accepted("archive_file", "line_no", "line"))


FEED_DAY_ARCHIVE_SQL = rf"""
WITH source AS (
  SELECT CASE WHEN regexp_full_match(file_name, 'cp_.*[.]csv') THEN 'cp' ELSE 'flow' END || '_' ||
         coalesce(nullif(regexp_extract(file_name, '(\d{{8}})', 1), ''), 'undated') || '.csv' AS archive_file,
         regexp_extract(file_name, '(\d{{8}}_\d{{4}})', 1) AS delivery, file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM feed_files WHERE regexp_full_match(file_name, '(cp|flow)_.*[.]csv')
),
good AS (SELECT file_name, line_no FROM ({_POS}) p WHERE ok UNION ALL SELECT file_name, line_no FROM ({_FLOW}) f WHERE ok)
SELECT archive_file, 1 + row_number() OVER (PARTITION BY archive_file ORDER BY delivery, file_name, line_no) AS line_no, line,
       (file_name, line_no) IN (SELECT (file_name, line_no) FROM good) AS accepted
FROM source WHERE line_no <> 1
UNION ALL
SELECT DISTINCT archive_file, 1, CASE WHEN archive_file LIKE 'cp%' THEN 'arrival_time,user_id,cell_id'
       ELSE 'flow_start_time,flow_end_time,flow_id,user_id,bytes' END, false FROM source"""
