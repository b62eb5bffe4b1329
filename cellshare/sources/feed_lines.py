"""Parse CSV delivery files with the declared schemas, keeping rejects verbatim.

A drop directory holds position files (`cp_*.csv`) and flow files
(`flow_*.csv`), each with a header line. The files are handled as a table of
lines `(file_name, line_no, line)`; `read_drop_directory` builds that table from
a folder of files and the feed may also arrive in that shape directly.

Rules, per line of a file whose whole name matches the feed's pattern
(case-sensitive):

* a final CR belongs to the line ending; line 1 (the header) and empty lines
  are skipped;
* fields are comma-separated and may be enclosed in double quotes, where commas
  are text and a doubled quote is one quote; nothing is trimmed;
* a line is accepted when it has exactly the feed's number of fields, its
  timestamps are `yyyy-MM-dd HH:mm:ss` with an optional dot and 1 to 6 digits
  and form a real calendar time (read as UTC), and for flows `bytes` is empty or
  an optional minus sign and decimal digits that fit a signed 64-bit integer;
* empty text fields (and empty bytes) become NULL.

Every other line of a matching file is rejected and kept as given. All of it is
built-in column expressions (regular expressions and `try_to_timestamp`), so it
runs on the executors with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellshare.sources.sinks import write_and_read

POSITION_FILES = r"^cp_.*\.csv\z"
FLOW_FILES = r"^flow_.*\.csv\z"

POSITION_FIELDS = ["arrival_time", "user_id", "cell_id"]
FLOW_FIELDS = ["flow_start_time", "flow_end_time", "flow_id", "user_id", "bytes"]

# One CSV field: a quoted field (doubled quotes inside) or unquoted text without
# commas or quotes. Possessive quantifiers keep long fields from backtracking.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?\z"
_INTEGER = r"^-?\d++\z"


def _line_pattern(n_fields: int) -> str:
    return "^" + ",".join([_FIELD] * n_fields) + r"\z"


def _body(line: Column) -> Column:
    """The line without its final CR."""
    return F.regexp_replace(line, r"\r\z", "")


def _field_values(body: Column, n_fields: int) -> list[Column]:
    pattern = _line_pattern(n_fields)
    out = []
    for i in range(1, n_fields + 1):
        raw = F.regexp_extract(body, pattern, i)
        quoted = F.substring(raw, 1, 1) == F.lit('"')
        inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
        out.append(F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw))
    return out


def parse_timestamp(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss[.f{1,6}]` as a UTC timestamp; NULL when the text has
    any other shape or is not a real calendar time."""
    whole = F.regexp_extract(text, _TIMESTAMP, 1)
    frac = F.regexp_extract(text, _TIMESTAMP, 2)
    digits = F.rpad(F.when(frac == "", F.lit("0")).otherwise(frac), 6, "0")
    # The explicit zone makes parsing independent of the session time zone.
    normal = F.concat(whole, F.lit("."), digits, F.lit("Z"))
    return F.when(
        text.rlike(_TIMESTAMP), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX"))
    )


def _null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def _candidate_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Data lines of matching files: not the header, not empty."""
    body = _body(F.col("line"))
    return lines.where(
        F.col("file_name").rlike(file_pattern) & (F.col("line_no") != 1) & (body != "")
    ).withColumn("_body", body)


def _position_fields(body: Column) -> tuple[Column, list[Column]]:
    """Whether a position line is accepted, and its columns."""
    a, u, c = _field_values(body, 3)
    ts = parse_timestamp(a)
    return body.rlike(_line_pattern(3)) & ts.isNotNull(), [ts, _null_if_empty(u), _null_if_empty(c)]


def _flow_fields(body: Column) -> tuple[Column, list[Column]]:
    """Whether a flow line is accepted, and its columns."""
    s, e, f, u, b = _field_values(body, 5)
    ts_s, ts_e = parse_timestamp(s), parse_timestamp(e)
    nbytes = F.when(b.rlike(_INTEGER), b.try_cast("bigint"))
    ok = body.rlike(_line_pattern(5)) & ts_s.isNotNull() & ts_e.isNotNull() & ((b == "") | nbytes.isNotNull())
    return ok, [ts_s, ts_e, _null_if_empty(f), _null_if_empty(u), nbytes]


def _parse(lines: DataFrame, pattern: str, fields, names: list[str]) -> DataFrame:
    ok, columns = fields(F.col("_body"))
    named = [c.alias(name) for c, name in zip(columns, names, strict=True)]
    return _candidate_lines(lines, pattern).select("file_name", "line_no", "line", ok.alias("_ok"), *named)


def _parse_positions(lines: DataFrame) -> DataFrame:
    return _parse(lines, POSITION_FILES, _position_fields, POSITION_FIELDS)


def _parse_flows(lines: DataFrame) -> DataFrame:
    return _parse(lines, FLOW_FILES, _flow_fields, FLOW_FIELDS)


def accepted(file_name: str, line_no: str, line: str) -> Column:
    """Whether `position_lines` or `flow_lines` accept a line of a file."""
    body = _body(F.col(line))
    ok = F.when(F.col(file_name).rlike(POSITION_FILES), _position_fields(body)[0]).when(
        F.col(file_name).rlike(FLOW_FILES), _flow_fields(body)[0]
    )
    return (F.col(line_no) != 1) & (body != "") & F.coalesce(ok, F.lit(False))


def position_lines(lines: DataFrame) -> DataFrame:
    """Accepted position rows: arrival_time, user_id, cell_id, source_file."""
    p = _parse_positions(lines).where("_ok")
    return p.select("arrival_time", "user_id", "cell_id", F.col("file_name").alias("source_file"))


def flow_lines(lines: DataFrame) -> DataFrame:
    """Accepted flow rows: flow_start_time, flow_end_time, flow_id, user_id, bytes,
    source_file."""
    p = _parse_flows(lines).where("_ok")
    return p.select(
        "flow_start_time",
        "flow_end_time",
        "flow_id",
        "user_id",
        "bytes",
        F.col("file_name").alias("source_file"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines of both feeds that parsing rejects, exactly as given."""
    p = _parse_positions(lines).where(~F.col("_ok")).select("file_name", "line_no", "line")
    f = _parse_flows(lines).where(~F.col("_ok")).select("file_name", "line_no", "line")
    return p.unionByName(f)


def numbered_lines(files: DataFrame, file: str, spark_rows: int = 1_000_000) -> DataFrame:
    """Lines read from text files with their number in the file, from 1, as `line_no`.

    files: rows of a text source in file order, with the path in column `file` and the
    start of their split in `split`. Spark reads a large file in several splits. The lines
    of each are counted first; a line's number is its place in the split plus the lines of
    earlier splits. Only the counts are shuffled, and broadcast up to `spark_rows`."""
    # The lower 33 bits number the rows of a task, whichever task it is.
    placed = files.withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    counts = placed.groupBy(F.col(file).alias("_file"), F.col("split").alias("_split")).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    counts = write_and_read(counts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))), "line-counts")
    small = F.broadcast(counts) if counts.count() <= spark_rows else counts
    met = placed.join(small, (F.col(file) == F.col("_file")) & (F.col("split") == F.col("_split")))
    number = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return met.withColumn("line_no", number).drop("_row", "_file", "_split", "_first", "_lines", "_before")


def read_drop_directory(spark: SparkSession, directory: str, pattern: str = "*.csv") -> DataFrame:
    """A folder of delivery files as a lines table (file_name, line_no, line).

    Lines split on LF; a CR before it stays in the line, as the parsing rules expect, and
    a final LF ends the last line. Files may be of any size: Spark reads large
    ones in several splits, and no row holds more than a line."""
    files = (
        spark.read.option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(directory)
        .select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
        )
    )
    return numbered_lines(files, "path").select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def read_positions_csv(spark: SparkSession, directory: str, pattern: str = "cp_*.csv") -> DataFrame:
    """Position CSV files of a drop folder, parsed with the declared schema
    (accepted rows only; `rejected_lines` on the same lines gives the rest)."""
    return position_lines(read_drop_directory(spark, directory, pattern))


def read_flows_csv(spark: SparkSession, directory: str, pattern: str = "flow_*.csv") -> DataFrame:
    """Flow CSV files of a drop folder, parsed with the declared schema."""
    return flow_lines(read_drop_directory(spark, directory, pattern))


def stream_drop_directory(
    spark: SparkSession, directory: str, pattern: str = "*.csv", files_per_trigger: int = 100
) -> DataFrame:
    """A drop folder as a stream of lines: each new file is read once, whole, and
    split into (file_name, line_no, line) rows; feed it to `position_lines`,
    `flow_lines` and `rejected_lines` in `foreachBatch`."""
    files = (
        spark.readStream.option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(directory, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    )
    text = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = files.select("file_name", F.posexplode(F.split(text, "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")
