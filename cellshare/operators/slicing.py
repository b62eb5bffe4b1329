"""Cut intervals at clock boundaries, prorate a measure, and keep running totals.

Stateless except for `running_total`, which is a window over the flow's slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellshare.functions.allocation import bucket_indexes, piece_end, piece_start, prorate
from cellshare.functions.timefns import HALF_HOUR_MS, diff_ms


def split_by_clock(
    df: DataFrame,
    start: str,
    end: str,
    *,
    width_ms: int = HALF_HOUR_MS,
    max_buckets: int | None = 8,
    bucket_col: str = "bucket",
) -> DataFrame:
    """One row per nonempty intersection of `[start, end)` with a clock bucket.

    Bucket k is the `width_ms` interval starting at `floor(start) + k * width`;
    with `max_buckets`, only k < max_buckets are cut (later time is not covered).
    Rows with `start >= end` produce nothing. Adds `bucket_col`,
    `interval_start_time`, `interval_end_time` and `interval_ms`."""
    s, e = F.col(start), F.col(end)
    x = df.where(s < e).select(
        "*", F.explode(bucket_indexes(s, e, width_ms, max_buckets)).alias(bucket_col)
    )
    k = F.col(bucket_col)
    x = x.withColumn("interval_start_time", piece_start(s, k, width_ms)).withColumn(
        "interval_end_time", piece_end(s, e, k, width_ms)
    )
    x = x.where(F.col("interval_start_time") < F.col("interval_end_time"))
    return x.withColumn("interval_ms", diff_ms("interval_end_time", "interval_start_time"))


def with_prorated(df: DataFrame, total: str, whole_ms: str, out: str = "interval_bytes") -> DataFrame:
    """`out = round(total * interval_ms / whole_ms)` in doubles, half away from zero."""
    return df.withColumn(out, prorate(F.col(total), F.col("interval_ms"), F.col(whole_ms)))


def running_total(
    df: DataFrame,
    value: str,
    partition: list[str],
    order: list[str | Column],
    out: str = "cumulative_bytes",
) -> DataFrame:
    """Running sum of `value` per partition in the given order (a ROWS frame, so
    rows tied in the order get successive sums). NULL values are skipped; the
    total is NULL while no row so far had a value."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(out, F.sum(value).over(w))
