"""Clock buckets and pro-rata allocation as Column expressions.

A visit `[start, end)` is cut into clock-aligned buckets of `width_ms`: bucket k
runs from `floor(start) + k * width` for one width, and the piece is its
intersection with the visit. The helpers take Columns so they can be used both
with `posexplode(sequence(...))` and inside higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellshare.functions.timefns import from_millis, to_millis


def first_bucket_ms(start: Column, width_ms: int) -> Column:
    ms = to_millis(start)
    return ms - F.pmod(ms, F.lit(width_ms))


def last_bucket_index(start: Column, end: Column, width_ms: int, max_buckets: int | None) -> Column:
    """Index of the last bucket that overlaps `[start, end)` (start < end assumed),
    capped at `max_buckets - 1` when a cap is given."""
    first = first_bucket_ms(start, width_ms)
    last_ms = to_millis(end) - 1
    k = F.floor((last_ms - first) / F.lit(width_ms)).cast("long")
    if max_buckets is not None:
        k = F.least(k, F.lit(max_buckets - 1).cast("long"))
    return k


def bucket_indexes(start: Column, end: Column, width_ms: int, max_buckets: int | None) -> Column:
    """Array 0..k of bucket numbers a positive-length visit touches (empty otherwise)."""
    return F.when(
        start < end,
        F.sequence(F.lit(0).cast("long"), last_bucket_index(start, end, width_ms, max_buckets)),
    ).otherwise(F.array().cast("array<bigint>"))


def piece_start(start: Column, k: Column, width_ms: int) -> Column:
    return F.greatest(start, from_millis(first_bucket_ms(start, width_ms) + k * F.lit(width_ms)))


def piece_end(start: Column, end: Column, k: Column, width_ms: int) -> Column:
    return F.least(end, from_millis(first_bucket_ms(start, width_ms) + (k + 1) * F.lit(width_ms)))


def prorate(total: Column, part_ms: Column, whole_ms: Column) -> Column:
    """round(total * part / whole) computed in doubles, half away from zero, as long.

    NULL when an input is NULL or `whole_ms` is 0 (no error under ANSI mode)."""
    share = F.try_divide(total.cast("double") * part_ms.cast("double"), whole_ms.cast("double"))
    return F.round(share).cast("long")
