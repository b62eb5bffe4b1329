"""Pairs of intervals from two tables that overlap, as an equi-join on time bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellshare.functions.timefns import HOUR_MS


def _bins(start: Column, end: Column, width_ms: int) -> Column:
    """Numbers of the bins that [start, end) touches, in ms; none if it is empty."""
    touched = F.sequence(F.floor(start / width_ms), F.floor((F.greatest(end, start + 1) - 1) / width_ms))
    return F.explode(F.when(start < end, touched))


def overlapping(a: DataFrame, b: DataFrame, keys: list[str], width_ms: int = 6 * HOUR_MS) -> DataFrame:
    """All pairs of a row of `a` and one of `b` with equal `keys` and a common time.

    a has `a_start_ms` and `a_end_ms`, b has `b_start_ms` and `b_end_ms`, half-open
    and not null; other columns have different names. A row meets others in every bin
    that it touches, and a pair counts in the bin where the later of the two starts, so
    it comes once. Null keys and empty intervals match nothing. Bins should be about
    as long as most intervals: shorter ones copy rows, longer ones compare more pairs."""
    a = a.select("*", _bins(F.col("a_start_ms"), F.col("a_end_ms"), width_ms).alias("_bin"))
    b = b.select("*", _bins(F.col("b_start_ms"), F.col("b_end_ms"), width_ms).alias("_bin"))
    later = F.greatest("a_start_ms", "b_start_ms")
    met = a.join(b, [*keys, "_bin"]).where((later < F.least("a_end_ms", "b_end_ms")) & (F.col("_bin") == F.floor(later / width_ms)))
    return met.drop("_bin")
