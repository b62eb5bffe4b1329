"""Columns of vectors as NumPy arrays, and groups of rows within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is not null and holds finite numbers only."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, real), F.lit(False))


def same_length(rows: DataFrame, column: str) -> DataFrame:
    """Shorter vectors filled with zeros up to the longest; no cosine changes."""
    least, most = rows.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least == most:
        return rows
    kind = rows.schema[column].dataType.elementType
    return rows.withColumn(column, F.concat(column, F.array_repeat(F.lit(0).cast(kind), F.lit(most) - F.size(column))))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors) if len(vectors) else 0)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by a long column, cut so that no group spans two tables."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest
