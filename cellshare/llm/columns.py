"""What the operators' joins have in common.

Operators join and add columns of their own; a table may have columns of the same
names. Columns that an operator doesn't use travel in one struct meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "_others"


def set_aside(table: DataFrame, *used: str) -> DataFrame:
    """The `used` columns, and all others in the struct OTHERS."""
    others = [F.col(f"`{x}`") for x in table.columns if x not in used]
    return table.select(*used, F.struct(*others, F.lit(0).alias("_none")).alias(OTHERS))


def put_back(table: DataFrame, like: DataFrame, **new: str | Column) -> DataFrame:
    """The columns of `like` in their order, then the `new` ones. A new column
    takes the place of an old one with its name; the rest are unchanged."""
    aside = table.schema[OTHERS].dataType.names
    old = {x: F.col(OTHERS)[x] if x in aside else F.col(x) for x in like.columns}
    new = {name: F.col(x) if isinstance(x, str) else x for name, x in new.items()}
    return table.select(
        *[new.get(x, old[x]).alias(x) for x in like.columns], *[x.alias(name) for name, x in new.items() if name not in like.columns]
    )


def keys_met_again(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The values of a long column with two rows or more, and their `times`.

    The renamed column is an expression, not the grouped column itself, so a join
    on it shuffles the counts anew. Only then can Spark split the rows of a very
    frequent key between tasks."""
    counts = rows.groupBy(key).agg(F.count("*").alias("times")).where("times > 1")
    return counts.select(F.col(key).bitwiseXOR(F.lit(0).cast("long")).alias(name), "times")


def broadcast_if_small(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A written table, marked for broadcast if it has at most so many rows. For
    tables of a few numbers per row the default stays below 100 MB."""
    return F.broadcast(table) if table.count() <= rows else table
