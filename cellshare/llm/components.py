"""Connected components of a graph held as a table of links.

Every step rewrites links so that nodes point at smaller neighbours, until each
component is a star around its smallest node. The table never grows, a node
with very many links is only ever aggregated or joined (never gathered in one
place), and long chains shorten by more than half in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellshare.sources.sinks import write_and_read


def _with_lowest(links: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour.

    The key is an expression of the grouped column, so the join shuffles the minima
    anew. Only then can Spark split the links of a node with very many."""
    node = F.col("node")
    node = F.concat(node, F.lit("")) if dict(links.dtypes)["node"] == "string" else node.bitwiseXOR(F.lit(0).cast("long"))
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest")).select(node.alias("_node"), "lowest")
    return links.join(lowest, F.col("node") == F.col("_node")).drop("_node")


def _point_higher_neighbours(links: DataFrame) -> DataFrame:
    """Each node sends its smallest neighbour to its larger neighbours."""
    both = links.select("node", "other").union(links.select(F.col("other"), F.col("node")))
    return (
        _with_lowest(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other"))
        .distinct()
    )


def _point_lower_neighbours(links: DataFrame) -> DataFrame:
    """Each node sends its smallest neighbour to itself and to its smaller neighbours."""
    met = _with_lowest(links)
    return (
        met.where("other > lowest")
        .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        .union(met.select("node", F.col("lowest").alias("other")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    links: two columns of strings or of longs. Rows with a null, loops and repeats
    are ignored. Returns `node` and `component` (the smallest node reachable),
    one row per node that has a link; an empty table gives an empty one. Every
    step is written to the shared work folder, so lost executors cost one step."""
    a, b = links.columns
    now = write_and_read(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "components",
    )
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark = seen
        now = write_and_read(_point_lower_neighbours(_point_higher_neighbours(now)), "components")
    roots = now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return now.select("node", F.col("other").alias("component")).union(roots)
