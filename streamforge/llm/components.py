"""Connected components of links between documents or lines, as DataFrame joins.

Every pass moves links towards the smallest id around them: first the larger
neighbours of each node, then the smaller ones are linked to the node's
smallest neighbour.  The links end as stars around each component's smallest
id.  A node with very many neighbours is a key of the joins, whose inputs are
both shuffled for them, so adaptive execution can split it over tasks; the
minimum per node is combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.session import checkpoint_root


#: Rows up to which a table of narrow rows is sent to every task instead of shuffled.
BROADCAST_ROWS = 500_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``rows`` rows; otherwise a join with it shuffles both sides.

    For settled tables of a few narrow columns only.
    """
    return F.broadcast(df) if df.count() <= rows else df


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to its smallest neighbour."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # without the reversed links, ``b`` sees its smaller neighbours only
    node, other = ("a", "b") if larger else ("b", "a")
    lowest = settled(both.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("lowest")))
    seen = both.select(F.col(node).alias("node"), F.col(other).alias("other")).join(lowest, "node")
    if larger:
        moved = seen.where("other > node").select(F.least("lowest", "node").alias("a"), F.col("other").alias("b"))
    else:
        moved = seen.select(F.col("lowest").alias("a"), F.col("other").alias("b")).where("a < b").unionByName(
            lowest.select(F.col("lowest").alias("a"), F.col("node").alias("b"))
        )
    return settled(moved.distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every id in ``links``, named by its component's smallest id.

    ``links`` has two columns of ids, in either order, repeated or not; links of
    an id to itself and links with a null are ignored.  Ids without a link are
    not in the result.
    """
    first, second = links.columns[:2]
    links = settled(
        links.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"), (F.col(first) != F.col(second)).alias("real"))
        .where("real").select("a", "b").distinct()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _stars(_stars(links, larger=True), larger=False)
    centres = links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(centres)
