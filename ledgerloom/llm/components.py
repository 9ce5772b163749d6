"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def _star(links: DataFrame, upwards: bool) -> DataFrame:
    """Link the larger (``upwards``) or smaller neighbours of every node to its least neighbour.

    The least neighbour is an aggregate, joined back null-safely: that join gets shuffles of its
    own on both sides, so that Spark can split the links of a node with very many neighbours.
    """
    ends = links.select("node", "other")
    if upwards:
        ends = ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = ends.groupBy(F.col("node").alias("centre")).agg(F.min("other").alias("lowest"))
    near = ends.join(least, ends.node.eqNullSafe(least.centre))
    if upwards:
        moved = near.where("other > node").select(F.col("other").alias("node"), F.least("lowest", "centre").alias("other"))
    else:
        moved = near.select(F.col("other").alias("node"), F.col("lowest").alias("other")).unionByName(
            least.select(F.col("centre").alias("node"), F.col("lowest").alias("other"))
        )
    return moved.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node it reaches, for every linked node.

    ``links`` has two columns of ids. Alternating large-star and small-star rounds shrink every
    component to a star around its least node in a number of rounds that grows with the
    logarithm of the graph. Each round is stored, so a lost executor costs one round at most.
    """
    first, second = links.columns
    current = stored(
        links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .where("node != other")
        .distinct(),
        "links",
    )
    state = None
    while True:
        summary = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if summary == state:
            return current.select("node", F.col("other").alias("component"))
        state = summary
        current = stored(_star(_star(current, upwards=True), upwards=False), "links")
