"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    ``larger_only`` moves the neighbours above the node; otherwise those below
    it and the node itself move. Least neighbours are aggregated before the
    join, so a node with very many neighbours isn't gathered in one task.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.where(F.col("b") < F.col("a"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = near.join(least, "a")
    if larger_only:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``); the component is its least node.

    Each round shortens all paths; it ends when every node links straight to
    its component's least node. Rounds are written to the shared folder.
    """
    edges = saved(edges.where(F.col("a") != F.col("b")).select("a", "b"), "components")
    state = None
    while True:
        edges = saved(_stars(_stars(edges, True), False), "components")
        x = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(x) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(x)
