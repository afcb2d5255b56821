"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen.plans.lineage import materialize


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` to the end of every chain, doubling the step each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        jumped = materialize(
            parents.join(above, "parent", "left").select(
                "node", F.coalesce("_next", "parent").alias("parent"), (F.col("_next") < F.col("parent")).alias("_moved")
            ),
            "component-jumps",
        )
        parents = jumped.select("node", "parent")
        if jumped.where("_moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is its smallest node.

    Each round points every node at its smallest neighbour, follows those
    pointers to a local minimum, and redraws the edges between the minima.  At
    least half of the nodes of every unfinished component vanish per round, so
    the number of rounds grows with the logarithm of its size.  A node with very
    many edges costs no more than its rows: neighbours are reduced to a minimum
    before the shuffle and never gathered.  Every round is a written table, so a
    lost executor doesn't restart the loop.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(both.where("a <> b").distinct(), "component-links")
    levels = []
    while not links.isEmpty():
        nearest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_b"))
        roots = _roots(materialize(nearest.select("node", F.least("node", "_b").alias("parent")), "component-parents"))
        levels.append(roots)
        from_a = roots.select(F.col("node").alias("a"), F.col("parent").alias("_a"))
        from_b = roots.select(F.col("node").alias("b"), F.col("parent").alias("_b"))
        moved = links.join(from_a, "a").join(from_b, "b").where("_a <> _b")
        links = materialize(moved.select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "component-links")
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = levels[-1]
    for level in reversed(levels[:-1]):
        above = result.select(F.col("node").alias("parent"), F.col("parent").alias("_top"))
        result = level.join(above, "parent", "left").select("node", F.coalesce("_top", "parent").alias("parent"))
    return result.select("node", F.col("parent").alias("component"))
