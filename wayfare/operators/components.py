"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize


def _followed(steps: DataFrame) -> DataFrame:
    """Replace every target of ``steps(node, to)`` by the node at which the way from there ends.

    Every join doubles the length of the ways that are covered.
    """
    while True:
        onward = steps.select(F.col("node").alias("to"), F.col("to").alias("next"))
        longer = steps.join(onward, "to").select("node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved"))
        longer = materialize(longer, "nearest")
        steps = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return steps


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node on an edge of ``edges(a, b)``.

    The component id is the smallest node of the component.  Each round maps
    every node to its smallest neighbour, follows these steps to their end, and
    replaces the edges by the edges between the ends.  A node that is left after
    two rounds has taken in another one, so two rounds halve the graph at
    least, and a chain with rising ids takes one.  Edges and maps are written
    between rounds, so a lost executor costs one round at most, a hot node is
    an ordinary skewed join key, and nothing is gathered on one machine.  Null
    ends and edges from a node to itself are ignored.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"), "edges")
    found = None
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        nearest = _followed(materialize(nearest.select("node", F.least("node", "to").alias("to")), "nearest"))
        if found is None:
            found = nearest
        else:
            onward = nearest.select(F.col("node").alias("to"), F.col("to").alias("next"))
            found = materialize(found.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "components")
        edges = (
            edges.join(nearest.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(nearest.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .filter("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
        edges = materialize(edges, "edges")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return found.withColumnRenamed("to", "component_id")
