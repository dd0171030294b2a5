"""Connected components of a graph given as vertex and edge DataFrames.

The graph shrinks until no edge is left.  Each round every vertex with a
smaller neighbour points to the smallest one.  The pointers are followed to
their ends, the ends of all edges are replaced by what they point to, and
edges inside a component vanish.  Only vertices smaller than all their
neighbours survive a round, so paths, stars and cliques alike take few rounds.
Rounds are joins and aggregations whose results are saved to the shared work folder;
the loop has no cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.session import saved


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]


def _renamed(labels: DataFrame, pointers: DataFrame) -> DataFrame:
    """``labels`` (id, label) with each label replaced by what it points to, if it does; ``moved`` says whether."""
    after = pointers.select(F.col("id").alias("label"), F.col("label").alias("further"))
    joined = labels.join(after, "label", "left")
    return joined.select("id", F.coalesce("further", "label").alias("label"), F.col("further").isNotNull().alias("moved"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Every pointer moved to the end of its chain, in about log2(chain length) steps."""
    while True:
        stepped = saved(_renamed(pointers, pointers), "pointers")
        pointers = stepped.select("id", "label")
        if stepped.where("moved").isEmpty():
            return pointers


def component_labels(edges: DataFrame) -> DataFrame:
    """``edges``: ``src``, ``dst`` (undirected).  Returns ``id``, ``label`` for every vertex that is not its component's smallest."""
    edges = saved(edges.where("src <> dst").select(*_ordered(F.col("src"), F.col("dst"))).distinct(), "edges")
    labels = edges.select(F.col("high").alias("id"), F.col("low").alias("label")).limit(0)
    while not edges.isEmpty():
        pointers = _followed(saved(edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("label")), "pointers"))
        labels = saved(_renamed(labels, pointers).select("id", "label").unionByName(pointers), "labels")
        ends = edges
        for end in ("low", "high"):
            to = pointers.select(F.col("id").alias(end), F.col("label").alias("to"))
            ends = ends.join(to, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        edges = saved(ends.where("low <> high").select(*_ordered(F.col("low"), F.col("high"))).distinct(), "edges")
    return labels


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices``: column ``id``; ``edges``: columns ``src``, ``dst`` (undirected).

    Returns ``id``, ``component`` (the smallest id in its component).
    """
    joined = vertices.select("id").distinct().join(component_labels(edges), "id", "left")
    return joined.select("id", F.coalesce("label", "id").alias("component"))
