"""Connected components of an undirected graph, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node reachable.

    Alternates the two star operations: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours and itself.  Both keep the
    components and shorten the paths, so the edges end as one star per
    component after a logarithmic number of rounds.  Each round is a partial
    minimum per node and a join, never a list of neighbours, and is
    checkpointed.  Edges with a null end are ignored; a node linked only with
    itself is its own component.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = cut_lineage(pairs.distinct())
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    stars = pairs.filter("u <> v")
    while not _settled(stars):
        stars = cut_lineage(_small_star(_large_star(stars)))
    found = stars.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one link, to a node without a smaller neighbour."""
    ends = stars.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(stars.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.filter("up > 1 or up = 1 and least = 0").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the smallest of the node and its neighbours; links may repeat."""
    both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them; ``stars`` points from larger to smaller."""
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return moved.filter("u <> v").distinct()
