"""Connected components of a graph given as a table of edges.

Each round has two steps.  Every node looks at its neighbours and names the
smallest of them, itself included; first its larger neighbours are linked to that
node, then the node itself and its smaller ones.  What remains in the end is a
star for every component, with its smallest node in the middle.  The distance to
that node shrinks by a constant factor each round, so a chain of n nodes takes a
number of rounds that grows with log n, not with n.

A node's smallest neighbour comes from an aggregation with partial results, and
is joined back to a stored table, where adaptive execution can split the edges of
a node that very many others name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.spans import stored


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, itself included."""
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(stored(least, "least"), "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; every a > b."""
    edges = stored(edges, "edges")
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another one.

    ``edges`` have two columns of one type, in any direction and number.  A
    component is named by its smallest node; text is ordered by code point.
    Edges with a null end and from a node to itself are left out.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        links = stored(_link_smaller(_link_larger(links)), "links")
        before, now = now, _fingerprint(links)
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
