"""Connected components of a link table, by repeated contraction to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest reachable node.

    Each pass links every node's larger neighbours to its smallest one, then every node and its
    smaller neighbours to the smallest of them. Both steps keep the components and flatten them; a
    component of diameter d needs about log d passes. A pass is written to the shared folder, so its
    lineage stays short and a lost executor costs only its own tasks. No node's neighbours are ever
    collected: a step is a minimum per node, combined before the shuffle, and a join, whose skewed
    partitions adaptive execution can split. Self links and repeated links are allowed.
    """
    edges = materialize(_pointing_down(links.select("a", "b")), "component-links")
    seen = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "component-links")
        # A star has every node on exactly one link to its centre: then no step changes it. The
        # sums identify the link set; equal sums in two passes mean that it has settled.
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.hash("b", "a").cast("long"))
        ).first()
        if now == seen:
            break
        seen = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _pointing_down(links: DataFrame) -> DataFrame:
    """Distinct links without self links, the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _pointing_down(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    to_smallest = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pointing_down(to_smallest.unionByName(smallest.select("a", F.col("m").alias("b"))))
