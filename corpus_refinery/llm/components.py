"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import staged


def component_labels(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, component).

    Alternates two star steps until the links stop changing: each node's larger neighbours, then
    its smaller ones, are hung on its smallest neighbour. The number of links never grows and
    rounds are logarithmic in the longest path. Every round is written to the shared folder.
    """
    edges = staged(_downward(links.select("a", "b")), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = _downward(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        edges = staged(_downward(inner.select("link.*")), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger node to its smaller one, without self-links."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
