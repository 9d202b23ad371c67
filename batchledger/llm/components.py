"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.session import materialize, settle


def _join_least(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``least``, the smallest of a and all its b."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a").withColumn("least", F.least("a", "least"))


def connect(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the component is the
    smallest id that links lead to.

    Each round ties larger neighbours, then smaller ones, to the smallest
    neighbour, until only stars remain; the number of rounds grows with the
    logarithm of the longest chain.  Links may repeat and point either way.
    """
    return settle(links.sparkSession, "components", lambda: _stars(links))


def _stars(links: DataFrame) -> DataFrame:
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _join_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _join_least(larger)
        edges = materialize(
            smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(ends)
