"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is linked to.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is tied to the node's smallest neighbour, then every smaller neighbour is.
    Each is an aggregation and a join on the node, so a node with very many
    links is summed up in every task and its join rows can be split. Rounds grow
    with the logarithm of the longest chain. Links with a null end count for
    nothing. Returns node and component.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("a <> b").distinct(), "links")
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        ends = pairs.select(F.col("low").alias("node"), F.col("low").alias("other")).union(
            pairs.select("high", "low"))
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        large = pairs.join(least, pairs.low == least.node).select("high", F.col("least").alias("low"))
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        pairs = stored(
            large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), "least")
            .union(lowest).distinct().toDF("high", "low"), "links")
    return pairs.toDF("node", "component").union(pairs.select("low", "low").distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
