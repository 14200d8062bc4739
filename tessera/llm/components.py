"""Connected components of a large, sparse set of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import cut


def _least(links: DataFrame, by: str, other: str) -> DataFrame:
    """The smallest of each node and its neighbours, combined on the map side so that hot nodes stay cheap."""
    return (
        links.groupBy(F.col(by).alias("node")).agg(F.min(other).alias("least")).withColumn("least", F.least("node", "least"))
    )


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (the smallest node reachable, itself included).

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links don't matter, links with NULL are dropped.
    Each step hangs neighbours onto the smallest node around them, so the number of steps grows with the logarithm of
    the number of nodes and not with the length of chains.  Every step is stored before the next one reads it.
    """
    # Kept as (high, low) pairs with high > low.
    pairs = cut(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state, before = _state(pairs), None
    while state != before:
        both = pairs.union(pairs.select(F.col("low"), F.col("high"))).toDF("u", "v")
        large = (
            both.join(_least(both, "u", "v"), F.col("u") == F.col("node"))
            .where("v > u")
            .select(F.col("v").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        least = _least(large, "high", "low")
        joined = large.join(least, F.col("high") == F.col("node"))
        down = joined.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = cut(down.union(least.select(F.col("node"), F.col("least"))).distinct())
        state, before = _state(pairs), state
    stars = pairs.toDF("node", "component")
    return stars.union(stars.select("component", "component")).distinct()
