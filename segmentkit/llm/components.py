"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node of its component.

    ``links`` holds pairs of numbers (a, b). Each round hangs every node's larger neighbours
    onto its smallest neighbour, then every node and its smaller neighbours onto the smallest
    of these, until all nodes hang on their root. The number of links never grows, no node's
    neighbours are gathered in one place, and each round is checkpointed.
    """
    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min("b").alias("_m")) \
            .select(F.col("a").alias("_a"), F.least("a", "_m").alias("_m"))
        joined = pairs.join(least, pairs["a"] == least["_a"])
        if larger:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("_m").alias("b")) \
                .union(least.select(F.col("_a").alias("a"), F.col("_m").alias("b")))
        return out.where("a > b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    before = None
    while (now := state(pairs)) != before:
        before = now
        pairs = hung(hung(pairs, larger=True), larger=False).checkpoint()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(pairs.select("b", "b").distinct())
