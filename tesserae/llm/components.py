"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, root) per linked node, where root is the smallest node it reaches.

    Each round ties every node's larger neighbours to its smallest neighbour, then its
    smaller ones, until only stars are left; the number of rounds grows with the
    logarithm of the longest path. Only minima are grouped, combined before the shuffle,
    so a node with very many links is no burden. Rounds are written to the shared folder.
    Links with a null end and links of a node to itself are left out.
    """
    stars = write_and_read(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before or state[0] == 0:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = write_and_read(
            inward.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "components")
