"""Connected groups of linked values.

Every round points each value and its neighbours at the smallest value among them,
first from the smaller to the larger ones, then the other way. Links so become stars
around the smallest value of each group, after a number of rounds that grows with the logarithm of the longest
chain. A round only groups and joins links; no task ever sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``root``) for every value that stands in a link; the root is the smallest value reachable."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before, now = None, _signature(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("m").alias("v"))
        edges = small.distinct().checkpoint()
        before, now = now, _signature(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
