"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (smallest id reachable) for every id that has a link to another.

    ``links`` has two columns of ids; direction, repeats, self-links and nulls
    don't matter. Each round points every larger neighbour of an id at that id's
    smallest neighbour, then does the same among the smaller neighbours, until
    only links to the components' smallest ids are left. The number of rounds
    grows with the logarithm of the longest chain, no list of neighbours is
    ever held in one row, and each round's table lies in shared storage.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    high_low = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before = materialize(high_low), None
    while (now := _content(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.*").where("u > v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _content(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
