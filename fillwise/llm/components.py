"""Connected components of a table of links, by rounds of star-making joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import saved


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that the links ``a``-``b`` reach from it, for
    every linked node but the smallest ones themselves.

    Large-star and small-star steps take turns until nothing changes: each hangs the
    neighbours of a node on the smallest of them, so the links of a component shrink to a
    star around its smallest node in a few rounds.  A node's neighbours are never gathered,
    and each round is written to the shared folder.
    """
    up, down = F.greatest(a, b).alias("up"), F.least(a, b).alias("down")
    edges = saved(links.select(up, down).where("up <> down").distinct(), "links")
    size = None
    while True:
        both = edges.union(edges.select("down", "up")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("up"), F.col("root").alias("down"))
        large = large.distinct()
        low = large.groupBy("up").agg(F.min("down").alias("root"))
        small = large.join(low, "up").select(F.explode(F.array(F.struct("up", "root"), F.struct(F.col("down").alias("up"), "root"))).alias("x")).select("x.*")
        edges = saved(small.toDF("up", "down").where("up <> down").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("up", "down").cast("decimal(38,0)")), F.max("up")).first()
        if now == size:
            return edges.toDF("node", "root")
        size = now
