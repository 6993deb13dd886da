"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.session import scratch_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node ``a`` the lowest node among itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The lowest node reachable from each linked node: (node, root).

    ``links`` has two columns of node numbers. Every round ties neighbours to
    their lowest common one, first those above a node and then those below it,
    so the rounds grow with the logarithm of the longest chain. Each round is
    written to the shared checkpoint folder. Only minima are taken per node;
    neighbour lists are never gathered.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = above.where("a > b").distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        star = down.join(low, "a")
        edges = (star.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).where("a > b").distinct())
        folder = scratch_dir(spark, "links")
        edges.write.parquet(folder)
        edges = spark.read.parquet(folder)
        facts = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if facts == before:
            break
        before = facts
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
