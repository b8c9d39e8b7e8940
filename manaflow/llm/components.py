"""Connected components of a table of links, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.staging import stage


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each end of ``links`` (a, b).

    In each round every node's neighbours are hooked to the smallest of them, first the
    larger ones, then the smaller ones. Links never get more, and a group of any size
    needs about as many rounds as its diameter has binary digits. The smallest neighbours are
    written before they are joined, so that a node with very many links can be
    split over tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stage(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stage(spark, larger.unionByName(least.filter("least < a").select("a", F.col("least").alias("b")))
                       .distinct(), "links")
        least = stage(spark, larger.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        links = stage(spark, smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
