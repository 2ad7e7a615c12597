"""Connected components of a graph held as a table of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import fresh_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``): the least node that it is connected to.

    Links are rewritten until each points from a node straight to its root. One step hangs a node's larger
    neighbours on its least neighbour, the next its smaller ones, so chains halve and the rounds grow with the
    logarithm of the longest. Every round is a table in the shared folder, so that a lost executor costs one round.
    """
    spark = links.sparkSession
    base = fresh_run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hang(edges: DataFrame, both: bool) -> DataFrame:
        """Links from each node's neighbours (all larger ones, or all smaller ones and itself) to the least of them."""
        if both:
            edges = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = edges.join(least, "a").where(F.col("b") > F.col("a") if both else F.lit(True)).select(F.col("b").alias("x"), F.col("m").alias("y"))
        return (moved if both else moved.union(least)).toDF("a", "b").where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "start")
    before, turn = None, 0
    while (now := state(edges)) != before:
        before, turn = now, turn + 1
        edges = stored(hang(stored(hang(edges, True), f"{turn}-larger"), False), f"{turn}-smaller")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select("b", "b").distinct())
