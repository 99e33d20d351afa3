"""Connected components of an edge table, by alternating star contractions.

Every round replaces a node's edges by edges to the smallest node it knows. The number of rounds grows with the
logarithm of the longest path. Each round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read


def _to_smallest(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """Edges (a, b) with the smallest b of each a beside them. The minima are written first, so that the join reads
    two plain shuffles and Spark can split a node with very many edges."""
    least = write_and_read(spark, edges.groupBy("a").agg(F.min("b").alias("low")), folder)
    return edges.join(least.withColumn("low", F.least("a", "low")), "a")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, no nulls); component is the smallest node
    reachable. Direction, repeats and self-loops don't matter."""
    folder, turn, seen = run_folder(spark, "components"), 0, None
    edges = write_and_read(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct(), f"{folder}/0")
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(spark, both, f"{folder}/{turn}-large-low").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = write_and_read(spark, large, f"{folder}/{turn}-large")
        small = _to_smallest(spark, large, f"{folder}/{turn}-small-low")
        small = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = write_and_read(spark, small.select("e.*").where("a <> b").distinct(), f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
