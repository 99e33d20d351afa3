"""Names for groups of linked rows, and links that suffice to hold groups together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.components import components
from changeflow.sinks.files import write_and_read


def name_groups(spark: SparkSession, rows: DataFrame, edges: DataFrame, node: str, member: str, folder: str) -> DataFrame:
    """``rows`` with ``component_id``: the smallest ``member`` among all rows whose ``node`` is reachable by ``edges``."""
    rows = rows.join(components(spark, edges), F.col(node) == F.col("node"), "left").drop("node")
    rows = write_and_read(spark, rows.withColumn("component", F.coalesce("component", node)), f"{folder}/members")
    names = write_and_read(spark, rows.groupBy("component").agg(F.min(member).alias("component_id")), f"{folder}/names")
    return rows.join(names, "component").drop("component")


class Forest:
    """Union-find over row numbers inside one task: keeps just the links that join two groups."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y
