"""The captured change feed (binlog events) and the table snapshot it continues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.tables import read_table

BINLOG_COLUMNS = ("seq", "topic", "op", "ts_ms", "before", "after", "arrived_at")


def read_binlog(spark: SparkSession, data_dir: str, table: str = "binlog_events") -> DataFrame:
    return read_table(spark, data_dir, table)


def read_snapshot(spark: SparkSession, data_dir: str, table: str = "user_info_snapshot") -> DataFrame:
    return read_table(spark, data_dir, table)


def snapshot_position(snapshot: DataFrame) -> int | None:
    """The change position the snapshot is consistent with.

    Taken before the snapshot rows are read, as a single scalar, so the change
    stream can start right after it with no gap and no overlap.
    """
    return snapshot.agg(F.max("snapshot_seq")).first()[0]


def distinct_events(binlog: DataFrame, columns=("topic", "op", "ts_ms", "before", "after")) -> DataFrame:
    """One row per ``seq``: the earliest-arriving copy, with ``first_arrival`` and ``copies``.

    Re-deliveries and duplicate rows share a seq. The choice among copies is
    deterministic (earliest arrival, then content). One shuffle by seq; seq is
    nearly unique, so it cannot skew.
    """
    g = binlog.groupBy("seq").agg(
        F.min(F.struct("arrived_at", *columns)).alias("_e"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select("seq", *[F.col(f"_e.{c}").alias(c) for c in columns],
                    F.col("_e.arrived_at").alias("first_arrival"), "copies")
