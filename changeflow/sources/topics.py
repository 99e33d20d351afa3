"""Message topics landed as tables of message frames
(``key, value, topic, partition, offset, timestamp``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.tables import read_table


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (partition, offset): copies of a message are identical."""
    return df.dropDuplicates(["partition", "offset"])


def read_topic(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


def topic_scan(df: DataFrame, start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Message frame from a landed topic at or after the start offset of each partition.

    ``start_offsets`` maps partition to its first offset; partitions not named
    start at the earliest message. String key and value become UTF-8 bytes.
    """
    if start_offsets:
        cond = F.lit(True)
        for p, o in start_offsets.items():
            cond = cond & ~((F.col("partition") == p) & (F.col("offset") < o))
        df = df.where(cond)
    ts = "publish_time" if "publish_time" in df.columns else "timestamp"
    return df.select("topic", "partition", "offset", F.col(ts).alias("timestamp"),
                     F.encode(F.col("key"), "UTF-8").alias("key") if dict(df.dtypes)["key"] == "string"
                     else F.col("key"),
                     F.encode(F.col("value"), "UTF-8").alias("value") if dict(df.dtypes)["value"] == "string"
                     else F.col("value"))
