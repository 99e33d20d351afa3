"""Copies of all captured tables, whatever their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import image_fields
from changeflow.functions.topics import topic_database, topic_table
from changeflow.operators import changes as ch
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read
from changeflow.sources.changefeed import read_binlog, read_snapshot, snapshot_position

KEY = ("database", "table")


def mirror_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current rows of every captured table, each table in a folder of its own below ``out_dir``.

    A row is a map from its fields to their texts, so new tables and columns need no declaration. The user table
    starts from its snapshot, the others from their first change. One shuffle, by table and id, keeps the last record.
    """
    snapshot = read_snapshot(spark, data_dir)
    position = snapshot_position(snapshot)
    feed = ch.with_images(read_binlog(spark, data_dir)).withColumns(
        {"database": topic_database("topic"), "table": topic_table("topic")}).where("table is not null")
    if position is not None:
        feed = feed.where(~((F.col("database") == "shopdb") & (F.col("table") == "user_info") & (F.col("seq") <= position)))
    changes = feed.select(*KEY, "seq", "op", "ts_ms", F.col("arrived_at").alias("first_arrival"),
                          image_fields("before").alias("before"), image_fields("after").alias("after"))
    fields = [x for c in snapshot.columns if c != "snapshot_seq" for x in (F.lit(c), F.col(c).cast("string"))]
    reads = snapshot.select(F.lit("shopdb").alias("database"), F.lit("user_info").alias("table"),
                            F.col("snapshot_seq").alias("seq"), F.lit("r").alias("op"), F.create_map(*fields).alias("after"))
    recs = ch.records(changes.unionByName(reads, allowMissingColumns=True), KEY)
    last = recs.groupBy(*KEY, "id").agg(F.max_by("row", F.struct("seq", "tie")).alias("row")).where("row is not null")
    # The names stay in the files too: names of folders can't tell an empty name from a missing one.
    folders = {f"_{c}": F.col(c) for c in KEY}
    return write_and_read(spark, last.withColumns(folders), out_dir or run_folder(spark, "mirror"), list(folders)).drop(*folders)
