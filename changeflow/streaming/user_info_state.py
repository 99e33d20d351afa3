"""The user table kept current from the change feed as a stream.

Each micro-batch is merged into a stored table that keeps, per id, the last
applied ``(seq, tie)`` and the row (null when removed). A record not newer than
the stored one changes nothing, so late arrivals, re-deliveries and replays
of a batch after a restart all converge on the batch result. The table is the
snapshot and levels of changes, so a batch doesn't rewrite what came long before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.operators import changes as ch
from changeflow.session import run_folder
from changeflow.sinks.buckets import table_exists
from changeflow.sinks.files import write_table
from changeflow.sinks.levels import merge_level, read_levels
from changeflow.sources.changefeed import read_snapshot, snapshot_position
from changeflow.sources.tables import table_path
from changeflow.streaming.common import file_stream, run_to_end


def newest_records(recs: DataFrame) -> DataFrame:
    """The newest record per id."""
    return recs.groupBy("id").agg(F.max_by(F.col("row"), F.struct("seq", "tie")).alias("row"),
                                  F.max(F.struct("seq", "tie")).alias("pos")).select(
        "id", F.col("pos.seq").alias("seq"), F.col("pos.tie").alias("tie"), "row")


def stream_state(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Run the stream over all available changes and return the live rows of the table."""
    base = work_dir or run_folder(spark, "user_info_stream")
    snapshot = read_snapshot(spark, data_dir)
    position = snapshot_position(snapshot)
    table = f"{base}/state"

    def apply(batch: DataFrame, number: int) -> None:
        recs = ch.records(ch.user_info_changes(batch, position)).select("id", "seq", "tie", "row")
        merge_level(batch.sparkSession, table, number + 1, recs, newest_records)

    if not table_exists(spark, f"{table}/snapshot"):
        write_table(newest_records(ch.records(ch.snapshot_changes(snapshot))), f"{table}/snapshot")
    changes = file_stream(spark, table_path(data_dir, "binlog_events"), max_files)

    def start():
        return (changes.writeStream.foreachBatch(apply)
                .option("checkpointLocation", f"{base}/checkpoint")
                .trigger(availableNow=True).start())

    run_to_end(start)
    final = newest_records(reduce(DataFrame.unionByName, read_levels(spark, table), spark.read.parquet(f"{table}/snapshot")))
    return final.where(F.col("row").isNotNull()).select(*[F.col(f"row.{c}").alias(c) for c in USER_INFO_COLUMNS])
