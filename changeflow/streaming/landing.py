"""Exactly-once landing of the user table's initial load into ``ods_user_info``,
and a republishing relay that reports its progress per batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.functions.topics import topic_database, topic_table
from changeflow.plans.cdc_feed import flat_json
from changeflow.session import run_folder
from changeflow.sources.changefeed import read_snapshot, snapshot_position
from changeflow.sources.tables import table_path
from changeflow.streaming.common import consume_batches, file_stream, run_to_end, state_on_disk

log = logging.getLogger(__name__)


def land_initial_load(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      interval: str = "5 seconds", retries: int = 3, delay_s: float = 5.0,
                      available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Land snapshot reads then later ``shopdb.user_info`` changes as flat JSON, exactly once.

    Both parts are streams into one checkpointed file sink: a batch becomes
    visible only when its commit is recorded, a restart resumes after the last
    committed batch, and seqs already landed are dropped by streaming state on disk.
    """
    base = work_dir or run_folder(spark, "ods_landing")
    position = snapshot_position(read_snapshot(spark, data_dir))
    snap = file_stream(spark, table_path(data_dir, "user_info_snapshot"), max_files).select(
        F.col("snapshot_seq").alias("seq"), F.lit("shopdb").alias("database"), F.lit("user_info").alias("table"),
        F.lit("r").alias("op"), F.lit(None).cast("string").alias("before"),
        F.to_json(F.struct(*USER_INFO_COLUMNS)).alias("after"), F.col("id").alias("_id"))
    ev = file_stream(spark, table_path(data_dir, "binlog_events"), max_files)
    ev = ev.where((topic_database("topic") == "shopdb") & (topic_table("topic") == "user_info")
                  & (F.col("seq") > F.lit(position) if position is not None else F.lit(True)))  # no snapshot: all changes
    ev = ev.dropDuplicates(["seq"]).select(
        "seq", topic_database("topic").alias("database"), topic_table("topic").alias("table"), "op", "before", "after",
        F.lit(None).cast("string").alias("_id"))
    out = flat_json(snap.unionByName(ev)).select(F.lit("ods_user_info").alias("topic"), "seq", "value")

    def start():
        w = (out.writeStream.format("parquet").option("path", f"{base}/topic")
             .option("checkpointLocation", f"{base}/checkpoint").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        with state_on_disk(spark):
            return w.start()

    run_to_end(start, retries=retries, delay_s=delay_s)
    return spark.read.parquet(f"{base}/topic")


def republish_with_progress(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Republish keyed messages as a stream and log how many each batch sent.

    Returns the final report: messages published and distinct (partition, offset).
    """
    def report(batch: DataFrame, number: int) -> None:
        log.info("batch %d: %d messages sent", number, batch.count())

    msgs = file_stream(spark, table_path(data_dir, "keyed_messages"), max_files)
    out = consume_batches(msgs, work_dir or run_folder(spark, "relay_progress"), report)
    return out.agg(F.count(F.lit(1)).alias("sent"),
                   F.count_distinct(F.struct("partition", "offset")).alias("distinct_sent"))
