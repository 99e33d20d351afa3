"""Jobs over keyed message topics: scanning, publishing, subscriptions and
their backlog, offset gaps, key skew, paced relays and progress counts."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.operators.ordered import previous_in_key, running_sum_in_key
from changeflow.operators.sizing import global_row_number
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read
from changeflow.sources.topics import distinct_messages, read_topic, topic_scan

OFFSET_BUCKET_BITS = 16
log = logging.getLogger(__name__)


def scan(spark: SparkSession, data_dir: str, start_offsets: dict[int, int] | None = None) -> DataFrame:
    """The ``relay-in`` topic as a message frame from the earliest (or given) offsets."""
    return topic_scan(read_topic(spark, data_dir, "keyed_messages"), start_offsets)


def publish(spark: SparkSession, data_dir: str, topic: str = "relay-out", partitions: int = 4,
            out_dir: str | None = None) -> DataFrame:
    """Append every input row to ``topic``; one key always lands in one partition, in input order."""
    m = read_topic(spark, data_dir, "keyed_messages")
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))) \
            .otherwise(F.pmod(F.col("offset"), F.lit(partitions))).cast("int")
    frame = m.select(F.lit(topic).alias("topic"), part.alias("partition"),
                     F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                     "publish_time", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    order = ["partition", "publish_time", "src_partition", "src_offset"]
    path = out_dir or run_folder(spark, f"topic-{topic}")
    # Ranges of the order, not whole partitions, so that a topic of any size is written by many tasks.
    frame.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def resume_points(acks: DataFrame) -> DataFrame:
    """Cumulative acknowledgement per (subscription, topic, partition): the largest ever acked."""
    return acks.groupBy("subscription", "topic", "partition").agg(
        F.max("acked_offset").alias("acked"), F.max("acked_at").alias("last_ack_at"))


def subscription_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages each subscription has not acknowledged and will receive on restart."""
    msgs = distinct_messages(read_topic(spark, data_dir, "keyed_messages")).select("topic", "partition", "offset")
    acks = read_topic(spark, data_dir, "subscription_acks")
    subs = acks.select("subscription", "topic").distinct()
    points = resume_points(acks).select("subscription", "topic", "partition", "acked")
    per_sub = msgs.join(subs, "topic").join(points, ["subscription", "topic", "partition"], "left")
    return per_sub.where(F.col("acked").isNull() | (F.col("offset") > F.col("acked"))).select(
        "subscription", "partition", "offset")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per subscription and partition: distinct messages above the resume point.

    Messages and resume points of a partition share one line, read from the
    largest offset down: what a resume point has passed is its backlog. No
    pairs of subscriptions and messages are formed.
    """
    msgs = distinct_messages(read_topic(spark, data_dir, "keyed_messages")).select("topic", "partition", "offset")
    points = resume_points(read_topic(spark, data_dir, "subscription_acks"))
    line = points.withColumn("message", F.lit(0)).unionByName(
        msgs.select("topic", "partition", F.col("offset").alias("acked"), F.lit(1).alias("message")), allowMissingColumns=True)
    down = F.struct(-F.col("acked"), "message")  # a resume point comes before the message it has acknowledged
    passed = running_sum_in_key(line, ["topic", "partition"], down, "message", -F.shiftright("acked", OFFSET_BUCKET_BITS), "lag")
    latest = msgs.groupBy("topic", "partition").agg(F.max("offset").alias("latest"))
    return passed.where(F.col("message") == 0).join(latest, ["topic", "partition"], "left").select(
        "subscription", "partition", "acked", "latest", F.col("lag").cast("bigint").alias("lag"), "last_ack_at")


def offset_gaps(frames: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets strictly between present ones, per topic partition."""
    d = frames.select("topic", "partition", "offset").distinct()
    prev = previous_in_key(d, ["topic", "partition"], F.col("offset"), ["offset"],
                           F.shiftright("offset", OFFSET_BUCKET_BITS))
    g = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return g.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def offset_gap_detect(spark: SparkSession, data_dir: str,
                      tables: tuple[str, ...] = ("keyed_messages", "kv_payloads", "ods_user_info")) -> DataFrame:
    out = None
    for t in tables:
        g = offset_gaps(read_topic(spark, data_dir, t))
        out = g if out is None else out.unionByName(g)
    return out


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per (partition, key) and their share of the partition; null keys form a group."""
    m = distinct_messages(read_topic(spark, data_dir, "keyed_messages"))
    c = m.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("partition"))
    return c.withColumn("share", (F.col("messages") / total).cast("double"))


def relay(spark: SparkSession, data_dir: str, rate: float = 0, count: int = -1,
          out_dir: str | None = None) -> DataFrame:
    """Relay the first ``count`` distinct messages (all when negative, one when zero)
    in publish order, numbering them with a running ``sent`` count.

    With a positive ``rate`` no second sees more than that many messages (or one, where the rate is lower).
    """
    m = distinct_messages(read_topic(spark, data_dir, "keyed_messages")).select(
        "publish_time", "partition", "offset", "key", "value")
    order = ["publish_time", "partition", "offset"]
    numbered = global_row_number(spark, m, order, "sent")
    if count >= 0:
        numbered = numbered.where(F.col("sent") <= max(count, 1))
    path = out_dir or run_folder(spark, "relay-out")
    if rate > 0:
        send_paced(spark, numbered, rate, path)
        back = spark.read.schema(numbered.schema).parquet(path)
    else:
        back = write_and_read(spark, numbered, path)
    return back.select("partition", "offset", "key", "value", "sent")


def send_paced(spark: SparkSession, numbered: DataFrame, rate: float, path: str) -> None:
    """Append numbered messages to the topic at ``path``, one turn's allowance at a time, and log the count sent."""
    allowance = max(1, int(rate))
    pause = allowance / rate
    turns = write_and_read(spark, numbered.withColumn("turn", F.floor((F.col("sent") - 1) / allowance)),
                           run_folder(spark, "relay-turns"), ["turn"])
    sent = numbered.agg(F.max("sent")).first()[0] or 0
    for turn in range(-(-sent // allowance)):
        if turn:
            time.sleep(pause)  # from the end of one turn to the start of the next
        turns.where(F.col("turn") == turn).drop("turn").write.mode("append").parquet(path)
        log.info("%d of %d messages sent", min(sent, (turn + 1) * allowance), sent)
