"""User changes passed on in commit order, though some arrive late.

A change waits until nothing committed before it can still arrive in time: once the stream has reached arrivals beyond
its own commit plus the longest wait. What comes later than that goes to a part of its own. Only changes of the last
hours wait, so what is kept between batches has the size of one wait, not of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.topics import topic_database, topic_table
from changeflow.operators import changes as ch
from changeflow.operators.ordered import previous_in_key
from changeflow.plans.monitoring import event_key
from changeflow.plans.user_info import utc_day
from changeflow.session import run_folder
from changeflow.sinks.files import newest_version, write_table
from changeflow.sources.tables import table_path
from changeflow.streaming.common import file_stream, run_to_end

EVENT = ("arrived_at", "ts_ms", "id", "op")
PASSED_ON = "seq long, arrived_at timestamp, ts_ms long, id string, op string, batch int, late boolean, dt date"


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per seq: its copy that arrived first."""
    return events.groupBy("seq").agg(F.min(F.struct(*EVENT)).alias("e")).select("seq", "e.*")


def user_events(binlog: DataFrame) -> DataFrame:
    users = binlog.where((topic_database("topic") == "shopdb") & (topic_table("topic") == "user_info"))
    return ch.with_images(users).select("seq", "arrived_at", "ts_ms", event_key().alias("id"), "op")


def changes_in_order(spark: SparkSession, data_dir: str, wait_s: float = 7200, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Follow the change feed, which comes in order of arrival, to its present end.

    Returns every event once, with ``prev_seq``, the change of the same id passed on before it. Those still waiting are
    included as they will be passed on; a later run goes on from there.
    """
    base = work_dir or run_folder(spark, "ordered-changes")
    until = F.col("ts_ms") * 1000 + int(wait_s * 1_000_000)
    arrived = F.unix_micros("arrived_at")

    def passed_on(session: SparkSession, batches: int) -> DataFrame:
        return session.read.schema(PASSED_ON).parquet(f"{base}/rows").where(F.col("batch") < batches)

    def write(batch: DataFrame, number: int) -> None:
        session, rows = batch.sparkSession, user_events(batch)
        if number:
            rows = rows.unionByName(session.read.parquet(f"{base}/waiting/version-{number}"))
        rows = first_arrivals(rows).withColumns({"late": arrived > until, "dt": utc_day(F.col("ts_ms"))}).persist()
        reached = rows.agg(F.max(arrived)).first()[0] or 0
        late = rows.where("late")
        if number:  # copies of changes that have left already; the days hold down what is read
            days = [r.dt for r in late.select("dt").distinct().collect()]
            late = late.join(passed_on(session, number).where(F.col("dt").isin(days)).select("seq"), "seq", "left_anti")
        due = rows.where(~F.col("late") & (until < reached)).unionByName(late)
        order = ["late", "dt", "id", "seq"]
        write_table(due.repartitionByRange(*order).sortWithinPartitions(*order), f"{base}/rows/batch={number}", ["late", "dt"])
        write_table(rows.where(~F.col("late") & (until >= reached)).drop("late", "dt"), f"{base}/waiting/version-{number + 1}")
        rows.unpersist()

    changes = file_stream(spark, table_path(data_dir, "binlog_events"), max_files)

    def start():
        return (changes.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
                .trigger(availableNow=True).start())

    run_to_end(start)
    done = newest_version(spark, f"{base}/waiting")
    waiting = spark.read.parquet(f"{base}/waiting/version-{done}").withColumn("late", F.lit(False))
    events = passed_on(spark, done).select("seq", "id", "op", "late").unionByName(waiting.select("seq", "id", "op", "late"))
    in_time = previous_in_key(events.where(~F.col("late")), ["id"], F.col("seq"), ["seq"], ch.seq_bucket("seq"))
    return in_time.unionByName(events.where("late").withColumn("prev_seq", F.lit(None).cast("long")))
