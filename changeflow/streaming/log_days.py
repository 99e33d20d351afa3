"""Application log lines by day, each day handed on once it is complete.

A day closes some hours after it has ended. A line received by then lies in the day's own part, which no later line can
enter; all others lie in the day's late part. Daily jobs start from the table of closed days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.applog import parse_lines, param_lines, request_parts, utc_date
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read, write_table
from changeflow.sources.tables import table_path
from changeflow.streaming.common import consume_batches, file_stream

DAY_S = 86400


def closes_at(dt: Column, delay_s: float) -> Column:
    """Epoch microseconds at which a UTC day closes."""
    return (F.unix_date(dt).cast("long") + 1) * DAY_S * 1_000_000 + int(delay_s * 1_000_000)


def last_arrivals(lines: DataFrame) -> DataFrame:
    """The last arrival of each day, which is all that closing days needs to know of earlier batches."""
    return lines.groupBy("dt").agg(F.max("received_at").alias("received_at"))


def closed_days(lines: DataFrame, delay_s: float) -> DataFrame:
    """``dt`` of the days that have closed by the last arrival in ``lines``."""
    reached = lines.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    return lines.select("dt").distinct().where(closes_at(F.col("dt"), delay_s) <= F.lit(reached))


def close_days(spark: SparkSession, data_dir: str, delay_s: float = 6 * 3600, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Follow the collected requests, which come in order of arrival, to their present end; returns all lines.

    Lines belong to the day of their client's clock, or of their arrival if they don't tell. After every batch the days
    that it has closed are listed in ``closed`` below ``work_dir``.
    """
    base = work_dir or run_folder(spark, "log-days")
    requests = file_stream(spark, table_path(data_dir, "log_requests"), max_files)
    lines = parse_lines(param_lines(request_parts(requests))).select(
        F.coalesce(utc_date(F.col("client_ts")), utc_date(F.col("received_at"))).alias("dt"), "received_at", F.col("param").alias("line"))
    lines = lines.withColumn("late", F.unix_micros("received_at") >= closes_at(F.col("dt"), delay_s))

    def close(batch: DataFrame, number: int) -> None:
        session, days = batch.sparkSession, batch.select("dt", "received_at")
        if number:
            days = days.unionByName(session.read.parquet(f"{base}/days/version-{number}"))
        days = write_and_read(session, last_arrivals(days), f"{base}/days/version-{number + 1}")
        write_table(closed_days(days, delay_s), f"{base}/closed")

    found = consume_batches(lines, base, close, ("dt", "late"))
    return found.select(F.col("dt").cast("date").alias("dt"), F.col("late").cast("boolean").alias("late"), "received_at", "line")
