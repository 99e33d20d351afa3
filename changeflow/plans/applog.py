"""Application log collection: requests to ``/applog?param=...`` carry one log
value each; ``/test2`` echoes a name and an age. The jobs extract and check
parameters, archive the log lines by day, publish them to ``ods_base_log``,
and parse them for page, device and latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.images import is_json_object
from changeflow.functions.requests import has_param, int32_text, param, url_path, url_query
from changeflow.operators.ordered import previous_in_key, running_max_in_key
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read, write_table, write_text
from changeflow.sources.tables import read_table

DEFAULT_AGE = 20
SESSION_GAP_US = 30 * 60 * 1_000_000


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def request_parts(collected: DataFrame) -> DataFrame:
    return collected.select("received_at", "url", url_path(F.col("url")).alias("path"), url_query(F.col("url")).alias("query"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_parts(read_table(spark, data_dir, "log_requests"))


def extract_params(req: DataFrame) -> DataFrame:
    """``param`` (/applog), ``name`` and ``age`` (/test2, age defaults to 20) and ``error``."""
    q = F.col("query")
    is_applog, is_test2 = F.col("path") == "/applog", F.col("path") == "/test2"
    age_text = param(q, "age")
    age_given = age_text.isNotNull() & (age_text != "")
    age = F.when(is_test2, F.when(~age_given, F.lit(DEFAULT_AGE)).otherwise(int32_text(age_text)))
    error = (F.when(is_applog & ~has_param(q, "param"), F.lit("missing_param"))
              .when(is_test2 & ~has_param(q, "name"), F.lit("missing_name"))
              .when(is_test2 & age_given & int32_text(age_text).isNull(), F.lit("bad_age")))
    return req.select("received_at", "path",
                      F.when(is_applog, param(q, "param")).alias("param"),
                      F.when(is_test2, param(q, "name")).alias("name"),
                      age.alias("age"), error.alias("error"))


def request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_params(requests(spark, data_dir))


def test2_echo(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Accepted /test2 requests echoed as ``name:age``; rejections are counted by reason."""
    p = extract_params(requests(spark, data_dir)).where(F.col("path") == "/test2")
    write_table(p.where(F.col("error").isNotNull()).groupBy("error").agg(F.count(F.lit(1)).alias("requests")),
                rejects_dir or run_folder(spark, "test2_rejects"))
    ok = p.where(F.col("error").isNull())
    return ok.select("received_at", "name", "age",
                     F.concat(F.col("name"), F.lit(":"), F.col("age").cast("string")).alias("line"))


def param_lines(req: DataFrame) -> DataFrame:
    """``received_at, param`` of every /applog request that has a param, repeats kept."""
    r = req.where((F.col("path") == "/applog") & has_param(F.col("query"), "param"))
    return r.select("received_at", param(F.col("query"), "param").alias("param")).where(F.col("param").isNotNull())


def applog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return param_lines(requests(spark, data_dir))


def collect_rows(values: DataFrame) -> DataFrame:
    """One topic row per request and one archive row per line of its value."""
    topic = F.array(F.struct(F.lit("ods_base_log").alias("target"), F.lit(None).cast("date").alias("dt"),
                             F.col("param").alias("line")))
    archive = F.transform(F.split(F.col("param"), "\n"),
                          lambda l: F.struct(F.lit("archive").alias("target"), utc_date(F.col("received_at")).alias("dt"),
                                             l.alias("line")))
    return values.select("received_at", F.inline(F.concat(topic, archive))).select(
        "target", "dt", "received_at", "line")


def applog_collect(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive each log line by day and publish each value unchanged to ``ods_base_log``.

    The requests are decoded and written once; both outputs are taken from that
    table and replace what they held, so that a rerun after a failure leaves
    each holding the same requests once, whatever has arrived in between.
    """
    base = out_dir or run_folder(spark, "applog")
    rows = write_and_read(spark, collect_rows(applog_values(spark, data_dir)), f"{base}/collected")
    write_text(rows.where(F.col("target") == "archive").select("dt", "line"), f"{base}/archive", ["dt"])
    write_table(rows.where(F.col("target") == "ods_base_log").select(
        F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value"),
        F.lit("ods_base_log").alias("topic"), F.col("received_at").alias("timestamp")), f"{base}/ods_base_log")
    return rows


def daily_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw log lines in text files split by UTC day of arrival, read back."""
    rows = collect_rows(applog_values(spark, data_dir)).where(F.col("target") == "archive")
    path = out_dir or run_folder(spark, "applog_archive")
    write_text(rows.select("dt", "line"), path, ["dt"])
    back = spark.read.option("lineSep", "\n").text(path)
    return back.select(F.col("dt").cast("date").alias("dt"), F.col("value").alias("line"))


LOG_SCHEMA = ("common struct<mid:string,uid:string,ch:string,os:string>, "
              "page struct<page_id:string,during_time:string>, ts string, displays array<string>, err string")


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(applog_values(spark, data_dir))


def parse_lines(v: DataFrame) -> DataFrame:
    """Typed device, user, channel, page and client-time fields; non-objects are dirty."""
    obj = is_json_object(F.col("param"))
    j = F.when(obj, F.from_json(F.col("param"), LOG_SCHEMA))
    return v.select("received_at", (~obj).alias("dirty"), j.alias("j"), "param").select(
        "received_at", "dirty",
        F.col("j.common.mid").alias("mid"),
        F.col("j.common.uid").try_cast("bigint").alias("uid"),
        F.col("j.common.ch").alias("ch"), F.col("j.common.os").alias("os"),
        F.col("j.page.page_id").alias("page_id"),
        F.col("j.page.during_time").try_cast("bigint").alias("during_ms"),
        F.timestamp_millis(F.col("j.ts").try_cast("bigint")).alias("client_ts"),
        F.when(~F.col("dirty"), F.coalesce(F.size("j.displays"), F.lit(0))).cast("int").alias("displays"),
        F.when(~F.col("dirty"), F.col("j.err").isNotNull()).alias("has_error"),
        F.col("param"))


def fields_extract(spark: SparkSession, data_dir: str, dirty_dir: str | None = None) -> DataFrame:
    p = parsed_logs(spark, data_dir)
    write_table(p.where("dirty").select("received_at", "param"), dirty_dir or run_folder(spark, "applog_dirty"))
    return p.drop("param")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines and distinct devices per UTC day and page; non-JSON lines apart."""
    v = applog_values(spark, data_dir)
    obj = is_json_object(F.col("param"))
    j = F.from_json(F.col("param"), "common struct<mid:string>, page struct<page_id:string>")
    page = F.when(~obj, F.lit("not_json")).otherwise(F.coalesce(j["page"]["page_id"], F.lit("none")))
    rows = v.select(utc_date(F.col("received_at")).alias("dt"), page.alias("page_id"),
                    F.when(obj, j["common"]["mid"]).alias("mid"))
    return rows.groupBy("dt", "page_id").agg(F.count(F.lit(1)).alias("lines"),
                                             F.count_distinct("mid").alias("devices"))


def late_uploads(spark: SparkSession, data_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    """Lines that reached the collector more than ``threshold_s`` after the client time."""
    p = parsed_logs(spark, data_dir).where(~F.col("dirty") & F.col("client_ts").isNotNull())
    delay = ((F.unix_micros("received_at") - F.unix_micros("client_ts")) / 1e6).cast("double")
    return p.select("received_at", "mid", "client_ts", delay.alias("delay_s")).where(F.col("delay_s") > threshold_s)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, sessions of log lines split by more than 30 minutes of silence.

    A device's lines of one half hour always share a session, so they become one row before they are shuffled. These rows
    are written, as the per-device scans that mark session starts read them several times. The scans go day by day, so
    a very busy device is spread over many tasks. Lines without a device, dirty ones among them, count as none and go
    after the count: a filter before it would decode each line again.
    """
    at = F.unix_micros("received_at")
    halves = parsed_logs(spark, data_dir).groupBy("mid", (at - F.pmod(at, F.lit(SESSION_GAP_US))).alias("half")).agg(
        F.min(at).alias("t"), F.max(at).alias("last"), F.count("mid").alias("n")).where("n > 0").drop("half")
    halves = write_and_read(spark, halves, run_folder(spark, "sessions"))
    bucket = F.floor(F.col("t") / F.lit(86_400_000_000))
    prev = previous_in_key(halves, ["mid"], F.col("t"), ["last"], bucket)
    starts = prev.withColumn("_start", F.when(F.col("prev_last").isNull() | (F.col("t") - F.col("prev_last") > SESSION_GAP_US),
                                              F.col("t")))
    s = running_max_in_key(starts, ["mid"], F.col("t"), "_start", bucket, "session")
    g = s.groupBy("mid", "session").agg(F.max("last").alias("end"), F.sum("n").alias("lines"))
    return g.select("mid", F.timestamp_micros("session").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"), F.col("lines").cast("bigint"))


PURCHASE_PAGES = ("good_detail", "cart", "trade", "payment")


def purchase_funnel(spark: SparkSession, data_dir: str, pages: tuple[str, ...] = PURCHASE_PAGES) -> DataFrame:
    """Devices that get through ``pages`` in order on each UTC day, step by step, and their share of that day's devices.

    A device reaches a step with its first line on the step's page after it reached the step before. Each step is the
    earliest such time per device and day, which is partly found before the shuffle; no device's lines are gathered.
    """
    p = parsed_logs(spark, data_dir).where(~F.col("dirty") & F.col("mid").isNotNull())
    lines = write_and_read(spark, p.select(utc_date(F.col("received_at")).alias("dt"), "mid", "page_id", "received_at"),
                           run_folder(spark, "funnel"))
    seen = lines.groupBy("dt").agg(F.count_distinct("mid").alias("all"))
    reached, counts = None, None
    for step, page in enumerate(pages, 1):
        on_page = lines.where(F.col("page_id") == page)
        if reached is not None:
            on_page = on_page.join(reached, ["dt", "mid"]).where("received_at > reached_at")
        reached = write_and_read(spark, on_page.groupBy("dt", "mid").agg(F.min("received_at").alias("reached_at")),
                                 run_folder(spark, "funnel-step"))
        count = reached.groupBy("dt").agg(F.count(F.lit(1)).alias("devices")).withColumn("step", F.lit(step))
        counts = count if counts is None else counts.unionByName(count)
    steps = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(page).alias("page_id")) for n, page in enumerate(pages, 1)])
    grid = seen.select("dt", "all", F.inline(steps)).join(counts, ["dt", "step"], "left").fillna(0, ["devices"])
    return grid.select("dt", "step", "page_id", "devices", (F.col("devices") / F.col("all")).alias("share"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first seen on each UTC day that are active again ``day`` days later, and their share of that day's new ones.

    A device comes down to its set of active dates before the shuffle, so a busy device costs no more than a quiet one.
    """
    p = parsed_logs(spark, data_dir).where(~F.col("dirty") & F.col("mid").isNotNull())
    seen = p.groupBy("mid").agg(F.collect_set(utc_date(F.col("received_at"))).alias("dates"))
    days = seen.select(F.array_min("dates").alias("first_dt"), F.explode("dates").alias("dt"))
    counts = days.groupBy("first_dt", F.date_diff("dt", "first_dt").alias("day")).agg(F.count(F.lit(1)).alias("devices"))
    new = F.max("devices").over(Window.partitionBy("first_dt"))  # every device is active on its first day
    return counts.withColumn("share", F.col("devices") / new)
