"""Jobs over the whole change feed: filtering, JSON renderings, routing,
quarantine and ingest monitoring. Every table of the feed passes through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.images import is_json_object, string_schema
from changeflow.functions.json import object_variant, object_without_nulls
from changeflow.functions.topics import topic_database, topic_is_valid, topic_table
from changeflow.operators import changes as ch
from changeflow.session import run_folder, take_repeated_fields
from changeflow.sinks.files import write_and_read, write_table
from changeflow.sources.changefeed import distinct_events, read_binlog

DEFAULT_TOPIC = "persistent://public/default/default_topic"
OP_TYPES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}


def table_filter(spark: SparkSession, data_dir: str, databases: list[str] | None = None,
                 tables: list[str] | None = None) -> DataFrame:
    """Changes of the listed databases and ``database.table`` names (whole-name regexes)."""
    databases = databases if databases is not None else ["shopdb"]
    tables = tables if tables is not None else [r"shopdb\.(user_info|order_info)"]
    return ch.filter_tables(read_binlog(spark, data_dir), databases, tables).select(
        "seq", "topic", "op", "ts_ms", "before", "after", "arrived_at")


def op_type(op) -> F.Column:
    expr = F.lit(None).cast("string")
    for k, v in OP_TYPES.items():
        expr = F.when(op == k, F.lit(v)).otherwise(expr)
    return F.lower(expr)


def flat_json(events: DataFrame) -> DataFrame:
    """Five-key flat JSON per change: database, table, data, before-data, type.

    Images stay nested objects with their JSON types; null fields are left
    out; a missing image is ``{}``. Expects ``database`` and ``table`` columns.
    """
    take_repeated_fields(events.sparkSession)
    value = F.to_json(F.struct(
        F.col("database").alias("database"), F.col("table").alias("table"),
        object_without_nulls(F.col("after")).alias("data"),
        object_without_nulls(F.col("before")).alias("before-data"),
        op_type(F.col("op")).alias("type")))
    return events.withColumn("value", value)


def flat_json_feed(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every distinct change of any table as flat JSON; bad topics go to a quarantine."""
    ev = distinct_events(read_binlog(spark, data_dir))
    bad = ev.where(~topic_is_valid("topic")).select("seq", "topic", "op", "ts_ms", "before", "after",
                                                     F.lit("bad_topic").alias("reason"))
    write_table(bad, quarantine_dir or run_folder(spark, "flat_json_quarantine"))
    good = ev.where(topic_is_valid("topic")).withColumn("database", topic_database("topic")) \
             .withColumn("table", topic_table("topic"))
    return flat_json(good).select("seq", "value")


def debezium_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change as an envelope: before, after, source{db, table, ts_ms}, op, ts_ms."""
    take_repeated_fields(spark)
    ev = distinct_events(read_binlog(spark, data_dir)).where(topic_is_valid("topic"))
    value = F.to_json(F.struct(
        object_variant(F.col("before")).alias("before"),
        object_variant(F.col("after")).alias("after"),
        F.struct(topic_database("topic").alias("db"), topic_table("topic").alias("table"),
                 F.col("ts_ms").alias("ts_ms")).alias("source"),
        F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms")), {"ignoreNullFields": "false"})
    return ev.select("seq", value.alias("value"))


def topic_route(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                default_topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Route each change to ``ods_<table>`` (default topic for bad names), all through one sink.

    One write partitioned by topic commits every topic's messages together.
    """
    ev = distinct_events(read_binlog(spark, data_dir))
    valid = topic_is_valid("topic")
    ev = ev.withColumn("database", topic_database("topic")).withColumn("table", topic_table("topic"))
    routed = flat_json(ev).select(
        "seq",
        F.when(valid, F.concat(F.lit("ods_"), F.col("table"))).otherwise(F.lit(default_topic)).alias("topic"),
        F.when(valid, F.col("value")).otherwise(F.col("after")).alias("value"))
    path = out_dir or run_folder(spark, "routed_topics")
    back = write_and_read(spark, routed.withColumn("_topic", F.col("topic")), path, ["_topic"])
    return back.select("seq", "topic", "value")


def quarantine_reason(topic="topic", op="op", before="before", after="after") -> F.Column:
    """First failing check of a raw change, or null for a decodable one."""
    b_present, b_bad = ch.image_status(before)
    a_present, a_bad = ch.image_status(after)
    o = F.col(op)
    missing = ((o.isin("c", "r") & ~a_present) | ((o == "d") & ~b_present)
               | ((o == "u") & ~(a_present & b_present)))
    return (F.when(~topic_is_valid(topic), F.lit("bad_topic"))
             .when(~F.coalesce(o.isin("c", "u", "d", "r"), F.lit(False)), F.lit("bad_op"))
             .when(b_bad | a_bad, F.lit("bad_image"))
             .when(missing, F.lit("missing_image")))


def poison_quarantine(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Classify every row; write the undecodable ones with their raw columns and reason."""
    raw = read_binlog(spark, data_dir).withColumn("reason", quarantine_reason())
    write_table(raw.where(F.col("reason").isNotNull()), quarantine_dir or run_folder(spark, "cdc_quarantine"))
    return raw.select("seq", "topic", F.col("reason").isNull().alias("good"), "reason")


def hour_of_ms(ms) -> F.Column:
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3600000)))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes and delivered rows per database, table, operation and commit hour.

    Two aggregation levels, both partial before their shuffles: per seq, then per group.
    """
    b = read_binlog(spark, data_dir).where(topic_is_valid("topic"))
    keys = [topic_database("topic").alias("database"), topic_table("topic").alias("table"),
            F.col("op"), hour_of_ms(F.col("ts_ms")).alias("hour")]
    per_seq = b.groupBy(*keys, "seq").agg(F.count(F.lit(1)).alias("n"))
    return per_seq.groupBy("database", "table", "op", "hour").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("n").alias("rows"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seqs delivered more than once: copies, distinct arrivals, content agreement, spread."""
    b = read_binlog(spark, data_dir)
    content = F.struct("topic", "op", "ts_ms", "before", "after")
    g = b.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("arrived_at").alias("distinct_arrivals"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"),
        ((F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("arrived_at"))) / 1e6).alias("max_delay_s"))
    return g.where(F.col("copies") > 1).select(
        "seq", "copies", "distinct_arrivals", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
        F.col("max_delay_s").cast("double").alias("max_delay_s"))


def keyed_table_state(binlog: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Last event per id of one table (delete removes); images as string structs, ``first_seq`` of the id beside them.

    Copies need no separate pass: the last-event rule picks one deterministically.
    """
    ev = binlog.where(topic_table("topic") == F.lit(table))
    schema = string_schema(["id", *columns])
    after = F.when(is_json_object(F.col("after")), F.from_json("after", schema))
    before = F.when(is_json_object(F.col("before")), F.from_json("before", schema))
    key = F.when(F.col("op") == "d", before["id"]).otherwise(after["id"])
    recs = ev.select(key.alias("key"), "seq", (-F.unix_micros("arrived_at")).alias("tie"),
                     F.col("op"), after.alias("after")).where(F.col("key").isNotNull())
    last = recs.groupBy("key").agg(F.max_by(F.struct("op", "after"), F.struct("seq", "tie")).alias("e"),
                                   F.min("seq").alias("first_seq"))
    return last.where((F.col("e.op") != "d") & F.col("e.after").isNotNull()).select(
        F.col("key").alias("id_text"), "first_seq", "e.after.*")


def current_orders(binlog: DataFrame) -> DataFrame:
    """Current order table with typed columns, and the ``first_seq`` that names each order."""
    s = keyed_table_state(binlog, "order_info",
                          ["user_id", "total_amount", "order_status", "province_id", "create_time", "operate_time"])
    return s.select(
        "first_seq",
        F.col("id_text").try_cast("bigint").alias("id"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("total_amount").try_cast("decimal(18,2)").alias("total_amount"),
        F.col("order_status"),
        F.col("province_id").try_cast("bigint").alias("province_id"),
        F.timestamp_millis(F.col("create_time").try_cast("bigint")).alias("create_time"),
        F.timestamp_millis(F.col("operate_time").try_cast("bigint")).alias("operate_time"))


def order_info_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order table; amounts as decimal(18,2), epoch-ms times as timestamps."""
    return current_orders(read_binlog(spark, data_dir)).drop("first_seq")


def favor_info_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_favourites(read_binlog(spark, data_dir))


def current_favourites(binlog: DataFrame) -> DataFrame:
    """Current favourites: inserted favourites that no later delete removed."""
    s = keyed_table_state(binlog, "favor_info", ["user_id", "sku_id", "is_cancel", "create_time"])
    return s.select(
        F.col("id_text").try_cast("bigint").alias("id"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("sku_id").try_cast("bigint").alias("sku_id"),
        F.col("is_cancel"),
        F.timestamp_millis(F.col("create_time").try_cast("bigint")).alias("create_time"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and top-level image field: first and last seq seen, events, and share."""
    ev = distinct_events(read_binlog(spark, data_dir), ("topic", "op", "before", "after")) \
        .where(topic_is_valid("topic"))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    fields = F.coalesce(F.json_object_keys(image), F.array().cast("array<string>"))
    # A null field marks the event itself, so one pass also counts events per table.
    marked = F.array_union(fields, F.array(F.lit(None).cast("string")))
    ex = ev.select(topic_table("topic").alias("table"), "seq", F.explode(marked).alias("field"))
    agg = ex.groupBy("table", "field").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                           F.count(F.lit(1)).alias("events"))
    total = F.max(F.when(F.col("field").isNull(), F.col("events"))).over(Window.partitionBy("table"))
    return agg.withColumn("share", (F.col("events") / total).cast("double")).where(F.col("field").isNotNull())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (from, to) order status pairs over distinct order updates."""
    b = read_binlog(spark, data_dir).where((topic_table("topic") == "order_info") & (F.col("op") == "u"))
    schema = string_schema(["order_status"])
    frm = F.when(is_json_object(F.col("before")), F.from_json("before", schema)["order_status"])
    to = F.when(is_json_object(F.col("after")), F.from_json("after", schema)["order_status"])
    per_seq = b.groupBy("seq").agg(F.min(F.struct(frm.alias("f"), to.alias("t"))).alias("p"))
    return per_seq.groupBy(F.col("p.f").alias("from_status"), F.col("p.t").alias("to_status")) \
                  .agg(F.count(F.lit(1)).alias("transitions"))
