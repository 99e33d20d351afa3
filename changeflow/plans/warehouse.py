"""Warehouse tables that join several sources: orders with their buyers and
channels, products with their displays and favourites, and the check of the
user table's copy against its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS, string_schema
from changeflow.functions.topics import topic_table
from changeflow.operators import changes as ch
from changeflow.operators.ordered import latest_as_of
from changeflow.operators.overlap import most_alike
from changeflow.plans.applog import applog_values, parsed_logs, utc_date
from changeflow.plans.cdc_feed import current_favourites, current_orders
from changeflow.plans.upsert_topic import decode_upserts, live_rows, merge_upserts
from changeflow.plans.user_info import utc_day
from changeflow.sources.changefeed import read_binlog, read_snapshot, snapshot_position
from changeflow.sources.topics import read_topic

BUYER_COLUMNS = ("login_name", "user_level", "gender", "birthday")
INT64_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and removals per user id, from the snapshot and every later change that carries its image."""
    snapshot = read_snapshot(spark, data_dir)
    position = snapshot_position(snapshot)
    return ch.records(ch.initial_load(snapshot, ch.with_images(read_binlog(spark, data_dir)), position, distinct=False))


def order_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders, each with its buyer as that user stood when the order was placed.

    A user's removal is a fact like any other, so an order placed after it finds no buyer.
    """
    orders = current_orders(ch.with_images(read_binlog(spark, data_dir))).select(
        "id", "user_id", "total_amount", "order_status", "province_id", "create_time",
        F.col("first_seq").alias("placed_seq"), F.col("user_id").cast("string").alias("buyer"),
        F.col("first_seq").alias("at"))
    users = user_records(spark, data_dir).select(
        F.col("id").alias("buyer"), F.col("seq").alias("at"),
        F.struct("seq", "tie", F.col("row").isNotNull().alias("present"),
                 *[F.col("row")[c].alias(c) for c in BUYER_COLUMNS]).alias("fact"))
    found = latest_as_of(orders, users, "buyer", "at", ch.seq_bucket, "user")
    return found.select("id", "user_id", "total_amount", "order_status", "province_id", "create_time", "placed_seq",
                        F.when(F.col("user.present"), F.col("user.seq")).alias("user_seq"),
                        *[F.col("user")[c].alias(c) for c in BUYER_COLUMNS])


def order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders, each with the channel of its buyer's last logged visit up to the order's creation."""
    orders = current_orders(ch.with_images(read_binlog(spark, data_dir))).select(
        "id", "user_id", "total_amount", "create_time", F.col("user_id").alias("uid"), F.col("create_time").alias("at"))
    logs = parsed_logs(spark, data_dir).where(F.col("uid").isNotNull() & F.col("client_ts").isNotNull()
                                              & F.col("ch").isNotNull())
    visits = logs.groupBy("uid", F.col("client_ts").alias("at")).agg(F.min("ch").alias("ch")).select(
        "uid", "at", F.struct("at", "ch").alias("fact"))

    def hour(at: Column) -> Column:
        return F.floor(F.unix_micros(at) / F.lit(3_600_000_000))

    found = latest_as_of(orders, visits, "uid", "at", hour, "visit")
    return found.select("id", "user_id", "total_amount", "create_time", F.col("visit.ch").alias("ch"),
                        F.col("visit.at").alias("visited_at"))


def displayed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dt, sku_id, mid`` per displayed element whose item is a whole 64-bit number, repeats kept."""
    log = applog_values(spark, data_dir).select(utc_date(F.col("received_at")).alias("dt"),
                                                F.try_parse_json("param").alias("log"))
    shown = log.select("dt", F.try_variant_get("log", "$.common.mid", "string").alias("mid"),
                       F.explode(F.try_variant_get("log", "$.displays", "array<variant>")).alias("shown"))
    item = F.try_variant_get("shown", "$.item", "variant")
    return shown.where(F.schema_of_variant(item).isin(*INT64_TYPES)).select(
        "dt", F.try_variant_get("shown", "$.item", "bigint").alias("sku_id"), "mid")


def new_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dt, sku_id, user_id`` per favourite added, whatever became of it later."""
    added = read_binlog(spark, data_dir).where((topic_table("topic") == "favor_info") & (F.col("op") == "c"))
    image = F.from_json("after", string_schema(["sku_id", "user_id"]))
    one = added.groupBy("seq").agg(F.min_by(F.struct("ts_ms", image.alias("image")), F.col("arrived_at")).alias("e"))
    return one.select(utc_day(F.col("e.ts_ms")).alias("dt"), F.col("e.image.sku_id").try_cast("bigint").alias("sku_id"),
                      F.col("e.image.user_id").try_cast("bigint").alias("user_id")).where(F.col("sku_id").isNotNull())


def product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays, displaying devices, new favourites and their users per UTC day and product."""
    day = ["dt", "sku_id"]
    shown = displayed_products(spark, data_dir).groupBy(*day).agg(
        F.count(F.lit(1)).alias("displays"), F.count_distinct("mid").alias("devices"))
    liked = new_favourites(spark, data_dir).groupBy(*day).agg(
        F.count(F.lit(1)).alias("favours"), F.count_distinct("user_id").alias("users"))
    return shown.join(liked, day, "full").na.fill(0, ["displays", "devices", "favours", "users"])


def products_also_favoured(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` others whose fans overlap most with its own, from the current favourites."""
    liked = current_favourites(ch.with_images(read_binlog(spark, data_dir)))
    alike = most_alike(liked.select(F.col("user_id").alias("follower"), F.col("sku_id").alias("item")), k)
    return alike.select(F.col("item").alias("sku_id"), "rank", F.col("other").alias("other_sku_id"), F.col("shared").alias("shared_users"), "score")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current user with the number, worth and latest time of their orders, their favourite products, and the
    days, devices and latest time of their use of the app.

    Orders, favourites and log lines come down to a row per user before they meet the users, so that a busy user
    costs the join no more than a quiet one.
    """
    binlog = ch.with_images(read_binlog(spark, data_dir))
    orders = current_orders(binlog).groupBy(F.col("user_id").cast("string").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"), F.max("create_time").alias("last_order_at"))
    liked = current_favourites(binlog).groupBy(F.col("user_id").cast("string").alias("id")).agg(
        F.count_distinct("sku_id").alias("favourites"))
    lines = parsed_logs(spark, data_dir).where("uid is not null")
    days = lines.groupBy("uid", utc_date(F.col("received_at")).alias("dt"), "mid").agg(F.max("received_at").alias("at"))
    used = days.groupBy(F.col("uid").cast("string").alias("id")).agg(
        F.count_distinct("dt").alias("active_days"), F.count_distinct("mid").alias("devices"), F.max("at").alias("last_seen_at"))
    users = ch.latest_rows(user_records(spark, data_dir), ("id", "login_name", "user_level"))
    wide = users.join(orders, "id", "left").join(liked, "id", "left").join(used, "id", "left")
    return wide.withColumn("amount", F.coalesce("amount", F.lit(0)).cast("decimal(28,2)")).fillna(
        0, ["orders", "favourites", "active_days", "devices"])


def user_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that the source and its warehouse copy don't hold alike, with the columns that differ."""
    row = F.struct(*USER_INFO_COLUMNS)
    source = ch.latest_rows(user_records(spark, data_dir)).select("id", row.alias("source"))
    copy = live_rows(merge_upserts(None, decode_upserts(read_topic(spark, data_dir, "ods_user_info"))))
    both = source.join(copy.select("id", row.alias("copy")), "id", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("source")[c].eqNullSafe(F.col("copy")[c]), F.lit(c)) for c in USER_INFO_COLUMNS]))
    finding = (F.when(F.col("copy").isNull(), F.lit("missing_in_warehouse"))
                .when(F.col("source").isNull(), F.lit("missing_in_source"))
                .when(F.size(differing) > 0, F.lit("different")))
    return both.select("id", finding.alias("finding"), differing.alias("differing")).where(
        F.col("finding").isNotNull()).withColumn(
        "differing", F.when(F.col("finding") == "different", F.col("differing")))
