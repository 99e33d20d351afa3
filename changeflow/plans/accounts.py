"""Accounts as persons: which belong together, and what must be forgotten once they are deleted."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import image_struct
from changeflow.functions.topics import topic_database, topic_table
from changeflow.operators import changes as ch
from changeflow.operators.components import components
from changeflow.plans.user_info import rename_chains
from changeflow.session import run_folder, take_repeated_fields
from changeflow.sinks.files import write_and_read
from changeflow.sources.changefeed import read_binlog, read_snapshot, snapshot_position

PHONE_DIGITS = 11


def contacts(versions: DataFrame) -> DataFrame:
    """Distinct ``id, contact`` of account rows: the last digits of phone numbers, and e-mail addresses in lower case."""
    digits = F.regexp_replace("row.phone_num", "[^0-9]", "")
    email = F.translate(F.btrim("row.email", F.lit(" \t")), ascii_uppercase, ascii_lowercase)
    both = F.array(F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))),
                   F.when(email != "", F.concat(F.lit("email "), email)))
    return versions.select("id", F.explode(F.array_compact(both)).alias("contact")).distinct()


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, deleted ones included, that ever shared a phone number or e-mail address, directly or through others.

    Each account is linked to the smallest one with the same contact, not to all, so a number that very many accounts
    share costs one link for each.
    """
    snapshot = read_snapshot(spark, data_dir)
    changes = ch.initial_load(snapshot, ch.with_images(read_binlog(spark, data_dir)), snapshot_position(snapshot))
    folder = run_folder(spark, "accounts")
    known = write_and_read(spark, contacts(ch.records(changes).where("row is not null")), f"{folder}/contacts")
    first = write_and_read(spark, known.groupBy("contact").agg(F.min("id").alias("first")), f"{folder}/first")
    links = known.join(first, "contact").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = components(spark, links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group_id"), "accounts")


def image_id(image: str) -> Column:
    return image_struct(image, ("id",))["id"]


def erased_ids(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """Ids whose last change deletes them, and former ids of such users."""
    ids = changes.select("seq", "arrived_at", "op", image_id("before").alias("old"), image_id("after").alias("new"))
    named = ids.select("*", F.explode(F.array_distinct(F.array_compact(F.array("old", "new")))).alias("id"))
    moved = (F.col("op") == "u") & (F.col("id") == F.col("old")) & (F.col("old") != F.col("new"))
    end = F.when(F.col("op") == "d", "deleted").when(moved, "moved")
    order = F.struct("seq", -F.unix_micros("arrived_at"))
    last = write_and_read(spark, named.groupBy("id").agg(F.max_by(end, order).alias("end")).where("end is not null"),
                          run_folder(spark, "last-changes"))
    deleted = last.where("end = 'deleted'").select("id")
    chains = rename_chains(spark, ch.shape_images(ch.table_events(changes, "shopdb", "user_info")))
    former = chains.join(deleted.withColumnRenamed("id", "final_id"), "final_id").select(F.col("old_id").alias("id"))
    return deleted.unionByName(former.join(last.where("end = 'moved'").select("id"), "id"))


def look_ups(named: DataFrame, gone: DataFrame) -> DataFrame:
    """Which side of a change is erased, by the ids ``from_id`` and ``to_id`` that it names; they differ only for moved users."""
    def side(name: str) -> DataFrame:
        return gone.select(F.col("id").alias(f"{name}_id"), F.lit(True).alias(f"{name}_gone"))

    moves = named.where("moves").select(image_id("before").alias("from_id"), image_id("after").alias("to_id")).distinct()
    moved = moves.join(side("from"), "from_id", "left").join(side("to"), "to_id", "left").where("from_gone or to_gone")
    return side("from").withColumns({"to_id": F.col("from_id"), "to_gone": F.col("from_gone")}).unionByName(moved)


def erase_deleted_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The change history with the images of deleted users cut down to their id, written as a table; no row is lost.

    Erased ids are found in a small table of the ids that changes name, so whole images are read only to clean them. Each
    change of a user is looked up once, and rows of other tables not at all. Cleaning the result again changes nothing.
    """
    take_repeated_fields(spark)
    binlog = read_binlog(spark, data_dir)
    columns = ["seq", "topic", "op", "ts_ms", "before", "after", "arrived_at"]
    ours = F.coalesce((topic_database("topic") == "shopdb") & (topic_table("topic") == "user_info"), F.lit(False))
    folder = run_folder(spark, "history")
    users = binlog.where(ours).select(*columns)
    ids = users.withColumns({image: image_struct(image, ("id",)) for image in ("before", "after")})
    ids = ids.withColumns({"before": F.to_json("before"), "after": F.to_json("after"),
                           "moves": F.coalesce(F.col("before.id") != F.col("after.id"), F.lit(False))})
    named = ch.with_images(write_and_read(spark, ids, f"{folder}/named", ["moves"]))
    gone = write_and_read(spark, erased_ids(spark, named), f"{folder}/erased")
    found = write_and_read(spark, look_ups(named, gone), f"{folder}/look-ups")

    def bare(image: str, erased: Column) -> Column:
        only_id = F.to_json(F.struct(F.try_variant_get(F.try_parse_json(image), "$.id", "variant").alias("id")))
        return F.when(erased, only_id).otherwise(F.col(image)).alias(image)

    rows = users.withColumns({"old": image_id("before"), "new": image_id("after")})
    rows = rows.withColumns({"from_id": F.coalesce("old", "new"), "to_id": F.coalesce("new", "old")})
    cleaned = rows.join(found, ["from_id", "to_id"], "left").withColumns({
        "before": bare("before", F.col("from_gone") & F.col("old").isNotNull()),
        "after": bare("after", F.col("to_gone") & F.col("new").isNotNull())}).select(*columns)
    return write_and_read(spark, cleaned.unionByName(binlog.where(~ours).select(*columns)), out_dir or f"{folder}/cleaned")
