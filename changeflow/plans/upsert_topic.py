"""Jobs over the upsert topic ``ods_user_info``: decoding, change log, retract
stream and the warehouse copy. A message's key is the user id; a null or empty
value deletes the key; a key always stays in one partition, so offsets order
each key's messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import (USER_INFO_COLUMNS, image_map, image_struct, is_json_object,
                                         printed_values, row_json, rows_equal)
from changeflow.operators.ordered import previous_in_key
from changeflow.session import run_folder
from changeflow.sinks.buckets import merge_buckets
from changeflow.sinks.console import print_lines
from changeflow.sinks.files import write_and_read
from changeflow.sources.topics import distinct_messages, read_topic

OFFSET_BUCKET_BITS = 16


def offset_bucket(offset: Column | str = "offset") -> Column:
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.shiftright(c, OFFSET_BUCKET_BITS)


def decode_upserts(messages: DataFrame) -> DataFrame:
    """``id, partition, offset, timestamp, deleted, bad, row`` per distinct message."""
    m = distinct_messages(messages)
    text = F.col("value").cast("string")
    deleted = F.col("value").isNull() | (F.octet_length("value") == 0)
    bad = ~deleted & ~is_json_object(text)
    return m.select(F.col("key").cast("string").alias("id"), "partition", "offset", "timestamp",
                    deleted.alias("deleted"), bad.alias("bad"),
                    F.when(~deleted & ~bad, image_struct(text)).alias("row"))


def upsert_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded upsert messages with the row as a map of the 14 columns."""
    d = decode_upserts(read_topic(spark, data_dir, "ods_user_info"))
    return d.select("id", "partition", "offset", "deleted", "bad", image_map("row").alias("row"))


def with_stored_row(decoded: DataFrame) -> DataFrame:
    """Adds ``stored``: the key's row before each message (null when none or deleted)."""
    good = decoded.where(~F.col("bad") & F.col("id").isNotNull())
    prev = previous_in_key(good, ["id"], F.col("offset"), ["row"], offset_bucket("offset"))
    return prev.withColumnRenamed("prev_row", "stored")


def changelog(decoded: DataFrame) -> DataFrame:
    """Upserts restored to inserts, updates and deletes with before and after rows."""
    s = with_stored_row(decoded)
    row, stored = F.col("row"), F.col("stored")
    op = (F.when(~F.col("deleted") & stored.isNull(), F.lit("c"))
           .when(~F.col("deleted") & ~rows_equal(row, stored), F.lit("u"))
           .when(F.col("deleted") & stored.isNotNull(), F.lit("d")))
    out = s.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(F.col("id").alias("key"), "offset", "op", "partition",
                      F.when(F.col("op") != "c", row_json(stored)).alias("before"),
                      F.when(F.col("op") != "d", row_json(row)).alias("after"))


def upsert_to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    c = changelog(decode_upserts(read_topic(spark, data_dir, "ods_user_info")))
    return c.select("key", "offset", "op", "before", "after")


def retract_lines(decoded: DataFrame) -> DataFrame:
    """Retract stream lines: ``(true,+I[...])``, ``(false,-U[...])`` then ``(true,+U[...])``, ``(false,-D[...])``."""
    s = with_stored_row(decoded)
    row, stored = F.col("row"), F.col("stored")

    def line(add: bool, kind: str, img: Column) -> Column:
        text = F.concat(F.lit(f"({'true' if add else 'false'},{kind}["), printed_values(img), F.lit("])"))
        return F.struct(F.lit(kind).alias("row_kind"), F.lit(add).alias("is_add"), text.alias("line"),
                        img.alias("img"))

    lines = (F.when(~F.col("deleted") & stored.isNull(), F.array(line(True, "+I", row)))
              .when(~F.col("deleted") & ~rows_equal(row, stored),
                    F.array(line(False, "-U", stored), line(True, "+U", row)))
              .when(F.col("deleted") & stored.isNotNull(), F.array(line(False, "-D", stored))))
    return s.select("partition", "offset", F.col("id"), F.inline(lines))


def retract_print(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Print every line of the retract stream, each key's lines in order, and return them."""
    r = retract_lines(decode_upserts(read_topic(spark, data_dir, "ods_user_info"))).select(
        "partition", "offset", "row_kind", "is_add", "id", "line")
    order = ["partition", "offset", "is_add"]
    lines = write_and_read(spark, r.repartitionByRange(*order).sortWithinPartitions(*order),
                           out_dir or run_folder(spark, "retract_lines"))
    print_lines(lines.select("line"))
    return lines


def retract_net_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds minus retracts per (id, row); a consistent stream leaves exactly one row per live id."""
    r = retract_lines(decode_upserts(read_topic(spark, data_dir, "ods_user_info")))
    signed = r.select("id", row_json(F.col("img")).alias("row"),
                      F.when(F.col("is_add"), 1).otherwise(-1).cast("bigint").alias("d"))
    net = signed.groupBy("id", "row").agg(F.sum("d").alias("net"))
    return net.where(F.col("net") != 0)


def latest_upserts(upserts: DataFrame) -> DataFrame:
    """One row per key: what its message with the largest offset says."""
    last = upserts.groupBy("key").agg(F.max_by(F.struct("deleted", "row"), F.col("offset")).alias("w"),
                                      F.max("offset").alias("offset"))
    return last.select("key", "offset", F.col("w.deleted").alias("deleted"), F.col("w.row").alias("row"))


def merge_upserts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge decoded upserts into a stored keyed table that remembers deletes.

    The stored table keeps every key's latest ``offset`` and a ``deleted``
    flag, so a replayed batch, or an older message arriving after a tombstone,
    cannot bring a key back. Merging the same batch twice gives the same table.
    """
    cols = [F.col("row")[c].alias(c) for c in USER_INFO_COLUMNS]
    b = batch.where(~F.col("bad") & F.col("id").isNotNull()).select(
        F.col("id").alias("key"), "offset", "deleted", F.struct(*cols).alias("row"))
    return latest_upserts(b if stored is None else stored.unionByName(b))


def live_rows(table: DataFrame) -> DataFrame:
    """The visible warehouse table: rows of keys whose latest message is not a delete."""
    return table.where(~F.col("deleted")).select(
        F.col("key").alias("id"), *[F.col("row")[c].alias(c) for c in USER_INFO_COLUMNS if c != "id"])


def apply_upserts(spark: SparkSession, messages: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of upsert messages into the table stored at ``table_dir``; returns its live rows.

    Only the buckets of keys that the batch names are rewritten.
    """
    return live_rows(merge_buckets(spark, table_dir, merge_upserts(None, decode_upserts(messages)), "key", latest_upserts))


def warehouse_apply(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep a warehouse copy of the user table current from the upsert topic."""
    return apply_upserts(spark, read_topic(spark, data_dir, "ods_user_info"), table_dir or run_folder(spark, "warehouse_user_info"))
