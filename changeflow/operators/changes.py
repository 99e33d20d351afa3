"""Change frames of a keyed table: snapshot reads, binlog changes and records.

A change frame has ``database, table, op, seq`` and the row images ``before``
and ``after``. ``op`` is 'r' (snapshot read), 'c', 'u' or 'd'. ``seq`` orders
changes; every snapshot row carries the position the snapshot is consistent
with, and the change stream continues strictly after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.images import (USER_INFO_COLUMNS, image_map, image_struct,
                                         is_json_null, is_json_object)
from changeflow.functions.topics import full_match, topic_database, topic_table
from changeflow.sources.changefeed import distinct_events

# Width of one ordering bucket in seq units for per-key scans (see operators.ordered).
SEQ_BUCKET_BITS = 32


def seq_bucket(seq: Column | str = "seq") -> Column:
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.shiftright(c, SEQ_BUCKET_BITS)


def filter_tables(binlog: DataFrame, databases: list[str], tables: list[str]) -> DataFrame:
    """Keep changes whose database matches a database pattern and whose
    ``database.table`` matches a table pattern (whole-name regular expressions)."""
    db = topic_database("topic")
    qualified = F.concat_ws(".", db, topic_table("topic"))
    return binlog.where(db.isNotNull() & full_match(db, databases) & full_match(qualified, tables))


def with_images(binlog: DataFrame) -> DataFrame:
    """Changes that carry the image they need: before for a delete, after for any other."""
    return binlog.where(is_json_object(F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))))


def table_events(binlog: DataFrame, database: str | None, table: str,
                 after_seq: int | None = None, distinct: bool = True) -> DataFrame:
    """Distinct-seq events of one table (``database`` None matches any), after ``after_seq``.

    With ``distinct`` False copies are kept (no shuffle); callers that keep the
    last record per key pick one copy themselves through the arrival tie-break.
    """
    cond = topic_table("topic") == F.lit(table)
    if database is not None:
        cond = cond & (topic_database("topic") == F.lit(database))
    ev = binlog.where(cond)
    if after_seq is not None:
        ev = ev.where(F.col("seq") > F.lit(after_seq))
    if not distinct:
        return ev.select("seq", "topic", "op", "ts_ms", "before", "after",
                         F.col("arrived_at").alias("first_arrival"), F.lit(1).cast("bigint").alias("copies"))
    return distinct_events(ev)


def shape_images(events: DataFrame, columns=USER_INFO_COLUMNS) -> DataFrame:
    """Replace JSON ``before``/``after`` text with structs of the declared string columns."""
    return (events.withColumn("before", image_struct("before", columns))
                  .withColumn("after", image_struct("after", columns)))


def user_info_changes(binlog: DataFrame, after_seq: int | None,
                      database: str = "shopdb", table: str = "user_info", distinct: bool = True) -> DataFrame:
    """``user_info`` changes after ``after_seq`` with struct images (one per seq unless ``distinct`` is False)."""
    ev = table_events(binlog, database, table, after_seq, distinct)
    return shape_images(ev).select("seq", "op", "ts_ms", "first_arrival", "before", "after")


def snapshot_changes(snapshot: DataFrame, columns=USER_INFO_COLUMNS) -> DataFrame:
    """Snapshot rows as reads at the snapshot position."""
    return snapshot.select(
        F.col("snapshot_seq").alias("seq"), F.lit("r").alias("op"),
        F.lit(None).cast("bigint").alias("ts_ms"), F.lit(None).cast("timestamp").alias("first_arrival"),
        F.lit(None).cast(image_struct_type(columns)).alias("before"),
        F.struct(*[F.col(c) for c in columns]).alias("after"))


def image_struct_type(columns=USER_INFO_COLUMNS) -> str:
    return "struct<" + ",".join(f"`{c}`:string" for c in columns) + ">"


def initial_load(snapshot: DataFrame, binlog: DataFrame, position: int | None,
                 distinct: bool = True) -> DataFrame:
    """Snapshot reads followed by every later change of ``shopdb.user_info``."""
    return snapshot_changes(snapshot).unionByName(user_info_changes(binlog, position, distinct=distinct))


def as_change_frame(changes: DataFrame, database: str = "shopdb", table: str = "user_info",
                    with_id: bool = True) -> DataFrame:
    """Public change-frame shape: maps for images, database/table literals, and ``id``."""
    cols = [F.lit(database).alias("database"), F.lit(table).alias("table"), "op", "seq"]
    if with_id:
        cols.append(F.coalesce(F.col("after.id"), F.col("before.id")).alias("id"))
    cols += [image_map("before").alias("before"), image_map("after").alias("after")]
    return changes.select(*cols)


def records(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-id records of a change frame: ``(id, seq, ts_ms, op, row, tie, before)``.

    A read, insert or update writes its after image under its after id (``row``
    set); a delete, or an update that moves the row to another id, removes the
    before id (``row`` null). ``tie`` orders copies: earliest arrival first.
    One pass: each change yields one or two records through ``inline``. The columns ``keep`` are put before them.
    """
    row_type = changes.schema["after"].dataType
    tie = -F.coalesce(F.unix_micros("first_arrival"), F.lit(0))
    op, before_id, after_id = F.col("op"), F.col("before.id"), F.col("after.id")
    write = F.when(op.isin("r", "c", "u") & after_id.isNotNull(), F.struct(
        after_id.alias("id"), F.col("seq"), F.col("ts_ms"), op.alias("op"),
        F.col("after").alias("row"), tie.alias("tie"), F.col("before").alias("before")))
    moved = (op == "u") & before_id.isNotNull() & ~before_id.eqNullSafe(after_id)
    remove = F.when(((op == "d") & before_id.isNotNull()) | moved, F.struct(
        before_id.alias("id"), F.col("seq"), F.col("ts_ms"), op.alias("op"),
        F.lit(None).cast(row_type).alias("row"), tie.alias("tie"), F.col("before").alias("before")))
    both = F.filter(F.array(write, remove), lambda r: r.isNotNull())
    return changes.select(*keep, F.inline(both))


def latest_rows(recs: DataFrame, columns=USER_INFO_COLUMNS) -> DataFrame:
    """Last record per id wins; ids whose last record removes them are dropped.

    ``max_by`` aggregates partially before the shuffle, so a hot id collapses
    to one row per map task instead of sending all its records to one reducer.
    """
    last = recs.groupBy("id").agg(F.max_by(F.col("row"), F.struct("seq", "tie")).alias("row"))
    return last.where(F.col("row").isNotNull()).select(*[F.col(f"row.{c}").alias(c) for c in columns])


def image_status(text: Column | str) -> tuple[Column, Column]:
    """(present, bad): an image is present unless null or JSON null; bad if present and not an object."""
    c = F.col(text) if isinstance(text, str) else text
    present = c.isNotNull() & ~is_json_null(c)
    return present, present & ~is_json_object(c)
