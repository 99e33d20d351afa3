"""Copies of the user table: loaded in parallel from ranges read at different positions, and copies of some users only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.images import row_json
from changeflow.operators import changes as ch
from changeflow.operators.ordered import previous_in_key
from changeflow.operators.sizing import global_row_number
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read
from changeflow.sources.changefeed import read_binlog, read_snapshot, snapshot_position


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and removals per user id, one change per seq, from the snapshot and later changes that carry their image."""
    snapshot = read_snapshot(spark, data_dir)
    position = snapshot_position(snapshot)
    return ch.records(ch.initial_load(snapshot, ch.with_images(read_binlog(spark, data_dir)), position))


def rows_at(spark: SparkSession, values: DataFrame, numbers: list[int]) -> dict[int, object]:
    """The values with these numbers (from 1) in the order of the single column of ``values``."""
    name = values.columns[0]
    return {r.number: r[name] for r in global_row_number(spark, values, [name], "number").where(F.col("number").isin(numbers)).collect()}


def range_of(key: Column, starts: list[str]) -> Column:
    """Number of the last range that starts at or before ``key``; 0 if it comes before them all."""
    return F.greatest(F.lit(0), F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= key)) - 1)


def load_in_ranges(records: DataFrame, starts: list[str], positions: list[int]) -> DataFrame:
    """Messages that bring an empty copy up to date when each range of ids was read at a position of its own.

    A range's rows are what its ids held at its position. Changes follow from there: one position for all ranges would
    lose changes of those read earlier, or repeat changes of those read later. The last message per key is its row now,
    however the table is split.
    """
    placed = records.select("id", "seq", "tie", "row", range_of(F.col("id"), starts).alias("range_no")).withColumn(
        "position", F.get(F.array(*map(F.lit, positions)), F.col("range_no")))
    read = placed.where(F.col("seq") <= F.col("position")).groupBy("range_no", "position", "id").agg(
        F.max_by("row", F.struct("seq", "tie")).alias("row")).where(F.col("row").isNotNull())
    later = placed.where(F.col("seq") > F.col("position"))
    message = [F.col("id").alias("key"), F.when(F.col("row").isNotNull(), row_json("row")).alias("value")]
    return read.select("range_no", *message, F.col("position").alias("seq")).unionByName(later.select("range_no", *message, "seq"))


def parallel_load(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Load the user table in ``n`` ranges of ids, each read later than the one before it.

    Only the ``n`` first ids and positions reach Spark's driver. Range r is read after r / 2n of the changes captured
    since the snapshot; what it held then follows from the snapshot and these changes.
    """
    snapshot = read_snapshot(spark, data_dir)
    first = snapshot_position(snapshot)
    ids, total = snapshot.select("id"), snapshot.count()
    changes = ch.with_images(ch.table_events(read_binlog(spark, data_dir), "shopdb", "user_info", first, distinct=False))
    seqs = write_and_read(spark, changes.select("seq").distinct(), run_folder(spark, "change-positions"))
    at, steps = [-(-r * total // n) + 1 for r in range(n)], [r * seqs.count() // (2 * n) for r in range(n)]
    known, reached = rows_at(spark, ids, at), rows_at(spark, seqs, steps)
    ranges = [known[a] for a in at if a in known] or [""]
    positions = [reached.get(s, first if first is not None else -1) for s in steps]
    return load_in_ranges(user_records(spark, data_dir), ranges, positions)


def copy_changes(records: DataFrame, condition: str) -> DataFrame:
    """What a copy that holds only rows meeting ``condition`` must do for each record: c, u or d.

    An update that makes a row meet the condition inserts it, and one that makes it fail removes it. What was there
    before is the row stored last, not the before image.
    """
    row = records.select(F.col("id").alias("_id"), "seq", "row", "row.*")
    judged = row.select(F.col("_id").alias("id"), "seq", "row", F.coalesce(F.col("row").isNotNull() & F.expr(condition), F.lit(False)).alias("meets"))
    both = previous_in_key(judged, ["id"], F.col("seq"), ["meets"], ch.seq_bucket("seq"))
    met = F.coalesce("prev_meets", F.lit(False))
    op = F.when(F.col("meets"), F.when(met, "u").otherwise("c")).when(met, "d")
    return both.select("id", "seq", op.alias("op"), F.when(F.col("meets"), row_json("row")).alias("row")).where(F.col("op").isNotNull())


def filtered_copy(spark: SparkSession, data_dir: str, condition: str = "user_level in ('4', '5')", out_dir: str | None = None) -> DataFrame:
    """Copy the users who meet ``condition``, an SQL expression over their columns, to a table, and return its changes."""
    base = out_dir or run_folder(spark, "filtered-users")
    changes = write_and_read(spark, copy_changes(user_records(spark, data_dir), condition), f"{base}/changes")
    last = changes.groupBy("id").agg(F.max_by(F.struct("op", "row"), "seq").alias("last"))
    last.where("last.op <> 'd'").select("id", "last.row").write.mode("overwrite").parquet(f"{base}/table")
    return changes
