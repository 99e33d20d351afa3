"""Jobs over the captured ``user_info`` table: snapshot, change feed and state.

All of them start from the same records: the snapshot as reads at its
position, then the distinct binlog changes of ``shopdb.user_info`` after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS, image_map
from changeflow.operators import changes as ch
from changeflow.operators.ordered import earlier_max_in_key, latest_as_of
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read
from changeflow.sources.changefeed import read_binlog, read_snapshot, snapshot_position


def load_changes(spark: SparkSession, data_dir: str, until_ms: int | None = None,
                 distinct: bool = True) -> DataFrame:
    """Initial load of ``user_info`` (snapshot then changes) as struct-image changes.

    The position is read before the snapshot rows, so the two parts meet with
    no gap and no overlap. ``until_ms`` keeps only changes committed by then.
    """
    snapshot = read_snapshot(spark, data_dir)
    position = snapshot_position(snapshot)
    binlog = read_binlog(spark, data_dir)
    if until_ms is not None:
        binlog = binlog.where(F.col("ts_ms") <= F.lit(until_ms))
    return ch.initial_load(snapshot, binlog, position, distinct)


def epoch_ms(moment: str) -> int:
    """Epoch milliseconds of a UTC wall-clock time ``YYYY-MM-DD HH:MM:SS[.fff]``."""
    from datetime import datetime, timezone
    t = datetime.fromisoformat(moment).replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table now: last write per id wins, deletes remove ids.

    Copies of an event need no separate pass: the last-record rule breaks seq
    ties by earliest arrival, so the plan has a single shuffle, by id.
    """
    return ch.latest_rows(ch.records(load_changes(spark, data_dir, distinct=False)))


def current_state_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """:func:`current_state`, written as a Parquet table and read back.

    Replayed or repeated events change nothing: copies share a seq and the
    last-write rule is idempotent.
    """
    path = out_dir or run_folder(spark, "user_info_state")
    return write_and_read(spark, current_state(spark, data_dir), path)


def state_as_of(spark: SparkSession, data_dir: str, moment: str = "2026-03-15 00:00:00") -> DataFrame:
    """The user table as it stood at ``moment`` (UTC), ties at the moment included."""
    until_ms = epoch_ms(moment)
    return ch.latest_rows(ch.records(load_changes(spark, data_dir, until_ms, distinct=False)))


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row as a read change; splits freely across readers."""
    snap = ch.snapshot_changes(read_snapshot(spark, data_dir))
    return ch.as_change_frame(snap)


def initial_load_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot then later changes as one change frame with map images."""
    return ch.as_change_frame(load_changes(spark, data_dir))


def latest_offset_frame(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    """Only changes after ``start`` (default: the snapshot position).

    The start is fixed by the caller or the snapshot, never "now", so every
    restart resumes from the same place.
    """
    if start is None:
        start = snapshot_position(read_snapshot(spark, data_dir))
    changes = ch.user_info_changes(read_binlog(spark, data_dir), start)
    return ch.as_change_frame(changes, with_id=False)


def declared_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user_info events shaped to the 14 declared string columns, repeats kept."""
    from changeflow.functions.images import image_struct
    from changeflow.functions.topics import topic_table
    ev = read_binlog(spark, data_dir).where(topic_table("topic") == "user_info")
    _, bad_before = ch.image_status("before")
    _, bad_after = ch.image_status("after")
    return ev.select("seq", "op",
                     image_map(image_struct("before")).alias("before"),
                     image_map(image_struct("after")).alias("after"),
                     (bad_before | bad_after).alias("bad_image"))


def user_info_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct-seq events of table ``user_info`` (any database) with struct images."""
    ev = ch.table_events(read_binlog(spark, data_dir), None, "user_info")
    return ch.shape_images(ev)


def noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose before and after images agree on all declared columns."""
    from changeflow.functions.images import rows_equal
    u = user_info_events(spark, data_dir).where(F.col("op") == "u")
    same = F.col("before").isNotNull() & F.col("after").isNotNull() & rows_equal(F.col("before"), F.col("after"))
    return u.where(same).select("seq", F.col("after.id").alias("id"), "ts_ms")


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns each update changed, null-safe, in declaration order."""
    u = user_info_events(spark, data_dir).where(F.col("op") == "u")
    names = F.array_compact(F.array(*[
        F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in USER_INFO_COLUMNS]))
    return u.select("seq", F.col("after.id").alias("id"), names.alias("changed")) \
            .withColumn("n_changed", F.size("changed").cast("int"))


def retract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and retract rows per change: an update retracts the old row and adds the new one."""
    from changeflow.functions.images import row_json
    ev = user_info_events(spark, data_dir)
    op = F.col("op")

    def line(ord_, add, kind, img):
        return F.struct(F.lit(ord_).alias("ord"), F.lit(add).alias("is_add"), F.lit(kind).alias("row_kind"),
                        row_json(F.col(img)).alias("row"))

    rows = (F.when(op.isin("c", "r"), F.array(line(0, True, "+I", "after")))
             .when(op == "u", F.array(line(0, False, "-U", "before"), line(1, True, "+U", "after")))
             .when(op == "d", F.array(line(0, False, "-D", "before"))))
    return ev.select("seq", F.inline(rows)).select("seq", "ord", "is_add", "row_kind", "row")


def insert_select(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = ("id", "name", "user_level", "status")) -> DataFrame:
    """Copy the change frame through a row-wise SQL projection that keeps key, op and seq.

    The same statement runs unchanged over a streaming change frame.
    """
    changes = load_changes(spark, data_dir)
    view = f"user_info_changes_{abs(hash(data_dir)) % 10**8}"
    changes.createOrReplaceTempView(view)

    def image(name):
        fields = ", ".join(f"'{c}', {name}.{c}" for c in columns)
        return f"CASE WHEN {name} IS NULL THEN NULL ELSE named_struct({fields}) END AS {name}"

    return spark.sql(f"SELECT seq, op, {image('before')}, {image('after')} FROM {view}")


def ods_mirror(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mirror the user table into the upsert topic ``ods_user_info``: one message per change.

    Writes carry the 14 columns as JSON keyed by id; deletes, and the old id
    of an update that moves a row, carry a null value. The topic is written in
    one committed overwrite, so a rerun neither loses nor repeats messages.
    """
    from changeflow.functions.images import row_json
    recs = ch.records(load_changes(spark, data_dir))
    msgs = recs.select(F.col("id").alias("key"),
                       F.when(F.col("row").isNotNull(), row_json(F.col("row"))).alias("value"), "seq")
    path = out_dir or run_folder(spark, "ods_user_info")
    # Ranges of the order, not whole keys, so that a key with many changes is written by many tasks.
    return write_and_read(spark, msgs.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq"), path)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row versions per id with the seq span during which each was current."""
    from changeflow.functions.images import row_json
    from changeflow.operators.ordered import next_in_key
    recs = ch.records(load_changes(spark, data_dir)).select("id", "seq", "ts_ms", "row")
    nxt = next_in_key(recs, ["id"], F.col("seq"), ["seq", "ts_ms"], ch.seq_bucket("seq"))
    return nxt.where(F.col("row").isNotNull()).select(
        "id", F.col("seq").alias("valid_from_seq"), F.col("next_seq").alias("valid_to_seq"),
        F.col("next_seq").isNull().alias("is_current"), row_json(F.col("row")).alias("row"),
        F.col("ts_ms").alias("valid_from_ms"), F.col("next_ts_ms").alias("valid_to_ms"))


def before_image_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes whose before image differs from the row last written for the id."""
    from changeflow.functions.images import rows_equal
    from changeflow.operators.ordered import previous_in_key
    recs = ch.records(load_changes(spark, data_dir)).select("id", "seq", "op", "row", "before")
    prev = previous_in_key(recs, ["id"], F.col("seq"), ["row"], ch.seq_bucket("seq"))
    checked = prev.where(F.col("op").isin("u", "d") & F.col("before").isNotNull()
                         & (F.col("id") == F.col("before.id")))
    kind = (F.when(F.col("prev_row").isNull(), F.lit("missing"))
             .when(~rows_equal(F.col("before"), F.col("prev_row")), F.lit("mismatch")))
    return checked.select("seq", "id", kind.alias("kind")).where(F.col("kind").isNotNull())


def deleted_recreated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes followed later by an insert of the same id, with the time in between."""
    from changeflow.operators.ordered import running_max_in_key
    recs = ch.records(load_changes(spark, data_dir)).select("id", "seq", "ts_ms", "op", "row")
    ins = F.when((F.col("op") == "c") & F.col("row").isNotNull(),
                 F.struct((-F.col("seq")).alias("neg_seq"), F.col("ts_ms").alias("ts")))
    marked = recs.withColumn("_ins", ins)
    # Scanning in descending seq, the largest -seq seen so far is the nearest later insert.
    nxt = running_max_in_key(marked, ["id"], -F.col("seq"), "_ins", -ch.seq_bucket("seq"), "_next_ins")
    d = nxt.where((F.col("op") == "d") & F.col("_next_ins").isNotNull())
    return d.select("id", F.col("seq").alias("deleted_seq"), (-F.col("_next_ins.neg_seq")).alias("recreated_seq"),
                    ((F.col("_next_ins.ts") - F.col("ts_ms")) / 1000.0).cast("double").alias("gap_s"))


def key_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_chains(spark, user_info_events(spark, data_dir))


def rename_chains(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Follow primary-key changes from each former id to the id it finally carries.

    Each change of an id is linked once to the next change of the id it led to.
    Every round then doubles the length of the links, so the number of rounds
    grows with the logarithm of the longest chain.
    """
    ev = events.where(F.col("op") == "u")
    edges = ev.where(F.col("before.id").isNotNull() & F.col("after.id").isNotNull()
                     & (F.col("before.id") != F.col("after.id"))).select(
        F.col("before.id").alias("src"), F.col("after.id").alias("dst"), "seq", (-F.col("seq")).alias("at"))
    path = run_folder(spark, "rename_edges")
    edges = write_and_read(spark, edges, path)
    # Read backwards, the latest change not after an edge is the next one.
    onward = edges.select(F.col("src").alias("dst"), "at", F.struct("at", "seq").alias("fact"))
    linked = latest_as_of(edges, onward, "dst", "at", ch.seq_bucket, "onward")
    state = write_and_read(spark, linked.select("src", "seq", F.col("seq").alias("last_seq"), F.lit(1).alias("hops"),
                                                F.col("onward.seq").alias("next")), f"{path}-0")
    rounds = 0
    while not state.where("next is not null").isEmpty():
        rounds += 1
        farther = state.select(F.col("seq").alias("next"), F.col("last_seq").alias("far_seq"), F.col("hops").alias("far_hops"),
                               F.col("next").alias("far_next"))
        grown = state.join(farther, "next").select("src", "seq", F.col("far_seq").alias("last_seq"),
                                                   (F.col("hops") + F.col("far_hops")).alias("hops"), F.col("far_next").alias("next"))
        state = write_and_read(spark, grown.unionByName(state.where("next is null")), f"{path}-{rounds}")
    chains = state.groupBy("src").agg(F.min_by(F.struct("last_seq", "hops"), "seq").alias("c")).select(F.col("src").alias("old_id"), "c.*")
    ends = edges.select(F.col("seq").alias("last_seq"), F.col("dst").alias("final_id"))
    return chains.join(ends, "last_seq").select("old_id", "final_id", "hops", "last_seq")


def level_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per level at the end of every day of the change feed.

    Each row version adds one user to its level on the first day-end it is
    current and removes it on the first day-end it is not; a running sum over
    days per level gives the counts, without rebuilding the state per day.
    """
    position = snapshot_position(read_snapshot(spark, data_dir))
    ev = ch.user_info_changes(read_binlog(spark, data_dir), position)
    bounds = ev.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "dt date, user_level string, users bigint")
    day = utc_day
    first_day, last_day = [F.lit(v).cast("bigint") for v in bounds]
    # A version counts on the days from its own commit to the first commit of any later one. Usually that is the next
    # version's, but commit times can go back.
    recs = ch.records(load_changes(spark, data_dir)).select("id", "seq", "row.user_level", F.col("row").isNotNull().alias("present"),
                                                            F.coalesce(day(F.col("ts_ms")), day(first_day)).alias("start"))
    recs = recs.withColumn("sooner", -F.unix_date("start"))
    h = earlier_max_in_key(recs, ["id"], -F.col("seq"), "sooner", -ch.seq_bucket("seq"), "next").where("present")
    v = h.select("user_level", F.greatest("start", day(first_day)).alias("start"), F.date_from_unix_date(-F.col("next")).alias("stop")).where(
        (F.col("stop").isNull() | (F.col("stop") > F.col("start"))) & (F.col("start") <= day(last_day)))
    deltas = v.select("user_level", F.explode(F.array(
        F.struct(F.col("start").alias("dt"), F.lit(1).alias("d")),
        F.when(F.col("stop") <= day(last_day), F.struct(F.col("stop").alias("dt"), F.lit(-1).alias("d")))))
    ).select("user_level", "col.dt", "col.d").where(F.col("dt").isNotNull())
    per_day = deltas.groupBy("user_level", "dt").agg(F.sum("d").alias("d"))
    days = per_day.groupBy("user_level").agg(F.min("dt").alias("lo")).select(
        "user_level", F.explode(F.sequence(F.col("lo"), day(last_day))).alias("dt"), F.lit(0).cast("bigint").alias("d"))
    grid = days.unionByName(per_day).groupBy("user_level", "dt").agg(F.sum("d").alias("d"))  # a null level is a group too
    w = Window.partitionBy("user_level").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.select("dt", "user_level", F.sum("d").over(w).cast("bigint").alias("users"))
    return out.where(F.col("users") > 0)


def utc_day(ms) -> F.Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000)).cast("int"))
