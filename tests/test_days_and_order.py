"""Log days, changes in commit order and daily schemas against plain computations, in batches of several sizes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changeflow.plans import applog
from changeflow.streaming import log_days, ordered_changes


def split_by(spark, source, target, column, parts):
    """Write a table as ``parts`` files in the order of ``column``."""
    rows = spark.read.parquet(source)
    low, high = rows.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column)) + 1).first()
    part = F.floor((F.unix_micros(column) - low) * parts / (high - low))
    for k in range(parts):
        rows.where(part == k).coalesce(1).write.mode("append").parquet(target)


@pytest.mark.parametrize("parts", [1, 5])
def test_changes_leave_in_commit_order(spark, sf0001, tmp_path, parts):
    split_by(spark, f"{sf0001}/binlog_events.parquet", str(tmp_path / "binlog_events.parquet"), "arrived_at", parts)
    got = {r.seq: (r.id, r.op, r.late, r.prev_seq) for r in ordered_changes.changes_in_order(spark, str(tmp_path), max_files=1).collect()}
    first = {}
    for r in spark.read.parquet(f"{sf0001}/binlog_events.parquet").select("*", F.unix_micros("arrived_at").alias("at")).collect():
        image = r.before if r.op == "d" else r.after
        if r.topic.split(".")[1:3] == ["shopdb", "user_info"] and image and image.strip().startswith("{"):
            first[r.seq] = min(first.get(r.seq, (r.at, r)), (r.at, r), key=lambda x: x[0])
    last, want = {}, {}
    for seq, (at, r) in sorted(first.items()):
        key = str(json.loads(r.before if r.op == "d" else r.after)["id"])
        late = at > r.ts_ms * 1000 + 7200 * 10**6
        want[seq] = (key, r.op, late, None if late else last.get(key))
        if not late:
            last[key] = seq
    assert got == want and any(w[2] for w in want.values())


@pytest.mark.parametrize("parts", [1, 4])
def test_closed_days_hold_every_line_in_time(spark, sf0001, tmp_path, parts):
    split_by(spark, f"{sf0001}/log_requests.parquet", str(tmp_path / "log_requests.parquet"), "received_at", parts)
    work = str(tmp_path / "work")
    rows = log_days.close_days(spark, str(tmp_path), work_dir=work, max_files=1).collect()
    want = [(r.received_at, r.param, r.client_ts) for r in applog.parsed_logs(spark, sf0001).collect()]
    assert sorted((r.received_at, r.line) for r in rows) == sorted(w[:2] for w in want)
    day = {(at, line): (client or at).date() for at, line, client in want}
    for r in rows:
        assert r.dt == day[r.received_at, r.line]
        assert r.late == (r.received_at >= dt.datetime.combine(r.dt, dt.time()) + dt.timedelta(days=1, hours=6))
    end = max(r.received_at for r in rows)
    assert {r.dt for r in spark.read.parquet(f"{work}/closed").collect()} == {
        r.dt for r in rows if dt.datetime.combine(r.dt, dt.time()) + dt.timedelta(days=1, hours=6) <= end}
