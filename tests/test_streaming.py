"""Streaming jobs over several micro-batches give the batch answers."""

import json
import os
import tempfile
import time
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from changeflow.plans import topics, upsert_topic, user_info
from changeflow.streaming import landing, upsert_changelog, user_info_state
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def split_dir(spark, sf0001):
    """A data folder whose change tables are split into several files, in arrival order."""
    d = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/user_info_snapshot.parquet").write.parquet(f"{d}/user_info_snapshot.parquet")
    b = spark.read.parquet(f"{sf0001}/binlog_events.parquet")
    b.repartitionByRange(5, "arrived_at").sortWithinPartitions("arrived_at").write.parquet(
        f"{d}/binlog_events.parquet")
    m = spark.read.parquet(f"{sf0001}/ods_user_info.parquet")
    m.repartitionByRange(4, "timestamp", "partition", "offset").sortWithinPartitions(
        "timestamp", "partition", "offset").write.parquet(f"{d}/ods_user_info.parquet")
    m.write.parquet(f"{d}/keyed_messages_src.parquet")
    spark.read.parquet(f"{sf0001}/keyed_messages.parquet").repartition(3).write.parquet(
        f"{d}/keyed_messages.parquet")
    return d


def test_stream_state_equals_batch(spark, split_dir):
    streamed = user_info_state.stream_state(spark, split_dir, max_files=1)
    assert rows_of(streamed) == rows_of(user_info.current_state(spark, split_dir))


def test_stream_state_restart_is_idempotent(spark, split_dir):
    work = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    first = rows_of(user_info_state.stream_state(spark, split_dir, work_dir=work, max_files=1))
    again = rows_of(user_info_state.stream_state(spark, split_dir, work_dir=work, max_files=1))
    assert first == again


def test_stream_changelog_applies_to_warehouse_state(spark, split_dir):
    log = upsert_changelog.changelog_stream(spark, split_dir, max_files=1)
    last = log.groupBy("key").agg(F.max_by("after", "offset").alias("after")).where(F.col("after").isNotNull())
    wh = upsert_topic.warehouse_apply(spark, split_dir)
    assert sorted(r.key for r in last.collect()) == sorted(r.id for r in wh.collect())


class State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_changes_of_a_key_come_from_offsets_and_rows():
    state = State()
    frame = lambda *rows: iter([pd.DataFrame(rows, columns=["offset", "row"])])
    changes = lambda *rows: [tuple(r) for out in upsert_changelog._apply(("k",), frame(*rows), state) for r in out.itertuples(index=False)]
    assert changes((3, None), (1, "a"), (2, "b"), (2, "b")) == [("k", 1, "c", None, "a"), ("k", 2, "u", "a", "b"), ("k", 3, "d", "b", None)]
    assert changes((2, "b"), (4, None)) == [] and state.get == (4, None)


def test_changelog_of_odd_messages(spark, tmp_path):
    texts = {1: '{"id": 1, "name": "a"}', 2: '{"id": 1, "name": "a", "more": 2}', 3: "[1]", 4: '{"id": 1', 5: None, 6: "", 7: "{}", 8: "{}"}  # made up, some broken
    rows = [(b"1", None if t is None else bytearray(t.encode()), "ods_user_info", 0, o, datetime.fromtimestamp(o)) for o, t in texts.items()]
    spark.createDataFrame(rows * 2, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp").write.parquet(
        f"{tmp_path}/ods_user_info.parquet")
    log = upsert_changelog.changelog_stream(spark, str(tmp_path)).orderBy("offset").collect()
    names = [tuple(text and json.loads(text)["name"] for text in (r.before, r.after)) for r in log]
    assert [(r.key, r.offset, r.op) for r in log] == [("1", 1, "c"), ("1", 5, "d"), ("1", 7, "c")]
    assert names == [(None, "a"), ("a", None), (None, None)] and log[2].after is not None


def test_landing_exactly_once(spark, split_dir):
    work = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    once = landing.land_initial_load(spark, split_dir, work_dir=work, max_files=1)
    n = once.count()
    again = landing.land_initial_load(spark, split_dir, work_dir=work, max_files=1)
    assert again.count() == n
    expected = user_info.load_changes(spark, split_dir).count()
    assert n == expected
    assert os.path.isdir(os.path.join(work, "checkpoint"))


def test_progress_counts_every_row(spark, split_dir):
    r = landing.republish_with_progress(spark, split_dir, max_files=1).collect()[0]
    src = spark.read.parquet(f"{split_dir}/keyed_messages.parquet")
    assert r.sent == src.count()
    assert r.distinct_sent == src.select("partition", "offset").distinct().count()


MESSAGES = "topic string, partition int, offset bigint, publish_time timestamp, key string, value string"


@pytest.fixture
def land(spark, tmp_path):
    """Adds files of made-up messages with the given offsets to a topic, and returns the data folder."""
    def add(table, offsets):
        rows = spark.createDataFrame([
            ("t", 0, o, datetime.fromtimestamp(o), f"k{o}", "text" if o == 2 else f'{{"id": {o}, "amount": 1.5}}') for o in offsets], MESSAGES)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)
    return add


def test_relay_keeps_to_its_rate(spark, land):
    started = time.monotonic()
    out = topics.relay(spark, land("keyed_messages", range(6)), rate=2)
    assert time.monotonic() - started >= 2
    assert sorted((r.sent, r.key) for r in out.collect()) == [(n + 1, f"k{n}") for n in range(6)]
