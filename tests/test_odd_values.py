"""Values at the edge of what jobs accept, with answers written by hand. All rows are made up for these tests."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.functions.images import is_json_object
from changeflow.plans import applog, files, topics, upsert_topic, user_info


def at(hour, micros=0):
    return datetime(2026, 3, 2, hour, 0, 0, micros, tzinfo=timezone.utc)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def upsert(offset, key, name):
    return (key.encode(), None if name is None else json.dumps({"id": key, "name": name}).encode(), "t", 0, offset, at(1))


UPSERTS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_batches_merge_into_the_stored_table(spark, tmp_path):
    names = lambda rows: {r.id: r.name for r in rows.collect()}
    one = spark.createDataFrame([upsert(1, "a", "x"), upsert(2, "b", "y"), upsert(5, "c", None)], UPSERTS)
    two = spark.createDataFrame([upsert(3, "b", "z"), upsert(4, "c", "late"), upsert(6, "d", "w")], UPSERTS)
    assert names(upsert_topic.apply_upserts(spark, one, f"{tmp_path}/t")) == {"a": "x", "b": "y"}
    assert names(upsert_topic.apply_upserts(spark, two, f"{tmp_path}/t")) == {"a": "x", "b": "z", "d": "w"}
    assert names(upsert_topic.apply_upserts(spark, one, f"{tmp_path}/t")) == {"a": "x", "b": "z", "d": "w"}


@pytest.fixture
def messages(spark, tmp_path):
    rows = [("relay-in", i % 2, i // 2, at(1, i), f"k{i % 2}", str(i)) for i in range(6)]
    write(spark, tmp_path, "keyed_messages", rows, "topic string, partition int, offset bigint, publish_time timestamp, key string, value string")
    return str(tmp_path)


def test_publishing_adds_to_a_topic(spark, messages):
    topics.publish(spark, messages, out_dir=f"{messages}/out")
    assert topics.publish(spark, messages, out_dir=f"{messages}/out").count() == 12


def test_relay_sends_the_first_messages(spark, messages):
    assert [(r.value, r.sent) for r in topics.relay(spark, messages, count=3).orderBy("sent").collect()] == [("0", 1), ("1", 2), ("2", 3)]
    assert topics.relay(spark, messages).count() == 6


def test_a_request_with_a_broken_escape_is_kept(spark, tmp_path):
    write(spark, tmp_path, "log_requests", [(at(1), "/applog?param=100%"), (at(1), "/applog?param=a%20b"), (at(1), "/applog")], "received_at timestamp, url string")
    assert sorted(r.param for r in applog.applog_values(spark, str(tmp_path)).collect()) == ["100%", "a b"]


def events(spark, folder, rows):
    write(spark, folder, "binlog_events", [(seq, "s.shopdb.user_info", op, int(ts.timestamp() * 1000), arrived, None, after) for seq, op, ts, arrived, after in rows],
          "seq bigint, topic string, op string, ts_ms bigint, arrived_at timestamp, before string, after string")
    return str(folder)


def test_users_without_a_level_are_counted(spark, tmp_path):
    columns = ["id", "login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img", "user_level", "birthday", "gender", "create_time", "operate_time", "status"]
    write(spark, tmp_path, "user_info_snapshot", [("1", *[None] * 13, 5)], ", ".join(f"{c} string" for c in columns) + ", snapshot_seq bigint")
    folder = events(spark, tmp_path, [(6, "c", at(1), at(2), '{"id": 2, "user_level": "3"}'), (7, "c", at(3), at(3), '{"id": 3}')])
    assert {(r.user_level, r.users) for r in user_info.level_daily_counts(spark, folder).collect()} == {(None, 2), ("3", 1)}


def test_text_after_an_object_makes_it_no_object(spark):
    texts = ['{"a":1}', '{"a":1} \n', '{"a":1} xyz', "[1]", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", is_json_object("text").alias("ok")).orderBy("i")
    assert [r.ok for r in rows.collect()] == [True, True, False, False, False, False]


def test_only_one_line_end_is_removed(spark, tmp_path):
    (tmp_path / "in" / "day").mkdir(parents=True)
    (tmp_path / "in" / "day" / "a.txt").write_bytes(b"a\r\r\nb\n\n")
    assert [r.line for r in files.text_dir_scan(spark, f"{tmp_path}/in").orderBy("line_no").collect()] == ["a\r", "b", ""]
    assert files.whole_file_scan(spark, f"{tmp_path}/in", keep_line_ends=True).first().text == "a\n\nb\n\n"


def test_a_trailing_line_end_is_part_of_the_text(spark):
    from changeflow.functions.requests import int32_text
    from changeflow.functions.topics import full_match
    texts = spark.createDataFrame([("45",), ("45\n",), ("shopdb",), ("shopdb\n",)], "t string")
    got = texts.select(int32_text(F.col("t")), full_match(F.col("t"), ["shop.*b"])).collect()
    assert [tuple(r) for r in got] == [(45, False), (None, False), (None, True), (None, False)]


def test_an_image_that_names_a_field_twice_is_rendered(spark):
    import json

    from changeflow.plans.cdc_feed import flat_json
    event = spark.createDataFrame([("d", "t", '{"id":1,"id":2,"x":null}', None, "u")], "database string, table string, after string, before string, op string")
    assert json.loads(flat_json(event).first().value) == {"database": "d", "table": "t", "data": {"id": 2}, "before-data": {}, "type": "update"}


def test_commit_times_that_go_back_count_a_user_once(spark, tmp_path):
    from changeflow.plans.user_info import level_daily_counts
    day = 86_400_000  # made-up changes: the second commit is a day earlier than the first
    rows = [(1, 3 * day, "1"), (2, 2 * day, "2"), (3, 5 * day, "3")]
    spark.createDataFrame([(n, "s.shopdb.user_info", "c" if n == 1 else "u", ms, None, f'{{"id":7,"user_level":"{level}"}}') for n, ms, level in rows],
                          "seq long, topic string, op string, ts_ms long, before string, after string").withColumn(
        "arrived_at", F.timestamp_millis("ts_ms")).write.parquet(f"{tmp_path}/binlog_events.parquet")
    columns = ", ".join(f"{c} string" for c in USER_INFO_COLUMNS)
    spark.createDataFrame([], f"{columns}, snapshot_seq long").write.parquet(f"{tmp_path}/user_info_snapshot.parquet")
    got = {(r.dt.day, r.user_level, r.users) for r in level_daily_counts(spark, str(tmp_path)).collect()}
    assert got == {(3, "2", 1), (4, "2", 1), (5, "2", 1), (6, "3", 1)}
