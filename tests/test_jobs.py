"""Jobs over a short change feed, a topic and a request log made up for these tests, with answers written by hand."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.plans import applog, cdc_feed, topics, user_info
from changeflow.sinks import files
from tests.helpers import scanned

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)
BINLOG = "seq bigint, topic string, op string, ts_ms bigint, before string, after string, arrived_at timestamp"
MESSAGES = "topic string, partition int, offset bigint, publish_time timestamp, key string, value string"


def at(hours):
    return DAY + timedelta(hours=hours)


def event(seq, op, before, after, table="s.shopdb.user_info"):
    text = [None if image is None else json.dumps(image) for image in (before, after)]
    return (seq, table, op, int(at(seq).timestamp() * 1000), *text, at(seq))


def user(id_, name):
    return {"id": id_, "name": name}


EVENTS = [
    event(4, "c", None, user("9", "before the snapshot")),
    event(6, "u", user("1", "a"), user("1", "A")),
    event(7, "d", user("2", "not b"), None),
    event(8, "c", None, user("2", "b2")),
    event(9, "u", user("1", "A"), user("3", "A")),
    event(10, "u", user("3", "A"), user("4", "A")),
    event(11, "u", user("4", "A"), user("4", "A")),
    event(12, "c", None, {"id": 1, "user_id": 7, "total_amount": "5.00", "create_time": 0}, "s.shopdb.order_info"),
    event(13, "u", {"order_status": "new"}, {"id": 1, "user_id": 7, "total_amount": "6.10", "order_status": "paid"}, "s.shopdb.order_info"),
    event(14, "c", None, {"id": 2}, "s.shopdb.order_info"), event(15, "d", {"id": 2}, None, "s.shopdb.order_info"),
    event(16, "c", None, {"id": 5, "user_id": 7, "sku_id": 3, "is_cancel": "0"}, "s.shopdb.favor_info"),
    event(17, "c", None, {"id": 6}, "broken"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    write("binlog_events", EVENTS + EVENTS[::-1], BINLOG)
    users = [tuple({"id": i, "name": n}.get(c) for c in USER_INFO_COLUMNS) + (5,) for i, n in (("1", "a"), ("2", "b"))]
    write("user_info_snapshot", users, ", ".join(f"{c} string" for c in USER_INFO_COLUMNS) + ", snapshot_seq bigint")
    write("keyed_messages", [("t", p, o, at(o), k, str(o)) for p, o, k in ((0, 0, "x"), (0, 1, "x"), (0, 2, "x"), (0, 5, None), (0, 5, None), (1, 0, "y"))], MESSAGES)
    write("subscription_acks", [("s", "t", 0, 1, at(3)), ("s", "t", 0, 0, at(4)), ("s", "t", 1, 0, at(1)), ("new", "t", 1, 0, at(1))],
          "subscription string, topic string, partition int, acked_offset bigint, acked_at timestamp")
    frame = lambda *parts: b"".join(len(x).to_bytes(4, "big") + x for x in (json.dumps(p).encode() for p in parts))
    write("kv_payloads", [("products", 0, n, at(n), frame({"id": i}, {"op": op, "after": after})) for n, (i, op, after) in enumerate([
        (1, "c", {"name": "pen", "weight": 1.5}), (2, "c", {"name": "ink"}), (1, "u", {"name": "pencil", "weight": 2}), (2, "d", None)])],
        "topic string, partition int, offset bigint, publish_time timestamp, payload binary")
    line = lambda hours, mid, page, sent: (at(hours), "/applog?param=" + quote(json.dumps(
        {"common": {"mid": mid}, "page": {"page_id": page}, "ts": int(at(sent).timestamp() * 1000)})))
    write("log_requests", [line(6, "m", "home", 6), line(6.25, "m", "home", 6.25), line(7, "m", "cart", 4), line(6.25, "n", "home", 6.25),
                           (at(8), "/applog?param=text")], "received_at timestamp, url string")
    return path


def test_snapshot_then_later_changes(spark, folder):
    load = [(r.seq, r.op, r.id, r.after and r.after["name"]) for r in user_info.initial_load_frame(spark, folder).orderBy("seq", "id").collect()]
    assert load == [(5, "r", "1", "a"), (5, "r", "2", "b"), (6, "u", "1", "A"), (7, "d", "2", None), (8, "c", "2", "b2"),
                    (9, "u", "3", "A"), (10, "u", "4", "A"), (11, "u", "4", "A")]
    assert sorted((r.op, r.seq, r.id) for r in user_info.snapshot_read(spark, folder).collect()) == [("r", 5, "1"), ("r", 5, "2")]
    assert sorted(r.seq for r in user_info.latest_offset_frame(spark, folder).collect()) == [6, 7, 8, 9, 10, 11]
    assert sorted(r.seq for r in user_info.latest_offset_frame(spark, folder, 9).collect()) == [10, 11]


def test_user_state_now_and_then(spark, folder):
    assert {r.id: r.name for r in user_info.current_state_table(spark, folder).collect()} == {"2": "b2", "4": "A"}
    assert {r.id: r.name for r in user_info.state_as_of(spark, folder, "2026-03-02 07:00:00").collect()} == {"1": "A"}


def test_user_history(spark, folder):
    got = {(r.id, r.valid_from_seq, r.valid_to_seq, json.loads(r.row)["name"]) for r in user_info.history(spark, folder).collect()}
    assert got == {("1", 5, 6, "a"), ("1", 6, 9, "A"), ("2", 5, 7, "b"), ("2", 8, None, "b2"), ("3", 9, 10, "A"), ("4", 10, 11, "A"), ("4", 11, None, "A")}


def test_user_audits(spark, folder):
    rows = lambda df: {tuple(r) for r in df.collect()}
    assert rows(user_info.before_image_check(spark, folder)) == {(7, "2", "mismatch")}
    assert rows(user_info.deleted_recreated(spark, folder)) == {("2", 7, 8, 3600.0)}
    assert rows(user_info.key_rename_chains(spark, folder)) == {("1", "4", 2, 10), ("3", "4", 1, 10)}
    assert [r.seq for r in user_info.noop_updates(spark, folder).collect()] == [11]
    assert {r.seq: r.changed for r in user_info.changed_columns(spark, folder).collect()} == {6: ["name"], 9: ["id"], 10: ["id"], 11: []}


def test_user_images_take_the_declared_columns(spark, folder):
    rows = user_info.declared_project(spark, folder).where("seq = 6").collect()
    assert len(rows) == 2 and not rows[0].bad_image
    assert rows[0].after == {c: {"id": "1", "name": "A"}.get(c) for c in USER_INFO_COLUMNS}
    copied = {r.seq: r.after for r in user_info.insert_select(spark, folder).where("seq > 6").collect()}
    assert copied[7] is None and tuple(copied[8]) == ("2", "b2", None, None) and len(copied) == 5


def test_mirror_and_retract_rows(spark, folder):
    sent = {(r.seq, r.key, r.value and json.loads(r.value)["name"]) for r in user_info.ods_mirror(spark, folder).collect()}
    assert sent == {(5, "1", "a"), (5, "2", "b"), (6, "1", "A"), (7, "2", None), (8, "2", "b2"), (9, "3", "A"), (9, "1", None),
                    (10, "4", "A"), (10, "3", None), (11, "4", "A")}
    pairs = [(r.seq, r.row_kind, json.loads(r.row)["name"]) for r in user_info.retract_pairs(spark, folder).where("seq < 9").orderBy("seq", "ord").collect()]
    assert pairs == [(4, "+I", "before the snapshot"), (6, "-U", "a"), (6, "+U", "A"), (7, "-D", "not b"), (8, "+I", "b2")]


def test_orders_and_favourites(spark, folder):
    orders = cdc_feed.order_info_state(spark, folder).collect()
    assert [(r.id, r.user_id, r.total_amount, r.order_status, r.create_time) for r in orders] == [(1, 7, Decimal("6.10"), "paid", None)]
    assert [(r.id, r.user_id, r.sku_id) for r in cdc_feed.favor_info_state(spark, folder).collect()] == [(5, 7, 3)]
    assert [tuple(r) for r in cdc_feed.order_status_transitions(spark, folder).collect()] == [("new", "paid", 1)]


def test_feed_is_filtered_rendered_and_routed(spark, folder):
    kept = cdc_feed.table_filter(spark, folder, ["shop.*"], [r"shopdb\.favor_.*", "order_info"]).collect()
    assert [r.seq for r in kept] == [16, 16]
    flat = {r.seq: json.loads(r.value) for r in cdc_feed.flat_json_feed(spark, folder).collect()}
    assert len(flat) == 12
    assert flat[6] == {"database": "shopdb", "table": "user_info", "data": user("1", "A"), "before-data": user("1", "a"), "type": "update"}
    envelope = {r.seq: json.loads(r.value) for r in cdc_feed.debezium_json_feed(spark, folder).collect()}[7]
    ms = int(at(7).timestamp() * 1000)
    assert envelope == {"before": user("2", "not b"), "after": None, "source": {"db": "shopdb", "table": "user_info", "ts_ms": ms}, "op": "d", "ts_ms": ms}
    routed = {r.seq: (r.topic, json.loads(r.value)) for r in cdc_feed.topic_route(spark, folder).collect()}
    assert routed[6] == ("ods_user_info", flat[6]) and routed[17] == (cdc_feed.DEFAULT_TOPIC, {"id": 6}) and len(routed) == 13


def test_subscriptions_and_offsets(spark, folder):
    rows = lambda df: {tuple(r) for r in df.collect()}
    assert rows(topics.subscription_resume(spark, folder)) == {("s", 0, 2), ("s", 0, 5), ("new", 0, 0), ("new", 0, 1), ("new", 0, 2), ("new", 0, 5)}
    lag = {(r.subscription, r.partition, r.acked, r.latest, r.lag) for r in topics.consumer_lag(spark, folder).collect()}
    assert lag == {("s", 0, 1, 5, 2), ("s", 1, 0, 0, 0), ("new", 1, 0, 0, 0)}
    assert rows(topics.offset_gap_detect(spark, folder, ("keyed_messages",))) == {("t", 0, 3, 4, 2)}
    assert {(r.partition, r.key, r.messages, r.share) for r in topics.partition_skew(spark, folder).collect()} == {
        (0, "x", 3, 0.75), (0, None, 1, 0.25), (1, "y", 1, 1.0)}
    assert sorted((r.partition, r.offset, bytes(r.value)) for r in topics.scan(spark, folder, {0: 2}).distinct().collect()) == [
        (0, 2, b"2"), (0, 5, b"5"), (1, 0, b"0")]


def test_log_reports(spark, folder):
    sessions = {(r.mid, r.session_start.hour, r.session_end.minute, r.lines) for r in applog.device_sessions(spark, folder).collect()}
    assert sessions == {("m", 6, 15, 2), ("m", 7, 0, 1), ("n", 6, 15, 1)}
    day = date(2026, 3, 2)
    assert {tuple(r) for r in applog.daily_counts(spark, folder).collect()} == {(day, "home", 3, 2), (day, "cart", 1, 1), (day, "not_json", 1, 0)}
    assert [(r.mid, r.delay_s) for r in applog.late_uploads(spark, folder).collect()] == [("m", 10800.0)]


def test_sessions_end_after_more_than_half_an_hour_of_silence(spark, tmp_path, monkeypatch):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    gap, tick = timedelta(minutes=30), timedelta(microseconds=1)
    moments = [start - 2 * gap - tick, start - gap, start, start, start + tick, start + gap + tick, start + 2 * gap + 2 * tick]
    url = lambda text: "/applog?param=" + quote(text)
    lines = [(t, url('{"common": {"mid": "m"}}')) for t in moments]
    # Made-up lines without a device; the second is cut off on purpose.
    lines += [(start - 2 * gap, url(text)) for text in ('{"common": {"mid": null}}', '{"common": {"mid": "m"}', "null", "")]
    lines += [(datetime(1969, 12, 31, 23, m, tzinfo=timezone.utc), url('{"common": {"mid": ""}}')) for m in (15, 45, 59)]
    spark.createDataFrame([*lines, (start, "/applog"), (start, "/other")], "received_at timestamp, url string").write.parquet(f"{tmp_path}/log_requests.parquet")
    written, write = [], files.write_table
    monkeypatch.setattr(files, "write_table", lambda df, *to: (written.append(df), write(df, *to)))
    found = applog.device_sessions(spark, str(tmp_path))
    micros = found.select("mid", F.unix_micros("session_start"), F.unix_micros("session_end"), "lines")
    micro = [(t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // tick for t in moments]
    assert sorted(map(tuple, micros.collect())) == [
        ("", -45 * 60_000_000, -60_000_000, 3), ("m", micro[0], micro[0], 1), ("m", micro[1], micro[5], 5),
        ("m", micro[6], micro[6], 1)]
    assert sum(scanned(df).count(f"{tmp_path}/log_requests.parquet") for df in [*written, found]) == 1
