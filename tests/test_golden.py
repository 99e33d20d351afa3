"""Small hand-built inputs with known answers, including odd rows."""

import json

from pyspark.sql import functions as F
from changeflow.functions.requests import param
from changeflow.plans import cdc_feed, upsert_topic
from changeflow.plans.applog import extract_params
from tests.helpers import rows_of


def test_flat_json_golden(spark):
    rows = [
        (1, "server.shop.user_info", "r", None, '{"id":1,"name":"a"}'),
        (2, "server.shop.user_info", "c", None, '{"id":2,"name":"测试"}'),
        (3, "server.shop.user_info", "u", '{"id":1,"name":"a"}', '{"id":1,"name":null}'),
        (4, "a.b.c.d", "d", '{"id":2,"name":"测试"}', None),
    ]
    df = spark.createDataFrame(rows, "seq long, topic string, op string, before string, after string")
    df = df.withColumn("database", F.get(F.split("topic", r"\."), 1)).withColumn("table", F.get(F.split("topic", r"\."), 2))
    got = {r.seq: json.loads(r.value) for r in cdc_feed.flat_json(df).collect()}
    assert got[1] == {"database": "shop", "table": "user_info", "data": {"id": 1, "name": "a"},
                      "before-data": {}, "type": "read"}
    assert got[2]["type"] == "insert" and got[2]["data"] == {"id": 2, "name": "测试"}
    assert got[3]["data"] == {"id": 1} and got[3]["before-data"] == {"id": 1, "name": "a"}
    assert got[4]["database"] == "b" and got[4]["table"] == "c" and got[4]["data"] == {} and got[4]["type"] == "delete"


def test_quarantine_reasons(spark):
    rows = [
        (1, "a.b", "c", None, "{}"),
        (2, "a.b.c", "x", None, "{}"),
        (3, "a.b.c", "u", "{\"id\":1", "{}"),
        (4, "a.b.c", "d", None, None),
        (5, "a.b.c", "u", "{}", None),
        (6, "a.b.c", "c", None, "{\"id\":1}"),
    ]
    df = spark.createDataFrame(rows, "seq long, topic string, op string, before string, after string")
    got = dict(df.select("seq", cdc_feed.quarantine_reason().alias("r")).collect())
    assert got == {1: "bad_topic", 2: "bad_op", 3: "bad_image", 4: "missing_image", 5: "missing_image", 6: None}


def test_upsert_changelog_golden(spark):
    rows = [(1, "1", '{"id":"1","name":"a"}'), (2, "1", '{"id":"1","name":"b"}'),
            (3, "1", '{"id":"1","name":"b"}'), (4, "2", None), (5, "1", ""),
            (6, "1", '{"id":"1","name":"c"}'), (6, "1", '{"id":"1","name":"c"}'),   # duplicated message
            (7, "1", "not json")]
    df = spark.createDataFrame([(k.encode(), None if v is None else v.encode(), "t", 0, o, None) for o, k, v in rows],
                               "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    cl = upsert_topic.changelog(upsert_topic.decode_upserts(df)).orderBy("offset").collect()
    assert [(r.offset, r.op) for r in cl] == [(1, "c"), (2, "u"), (5, "d"), (6, "c")]
    assert json.loads(cl[1].before)["name"] == "a" and json.loads(cl[1].after)["name"] == "b"
    lines = upsert_topic.retract_lines(upsert_topic.decode_upserts(df)).orderBy("offset", "is_add").collect()
    assert lines[0].line.startswith("(true,+I[1, null, null, null, a, ")
    assert [r.row_kind for r in lines] == ["+I", "-U", "+U", "-D", "+I"]
    state = upsert_topic.live_rows(upsert_topic.merge_upserts(None, upsert_topic.decode_upserts(df)))
    assert [(r.id, r.name) for r in state.collect()] == [("1", "c")]


def test_replayed_batch_leaves_warehouse_unchanged(spark):
    def frames(rows):
        return spark.createDataFrame(
            [(k.encode(), None if v is None else v.encode(), "t", 0, o, None) for o, k, v in rows],
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    b1 = upsert_topic.decode_upserts(frames([(1, "1", '{"name":"a"}'), (2, "2", '{"name":"x"}')]))
    b2 = upsert_topic.decode_upserts(frames([(3, "1", None)]))
    t1 = upsert_topic.merge_upserts(None, b1)
    t2 = upsert_topic.merge_upserts(t1, b2)
    t3 = upsert_topic.merge_upserts(t2, b1)          # an older batch replayed after the tombstone
    assert rows_of(upsert_topic.live_rows(t3).select("id", "name")) == [("2", "x")]


def test_request_params(spark):
    urls = ["/applog?param=%7B%22a%22%3A1%7D", "/applog?param=not+json", "/applog?param=a%0Ab", "/applog",
            "/test2?name=x", "/test2?name=x&age=", "/test2?name=x&age=old", "/test2?age=3", "/test2?name=y&age=45%20",
            "/test2?name=z&age=7&age=8", "/applog?param", "/test2?name=a+b&age=2147483648"]
    df = spark.createDataFrame([(None, u) for u in urls], "received_at timestamp, url string")
    req = df.select("received_at", F.substring_index("url", "?", 1).alias("path"),
                    F.when(F.instr("url", "?") > 0, F.expr("substring(url, instr(url, '?') + 1)")).alias("query"))
    got = [(r.param, r.name, r.age, r.error) for r in extract_params(req).collect()]
    assert got == [('{"a":1}', None, None, None), ("not json", None, None, None), ("a\nb", None, None, None),
                   (None, None, None, "missing_param"), (None, "x", 20, None), (None, "x", 20, None),
                   (None, "x", None, "bad_age"), (None, None, 3, "missing_name"), (None, "y", None, "bad_age"),
                   (None, "z", 7, None), ("", None, None, None), (None, "a b", None, "bad_age")]


def test_param_first_occurrence(spark):
    df = spark.createDataFrame([("a=1&b=2&a=3",), ("b=2",), ("a",)], "q string")
    assert [r[0] for r in df.select(param(F.col("q"), "a")).collect()] == ["1", None, ""]
