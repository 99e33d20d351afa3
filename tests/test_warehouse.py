"""Warehouse tables over a few rows made up for these tests, with answers written by hand."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from urllib.parse import quote

import pytest

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.plans import applog, warehouse

BINLOG = "seq bigint, topic string, op string, ts_ms bigint, before string, after string, arrived_at timestamp"


def at(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def ms(day, hour=0):
    return int(at(day, hour).timestamp() * 1000)


def event(seq, table, op, image, day=1, before=None):
    after = None if op == "d" else json.dumps(image)
    return (seq, f"s.shopdb.{table}", op, ms(day), json.dumps(image if op == "d" else before) if op != "c" else None, after, at(day, seq % 24))


def order(seq, op, id_, user, amount, day, province=1):
    return event(seq, "order_info", op, {"id": id_, "user_id": user, "total_amount": amount, "province_id": province, "order_status": "1", "create_time": ms(day, 12)})


def log(day, mid, displays=None, **more):
    line = {"common": {"mid": mid, "uid": more.get("uid"), "ch": more.get("ch")}, "ts": more.get("ts"), "displays": displays}
    return (at(day, 6), "/applog?param=" + quote(json.dumps(line)))


ORDERS = [
    order(10, "c", 1, 7, "5.00", 2), order(12, "c", 2, 7, "6.50", 3), order(14, "c", 3, 7, "1.00", 4),
    order(15, "c", 4, None, "2.00", 4), order(16, "c", 5, 8, "9.00", 4), order(17, "d", 5, 8, "9.00", 4),
    order(18, "u", 1, 7, "5.50", 2),
]
USERS = [
    event(11, "user_info", "u", {"id": "7", "login_name": "new", "user_level": "2"}, before={"id": "7"}),
    event(13, "user_info", "d", {"id": "7"}), event(19, "user_info", "c", {"id": "9", "login_name": ""}),
    (20, "s.shopdb.user_info", "u", ms(1), None, None, at(1)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    users = [("7", "old", *[None] * 12, 5), ("8", "kept", *[None] * 12, 5)]
    write("user_info_snapshot", users, ", ".join(f"{c} string" for c in USER_INFO_COLUMNS) + ", snapshot_seq bigint")
    likes = [event(30, "favor_info", "c", {"sku_id": 4, "user_id": 7}), event(31, "favor_info", "c", {"sku_id": 4, "user_id": 7}),
             event(32, "favor_info", "c", {"user_id": 7}), event(33, "favor_info", "d", {"sku_id": 4, "user_id": 7})]
    write("binlog_events", (ORDERS + USERS + likes) * 2, BINLOG)
    write("log_requests", [
        log(1, "a", [{"item": 4}, {"item": 4}, {"item": 5.0}, {"item": "4"}, {}], uid="7", ch="web", ts=ms(2, 12)),
        log(1, "b", {"item": 4}, uid="7", ch="app", ts=ms(2, 12)), log(3, "a", uid="7", ch="late", ts=ms(3, 13)),
        log(3, "a"), log(3, "c", [{"item": 6}]), log(3, None), (at(3), "/applog?param=dirty")], "received_at timestamp, url string")
    upserts = [(k.encode(), v and json.dumps(v).encode(), "t", 0, i, at(1)) for i, (k, v) in enumerate(
        [("7", {"id": "7"}), ("8", {"id": "8", "login_name": "Kept"}), ("9", None)])]
    write("ods_user_info", upserts, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    return path


def test_orders_carry_the_buyer_of_their_time(spark, folder):
    got = {r.id: (r.placed_seq, r.user_seq, r.login_name, r.total_amount) for r in warehouse.order_buyers(spark, folder).collect()}
    assert got == {1: (10, 5, "old", Decimal("5.50")), 2: (12, 11, "new", Decimal("6.50")),
                   3: (14, None, None, Decimal("1.00")), 4: (15, None, None, Decimal("2.00"))}


def test_orders_are_credited_to_the_last_visit_before_them(spark, folder):
    got = {r.id: r.ch for r in warehouse.order_channels(spark, folder).collect()}
    assert got == {1: "app", 2: "app", 3: "late", 4: None}


def test_products_count_displays_and_favourites(spark, folder):
    got = {tuple(r) for r in warehouse.product_days(spark, folder).collect()}
    assert got == {(date(2026, 3, 1), 4, 2, 1, 2, 1), (date(2026, 3, 3), 6, 1, 1, 0, 0)}


def test_users_that_differ_from_the_copy(spark, folder):
    got = {r.id: (r.finding, r.differing) for r in warehouse.user_differences(spark, folder).collect()}
    assert got == {"7": ("missing_in_source", None), "8": ("different", ["login_name"]), "9": ("missing_in_warehouse", None)}


def test_devices_that_come_back(spark, folder):
    got = {tuple(r) for r in applog.device_retention(spark, folder).collect()}
    assert got == {(date(2026, 3, 1), 0, 2, 1.0), (date(2026, 3, 1), 2, 1, 0.5), (date(2026, 3, 3), 0, 1, 1.0)}
