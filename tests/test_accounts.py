"""Jobs over whole accounts and tables, on a few rows made up for these tests, with answers written by hand."""

import json
from datetime import date
from decimal import Decimal
from urllib.parse import quote

import pytest

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.plans import accounts, applog, mirror, warehouse
from changeflow.sinks import files
from tests.helpers import scanned
from tests.test_warehouse import BINLOG, at, event, ms, order


def user(seq, op, id_, before=None, **more):
    return event(seq, "user_info", op, {"id": id_, **more}, before=None if before is None else {"id": before, "name": "N"})


def line(day, hour, mid, page, uid=None):
    text = json.dumps({"common": {"mid": mid, "uid": uid}, "page": {"page_id": page}})
    return at(day, hour), "/applog?param=" + quote(text)


EVENTS = [
    user(3, "c", 1, phone_num="999 9999 9999"),  # the snapshot has it already
    user(10, "c", 3, phone_num="+86 138-0000-0001", email="a@X.com"), user(11, "d", 3),
    user(12, "c", 4, phone_num="123", email=" \t"), user(13, "c", 5, phone_num="123", email=" \t"),
    user(20, "c", 9, name="N"), user(21, "u", 10, before=9, name="N"), user(22, "d", "10", name="N"),
    user(23, "c", 11, name="N"), user(24, "d", 11, name="N"), user(25, "c", 11, name="N"),
    order(30, "c", 3, 1, "5.00", 2), order(31, "c", 12, 1, None, 3), order(32, "c", 13, 99, "1.00", 3),
    event(33, "favor_info", "c", {"id": 1, "sku_id": 4, "user_id": 1}), event(34, "favor_info", "c", {"id": 2, "sku_id": 4, "user_id": 1}),
    (40, "s.crm.client.more", "c", ms(1), None, '{"id": "a", "tags": ["x", 1], "n": 1.50, "none": null, "s": "é "}', at(1)),
    (41, "s.crm.client", "c", ms(1), None, '{"name": "without id"}', at(1)), (42, "s.crm", "c", ms(1), None, '{"id": 1}', at(1)),
    (43, "s.crm.client", "u", ms(1), '{"id": "a"}', None, at(1)),
]
LINES = [
    line(1, 1, "a", "good_detail", "1"), line(1, 2, "a", "cart", "1"), line(1, 2, "a", "trade"), line(1, 5, "a", "payment"),
    line(1, 1, "b", "cart"), line(1, 2, "b", "good_detail", "1"), line(1, 3, "b", "home"), line(1, 3, None, "good_detail"),
    line(2, 1, "a", "cart", "1"), (at(3), "/applog?param=dirty"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("accounts"))
    users = [{"id": "1", "phone_num": "13800000001", "login_name": " one"}, {"id": "2", "email": " A@x.com\t"}]
    rows = [(*[u.get(c) for c in USER_INFO_COLUMNS], 5) for u in users]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in USER_INFO_COLUMNS) + ", snapshot_seq bigint").write.parquet(
        f"{path}/user_info_snapshot.parquet")
    spark.createDataFrame(EVENTS * 2, BINLOG).write.parquet(f"{path}/binlog_events.parquet")
    spark.createDataFrame(LINES * 2, "received_at timestamp, url string").write.parquet(f"{path}/log_requests.parquet")
    return path


def test_accounts_that_ever_shared_a_contact(spark, folder):
    assert {tuple(r) for r in accounts.duplicate_accounts(spark, folder).collect()} == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3)}


def test_deleted_users_leave_only_their_ids(spark, folder, tmp_path):
    cleaned = accounts.erase_deleted_users(spark, folder, f"{tmp_path}/binlog_events.parquet")
    rows = [tuple(r) for r in cleaned.collect()]
    assert len(rows) == 2 * len(EVENTS)
    got = {r[0]: r for r in rows}
    raw = {r["seq"]: tuple(r) for r in spark.read.parquet(f"{folder}/binlog_events.parquet").collect()}
    cut = {10: (None, '{"id":3}'), 11: ('{"id":3}', None), 20: (None, '{"id":9}'), 21: ('{"id":9}', '{"id":10}'), 22: ('{"id":"10"}', None)}
    assert {s: (r[4], r[5]) for s, r in got.items() if r != raw[s]} == cut
    again = accounts.erase_deleted_users(spark, str(tmp_path))
    assert sorted(map(str, map(tuple, again.collect()))) == sorted(map(str, rows))


def test_each_side_of_a_move_is_erased_by_its_own_id(spark, tmp_path):
    events = [
        user(1, "c", 1, name="N"), user(2, "u", 2, before=1, name="N"), user(3, "c", 1, name="N"), user(4, "d", 1),  # 2 lives on
        user(5, "c", 3, name="N"), user(6, "u", 4, before=3, name="N"), user(7, "c", 3, name="N"), user(8, "d", 4),  # 3 lives on
        *[(n, "s.shopdb.user_info", "u", ms(1), before, after, at(1)) for n, before, after in (
            (9, None, None), (10, "{", "[1]"), (11, None, '{"name": "N"}'), (12, "broken", '{"id": 1, "name": "N"}'))],  # broken on purpose
        user(13, "d", 1), (14, "s.shopdb", "c", ms(1), None, '{"id": 1, "name": "N"}', at(1)),
    ]
    spark.createDataFrame(events * 2, BINLOG).write.parquet(f"{tmp_path}/binlog_events.parquet")
    rows = [tuple(r) for r in accounts.erase_deleted_users(spark, str(tmp_path)).collect()]
    raw = {r["seq"]: tuple(r) for r in spark.read.parquet(f"{tmp_path}/binlog_events.parquet").collect()}
    assert len(rows) == 2 * len(events)
    one, four = '{"id":1}', '{"id":4}'
    assert {r[0]: (r[4], r[5]) for r in rows if r != raw[r[0]]} == {
        1: (None, one), 2: (one, raw[2][5]), 3: (None, one), 4: (one, None), 6: (raw[6][4], four), 8: (four, None),
        12: ("broken", one), 13: (one, None)}


def test_history_is_read_once_for_ids_and_once_for_each_kind_of_row(spark, folder, monkeypatch):
    written, write = [], files.write_table
    monkeypatch.setattr(files, "write_table", lambda df, *to: (written.append(df), write(df, *to)))
    accounts.erase_deleted_users(spark, folder)
    assert sum(scanned(df).count(f"{folder}/binlog_events.parquet") for df in written) == 3


def test_profiles_of_users(spark, folder):
    got = {r.id: tuple(r)[1:] for r in warehouse.user_profiles(spark, folder).collect()}
    assert set(got) == {"1", "2", "4", "5", "11"}
    name, level, orders, amount, last_order, *used, seen = got["1"]
    assert (name, level, orders, amount, used) == (" one", None, 2, Decimal("5.00"), [1, 2, 2])
    assert last_order.day == 3 and seen.day == 2
    assert got["2"] == (None, None, 0, Decimal("0.00"), None, 0, 0, 0, None)


def test_steps_count_only_after_the_step_before(spark, folder):
    got = {tuple(r) for r in applog.purchase_funnel(spark, folder).collect()}
    first = {(date(2026, 3, 1), 1, "good_detail", 2, 1.0), (date(2026, 3, 1), 2, "cart", 1, 0.5),
             (date(2026, 3, 1), 3, "trade", 0, 0.0), (date(2026, 3, 1), 4, "payment", 0, 0.0)}
    assert got == first | {(date(2026, 3, 2), n, page, 0, 0.0) for n, page in enumerate(applog.PURCHASE_PAGES, 1)}


def test_every_table_is_mirrored_with_all_its_fields(spark, folder, tmp_path):
    got = {(r.database, r.table, r.id): r.row for r in mirror.mirror_tables(spark, folder, f"{tmp_path}/mirror").collect()}
    assert got["crm", "client", "a"] == {"id": "a", "tags": '["x",1]', "n": "1.5", "none": None, "s": "é "}
    assert {k[2] for k in got if k[1] == "user_info"} == {"1", "2", "4", "5", "11"}
    assert got["shopdb", "user_info", "1"]["phone_num"] == "13800000001" and len(got["shopdb", "user_info", "11"]) == 2
    assert {k[1] for k in got} == {"client", "user_info", "order_info", "favor_info"}
    assert (tmp_path / "mirror" / "_database=crm" / "_table=client").is_dir()


def test_the_last_of_repeated_fields_counts(spark):
    from changeflow.functions.images import image_fields
    texts = spark.createDataFrame([('{"id": 1, "a": "x", "id": 2}',), ("[1]",), (None,), ("{}",)], "t string")
    assert [r[0] for r in texts.select(image_fields("t")).collect()] == [{"a": "x", "id": "2"}, None, None, {}]
