"""Loads in ranges and filtered copies end in the same users as a plain replay."""

import json

import pytest
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.operators import changes as ch
from changeflow.plans import user_copies


def last_messages(rows, key, order):
    last = {}
    for r in sorted(rows, key=lambda r: r[order]):
        last[r[key]] = r
    return last


@pytest.fixture(scope="module")
def state(spark, sf0001):
    rows = ch.latest_rows(user_copies.user_records(spark, sf0001)).collect()
    return {r.id: {c: r[c] for c in USER_INFO_COLUMNS} for r in rows}


@pytest.mark.parametrize("n", [1, 4, 7])
def test_any_split_ends_in_the_current_table(spark, sf0001, state, n):
    rows = user_copies.parallel_load(spark, sf0001, n).collect()
    assert len({(r.key, r.seq) for r in rows}) == len(rows)
    assert {r.range_no for r in rows} == set(range(n))
    last = last_messages(rows, "key", "seq")
    assert {k: json.loads(r.value) for k, r in last.items() if r.value is not None} == state


def test_each_range_follows_from_its_own_position(spark):
    row = "named_struct('id', id, 'name', name)"  # made-up records
    records = spark.createDataFrame([("1", 1, "a"), ("1", 5, "b"), ("5", 1, "c"), ("5", 5, "d"), ("5", 9, None), ("9", 3, "e")], "id string, seq long, name string")
    records = records.select("id", "seq", F.lit(0).alias("tie"), F.expr(f"if(name is null, null, {row})").alias("row"))
    got = {(r.range_no, r.key, r.seq, json.loads(r.value)["name"] if r.value else None) for r in user_copies.load_in_ranges(records, ["2", "7"], [2, 5]).collect()}
    assert got == {(0, "1", 2, "a"), (0, "1", 5, "b"), (0, "5", 2, "c"), (0, "5", 5, "d"), (0, "5", 9, None), (1, "9", 5, "e")}


def test_a_copy_follows_users_in_and_out(spark, tmp_path, sf0001, state):
    path = str(tmp_path / "copy")
    rows = user_copies.filtered_copy(spark, sf0001, out_dir=path).collect()
    want = {k: r for k, r in state.items() if r["user_level"] in ("4", "5")}
    held = {}
    for r in sorted(rows, key=lambda r: r.seq):  # every change must fit what the copy holds
        assert (r.id in held) == (r.op != "c")
        if r.op == "d":
            del held[r.id]
        else:
            held[r.id] = json.loads(r.row)
    assert held == want
    assert {r.id: json.loads(r.row) for r in spark.read.parquet(f"{path}/table").collect()} == want


def test_a_condition_that_is_null_is_not_met(spark):
    records = spark.createDataFrame([("1", 1, None), ("1", 2, "5"), ("1", 3, None)], "id string, seq long, user_level string").select(
        "id", "seq", F.struct("id", "user_level").alias("row"))
    assert [(r.seq, r.op) for r in user_copies.copy_changes(records, "user_level = '5'").orderBy("seq").collect()] == [(2, "c"), (3, "d")]
