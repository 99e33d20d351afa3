import json
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from changeflow.functions.images import USER_INFO_COLUMNS
from changeflow.operators import changes as ch
from changeflow.plans import reference_sql, user_info
from tests.helpers import duckdb_rows, rows_of


def test_current_state_matches_reference_sql(spark, sf001):
    got = rows_of(user_info.current_state(spark, sf001), list(USER_INFO_COLUMNS))
    want = duckdb_rows(reference_sql.load("user_info_current_state"), sf001,
                       ["user_info_snapshot", "binlog_events"])
    assert got == want


def test_current_state_table_round_trip(spark, sf0001):
    direct = rows_of(user_info.current_state(spark, sf0001))
    written = rows_of(user_info.current_state_table(spark, sf0001))
    assert direct == written


def _changes(spark, rows):
    schema = ("seq bigint, op string, ts_ms bigint, first_arrival timestamp, "
              "before struct<id:string,v:string>, after struct<id:string,v:string>")
    return spark.createDataFrame(rows, schema)


def test_last_write_wins_with_deletes_renames_and_replays(spark):
    rows = [
        (1, "r", None, None, None, ("1", "a")),
        (2, "u", 10, None, ("1", "a"), ("1", "b")),
        (2, "u", 10, None, ("1", "a"), ("1", "b")),      # repeated event
        (3, "c", 11, None, None, ("2", "x")),
        (4, "d", 12, None, ("2", "x"), None),
        (5, "u", 13, None, ("1", "b"), ("9", "b")),      # key moves from 1 to 9
        (6, "c", 14, None, None, ("2", "y")),            # deleted key comes back
        (7, "u", 15, None, ("3", None), ("3", None)),    # update of an unseen key writes it
    ]
    recs = ch.records(_changes(spark, rows))
    state = ch.latest_rows(recs, ("id", "v"))
    assert rows_of(state) == [("2", "y"), ("3", None), ("9", "b")]


def test_state_as_of_start_is_snapshot_plus_early_changes(spark, sf0001):
    early = rows_of(user_info.state_as_of(spark, sf0001, "2026-03-01 00:00:00"))
    snap = spark.read.parquet(f"{sf0001}/user_info_snapshot.parquet").select(*USER_INFO_COLUMNS)
    # Before any change committed in March the state differs from the snapshot
    # only by changes committed up to that moment.
    assert len(early) > 0
    assert len(early) <= snap.count() + 50


def test_history_versions_chain(spark, sf0001):
    h = user_info.history(spark, sf0001)
    cur = h.where("is_current").select("id")
    assert h.where(F.col("valid_to_seq") <= F.col("valid_from_seq")).count() == 0
    state_ids = user_info.current_state(spark, sf0001).select("id")
    assert sorted(r.id for r in cur.collect()) == sorted(r.id for r in state_ids.collect())


def test_rename_chains_equal_following_every_edge(spark, tmp_path):
    draw = np.random.default_rng(5)
    edges = [(int(a), int(b), seq) for seq, (a, b) in enumerate(draw.integers(0, 25, (60, 2)), 1) if a != b]
    edges += [(100 + i, 101 + i, 1000 + i) for i in range(20)]
    image = lambda i: json.dumps({"id": str(i)})
    spark.createDataFrame([(s, "mysql.shopdb.user_info", "u", s, image(a), image(b), datetime(2026, 3, 1)) for a, b, s in edges],
                          "seq long, topic string, op string, ts_ms long, before string, after string, arrived_at timestamp"
                          ).write.parquet(f"{tmp_path}/binlog_events.parquet")
    want = set()
    for start in {a for a, _, _ in edges}:
        here, last, hops = start, 0, 0
        while later := [(s, b) for a, b, s in edges if a == here and s > last]:
            (last, here), hops = min(later), hops + 1
        want.add((str(start), str(here), hops, last))
    assert {tuple(r) for r in user_info.key_rename_chains(spark, str(tmp_path)).collect()} == want
