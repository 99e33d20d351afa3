"""Offset ranges, consumers that take each message once, and merges that rewrite few buckets."""

import os

import pytest
from pyspark.sql import functions as F
from changeflow.sinks.buckets import merge_buckets


def frame(spark, offsets):
    return spark.createDataFrame([("t", o % 2, o // 2) for o in offsets], "topic string, partition int, offset long")


@pytest.fixture
def topic(spark, sf0001, tmp_path):
    """A topic that grows by files; the second file delivers a part of the first again."""
    rows = spark.read.parquet(f"{sf0001}/typed_records.parquet").dropDuplicates(["offset"])
    half = rows.agg(F.median("offset")).first()[0]
    path = str(tmp_path / "typed_records.parquet")
    rows.where(F.col("offset") <= half).coalesce(1).write.parquet(path)
    more = rows.where(F.col("offset") > half * 0.8).coalesce(1)
    return path, more, {r.offset: r.value for r in rows.collect()}, half


def test_one_key_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "table")

    def newest(rows):
        return rows.groupBy("key").agg(F.max("n").alias("n"))

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    def merge(*rows):
        return {r.key: r.n for r in merge_buckets(spark, path, spark.createDataFrame(rows, "key string, n int"), "key", newest).collect()}

    table = {str(k): k for k in range(200)}
    assert merge(*table.items()) == table
    before = files()
    assert merge(("7", 500)) == table | {"7": 500}
    assert len(before - files()) == len(files() - before) == 1
    assert merge(("7", 400), ("new", 1)) == table | {"7": 500, "new": 1}
