"""Streaming jobs cost what their data costs, not what their files or their history would."""

import os

import pytest
from pyspark.sql import functions as F
from changeflow.sinks.levels import merge_level, read_levels
from changeflow.streaming import landing, log_days


@pytest.fixture
def in_files(spark, sf0001, tmp_path):
    """A data folder with the named tables in several small files."""
    def split(*tables):
        for table in tables:
            spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)
    return split


def batches(work):
    return sum(name.isdigit() for name in os.listdir(f"{work}/checkpoint/commits"))


def test_landing_takes_small_files_together(spark, in_files, tmp_path):
    landing.land_initial_load(spark, in_files("user_info_snapshot", "binlog_events"), f"{tmp_path}/work")
    assert batches(f"{tmp_path}/work") == 1
    assert "RocksDB" in open(f"{tmp_path}/work/checkpoint/offsets/0").read()
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")


def test_merges_leave_older_levels_alone(spark, tmp_path):
    path, read = f"{tmp_path}/table", []

    def newest(rows):
        read.append(rows.count())
        return rows.groupBy("key").agg(F.max("n").alias("n"))

    for number in (1, 2, 3, 4, 5, 6, 6, 7):  # the sixth is repeated, as after a failure
        merge_level(spark, path, number, spark.createDataFrame([(f"k{number}", number), ("all", number)], "key string, n int"), newest)
    assert read == [2, 4, 2, 7, 2, 4, 4, 2]
    levels = [{r.key: r.n for r in level.collect()} for level in read_levels(spark, path)]
    assert levels == [{"k7": 7, "all": 7}, {"k5": 5, "k6": 6, "all": 6}, {"k1": 1, "k2": 2, "k3": 3, "k4": 4, "all": 4}]


def test_closing_days_remembers_one_row_a_day(spark, in_files, tmp_path):
    lines = log_days.close_days(spark, in_files("log_requests"), work_dir=f"{tmp_path}/work", max_files=1)
    days = [r.dt for r in spark.read.parquet(f"{tmp_path}/work/days/version-3").collect()]
    assert sorted(days) == sorted(r.dt for r in lines.select("dt").distinct().collect())
