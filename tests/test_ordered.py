import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.ordered import next_in_key, previous_in_key, running_max_in_key
from tests.helpers import rows_of


def _data(spark, n=400, keys=4, seed=7):
    rnd = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        k = rnd.choice(["hot"] * 6 + [f"k{i}" for i in range(keys)])
        o = rnd.randrange(0, 5000)
        if (k, o) in used:
            continue
        used.add((k, o))
        rows.append((k, o, rnd.choice([None, "a", "b"])))
    return spark.createDataFrame(rows, "k string, o long, v string")


def test_previous_in_key_equals_plain_window(spark):
    df = _data(spark)
    got = previous_in_key(df, ["k"], F.col("o"), ["v", "o"], F.floor(F.col("o") / 97))
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "v", F.lag("v").over(w).alias("prev_v"), F.lag("o").over(w).alias("prev_o"))
    assert rows_of(got.select("k", "o", "v", "prev_v", "prev_o")) == rows_of(want)


def test_next_in_key_equals_plain_window(spark):
    df = _data(spark, seed=3)
    got = next_in_key(df, ["k"], F.col("o"), ["o"], F.floor(F.col("o") / 50))
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "v", F.lead("o").over(w).alias("next_o"))
    assert rows_of(got.select("k", "o", "v", "next_o")) == rows_of(want)


def test_running_max_equals_plain_window(spark):
    df = _data(spark, seed=11).withColumn("x", F.when(F.col("v") == "a", F.col("o")))
    got = running_max_in_key(df, ["k"], F.col("o"), "x", F.floor(F.col("o") / 61), "rm")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "o", "v", "x", F.max("x").over(w).alias("rm"))
    assert rows_of(got.select("k", "o", "v", "x", "rm")) == rows_of(want)
