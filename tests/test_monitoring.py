from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from changeflow.plans import quality, topics


def test_consumer_lag_equals_brute_force(spark, sf001):
    lag = {(r.subscription, r.partition): r.lag for r in topics.consumer_lag(spark, sf001).collect()}
    m = spark.read.parquet(f"{sf001}/keyed_messages.parquet").select("partition", "offset").distinct().collect()
    acks = spark.read.parquet(f"{sf001}/subscription_acks.parquet").groupBy("subscription", "partition") \
        .agg(F.max("acked_offset").alias("a")).collect()
    for a in acks:
        assert lag[(a.subscription, a.partition)] == sum(1 for x in m if x.partition == a.partition and x.offset > a.a)


def test_classifier_held_out_accuracy(spark, sf001):
    p = quality.bad_message_predictions(spark, sf001)
    acc = p.agg(F.avg((F.col("failed") == F.col("predicted_fail")).cast("double"))).first()[0]
    base = p.agg(F.avg(F.col("failed").cast("double"))).first()[0]
    assert acc >= max(0.95, 1 - base)
