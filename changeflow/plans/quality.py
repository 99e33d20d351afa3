"""Predicting which incoming messages will fail decoding.

Labels come from the decoders themselves (a key/value payload that is not
``ok`` or a tombstone, a typed record with a reject reason). Features are
cheap to compute before decoding: sizes, framing bytes, brace balance and
byte classes. A decision tree is trained on a deterministic hash split and
scored on the held-out part, so its accuracy can be checked.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.records import kv_status, typed_check
from changeflow.sources.topics import read_topic

FEATURES = ["size", "first_byte", "last_byte", "open_braces", "close_braces", "quotes",
            "high_bytes", "is_kv", "declared_fit"]


def _byte_at(b, pos):
    return F.coalesce(F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("double"), F.lit(-1.0))


def _count(text, pattern: str):
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")


def _features(raw, text, is_kv: bool, declared_fit):
    n = F.octet_length(raw)
    return [n.cast("double").alias("size"), _byte_at(raw, F.lit(1)).alias("first_byte"),
            _byte_at(raw, n).alias("last_byte"),
            _count(text, r"\{").alias("open_braces"), _count(text, r"\}").alias("close_braces"),
            _count(text, '"').alias("quotes"),
            F.length(F.regexp_replace(text, r"[\x00-\x7F]", "")).cast("double").alias("high_bytes"),
            F.lit(1.0 if is_kv else 0.0).alias("is_kv"), declared_fit.cast("double").alias("declared_fit")]


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    kv = kv_status(read_topic(spark, data_dir, "kv_payloads"))
    klen = F.conv(F.hex(F.substring("payload", 1, 4)), 16, 10).cast("double")
    kv = kv.select(F.lit("kv_payloads").alias("source"), "partition", "offset",
                   (~F.col("status").isin("ok", "tombstone")).cast("double").alias("label"),
                   *_features(F.col("payload"), F.col("payload").cast("string"), True,
                              klen + 8 <= F.octet_length("payload")))
    typed = typed_check(read_topic(spark, data_dir, "typed_records"))
    raw = F.encode("raw", "UTF-8")
    typed = typed.select(F.lit("typed_records").alias("source"), "partition", "offset",
                         F.col("reason").isNotNull().cast("double").alias("label"),
                         *_features(raw, F.col("raw"), False, F.lit(True)))
    return kv.unionByName(typed)


def bad_message_predictions(spark: SparkSession, data_dir: str, holdout_pct: int = 20,
                            max_depth: int = 6) -> DataFrame:
    """Held-out messages with their true label and predicted failure probability."""
    data = labelled_messages(spark, data_dir).withColumn(
        "_h", F.pmod(F.xxhash64("source", "partition", "offset"), F.lit(100)))
    train, test = data.where(F.col("_h") >= holdout_pct), data.where(F.col("_h") < holdout_pct)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                                    seed=7)]).fit(train)
    scored = model.transform(test)
    p_bad = vector_to_array(F.col("probability"))[1]
    return scored.select("source", "partition", "offset", F.col("label").cast("boolean").alias("failed"),
                         (F.col("prediction") > 0.5).alias("predicted_fail"), p_bad.alias("p_fail"))
