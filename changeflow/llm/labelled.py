"""Small text models: the labelled texts they are fitted to on Spark's driver, and their use on whole tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.text import bounded_sample
from changeflow.llm.worker import free_memory
from changeflow.session import send_small_batches

MOST_TEXTS = 6000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, use: Column, id_col: str = "doc_id",
                   text_col: str = "text", most: int = MOST_TEXTS) -> pa.Table:
    """Columns text and label (0 or 1) of at most about ``most`` labelled documents for which ``use`` holds.

    ``most`` bounds both the rows that are broadcast and the texts that reach the driver.
    """
    chosen = labels.where(use & F.col(label).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label"))
    chosen = bounded_sample(chosen, "_id", most)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").orderBy("_id", "text").select("text", "label").toArrow()


def scorer(spark: SparkSession, model):
    """A column function from text to score. ``model.score`` takes an Arrow array."""
    shared = spark.sparkContext.broadcast(model)
    send_small_batches(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        free_memory()
        return pa.array(shared.value.score(texts), pa.float64())
    return score
