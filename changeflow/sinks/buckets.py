"""Keyed tables stored in hash buckets, so that a merge rewrites only the buckets that its keys fall into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

BUCKETS = 16
_BUCKET = "_bucket"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the first write to ``path`` has been completed."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(_BUCKET)


def merge_buckets(spark: SparkSession, path: str, changes: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame],
                  buckets: int = BUCKETS) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` and return it.

    ``merge`` takes stored and new rows together and returns one row per ``key``. It must give the same again if the new
    rows are merged twice: after a failure some buckets may hold them already. Every merge of a table names the same
    number of ``buckets``; choose it so that one holds some 100 MB. Replaced files are deleted by the write.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    stored = table_exists(spark, path)
    if stored:
        new = write_and_read(spark, changes.withColumn(_BUCKET, bucket), run_folder(spark, "merge"))
        touched = [r[0] for r in new.select(_BUCKET).distinct().collect()]
        if not touched:
            return read_buckets(spark, path)
        changes = spark.read.parquet(path).where(F.col(_BUCKET).isin(touched)).unionByName(new).drop(_BUCKET)
    merged = merge(changes).withColumn(_BUCKET, bucket).repartition(_BUCKET)
    # The first write marks the table as complete; from then on only the partitions written are replaced.
    mode = "dynamic" if stored else "static"
    merged.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(_BUCKET).parquet(path)
    return read_buckets(spark, path)
