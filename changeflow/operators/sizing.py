"""Global numbering of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read


def global_row_number(spark: SparkSession, df: DataFrame, order: list[str], out: str,
                      partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` without sending all rows to one task.

    With ``keep`` only these columns are returned; others are dropped once the rows are in order.

    Rows are range-partitioned and sorted, written once (so recomputation
    cannot reshuffle them), then each partition adds the row counts of the
    partitions before it: only one count per partition reaches a broadcast.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .select(*(keep or df.columns), F.monotonically_increasing_id().alias("_cf_mid")))
    fixed = write_and_read(spark, sorted_, run_folder(spark, "numbered"))
    fixed = fixed.withColumn("_cf_pid", F.shiftright("_cf_mid", 33)) \
                 .withColumn("_cf_pos", F.col("_cf_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = fixed.groupBy("_cf_pid").agg(F.count(F.lit(1)).alias("_cf_n"))
    from pyspark.sql import Window
    before = counts.select("_cf_pid", (F.sum("_cf_n").over(Window.orderBy("_cf_pid")) - F.col("_cf_n")).alias("_cf_base"))
    # One row per partition: bounded by the partition count.
    numbered = fixed.join(F.broadcast(before), "_cf_pid")
    return numbered.withColumn(out, F.col("_cf_base") + F.col("_cf_pos") + 1).drop(
        "_cf_mid", "_cf_pid", "_cf_pos", "_cf_base")
