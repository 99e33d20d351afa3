"""Per-key ordered scans that stay balanced when one key holds much of the data.

A window partitioned only by key sends every row of a hot key to one task.
These helpers split each key's ordered rows into buckets (a monotone function
of the order column), scan each (key, bucket) locally, and carry the value
across bucket borders from a small per-bucket summary. The summary has one row
per non-empty (key, bucket), so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_cf_bucket"


def previous_in_key(df: DataFrame, keys: list[str], order: Column, values: list[str],
                    bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key.

    ``order`` must be unique within a key and ``bucket`` must not decrease as
    ``order`` grows. Keys must be non-null. The first row of a key gets nulls.
    """
    d = df.withColumn(_B, bucket).withColumn("_cf_ord", order)
    vals = F.struct(*[F.col(c) for c in values])
    w = Window.partitionBy(*keys, _B).orderBy("_cf_ord")
    local = (d.withColumn("_cf_prev", F.lag(vals).over(w))
              .withColumn("_cf_rn", F.row_number().over(w)))
    last = d.groupBy(*keys, _B).agg(F.max_by(vals, F.col("_cf_ord")).alias("_cf_last"))
    carry = (last.withColumn("_cf_carry", F.lag("_cf_last").over(Window.partitionBy(*keys).orderBy(_B)))
                 .drop("_cf_last"))
    joined = local.join(carry, [*keys, _B], "left")
    prev = F.when(F.col("_cf_rn") == 1, F.col("_cf_carry")).otherwise(F.col("_cf_prev"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in values])


def next_in_key(df: DataFrame, keys: list[str], order: Column, values: list[str],
                bucket: Column, prefix: str = "next_") -> DataFrame:
    """Like :func:`previous_in_key`, for the following row of the same key."""
    return previous_in_key(df, keys, -order, values, -bucket, prefix)


def running_max_in_key(df: DataFrame, keys: list[str], order: Column, value: str,
                       bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` over this and all earlier rows of the key."""
    return _running(df, keys, order, value, bucket, out, F.max, F.greatest)


def earlier_max_in_key(df: DataFrame, keys: list[str], order: Column, value: str,
                       bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` over all earlier rows of the key, without this one; null for the first."""
    return _running(df, keys, order, value, bucket, out, F.max, F.greatest, last=-1)


def running_sum_in_key(df: DataFrame, keys: list[str], order: Column, value: str,
                       bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` (no nulls) over this and all earlier rows of the key."""
    return _running(df, keys, order, value, bucket, out, F.sum, lambda local, carry: local + F.coalesce(carry, F.lit(0)))


def _running(df: DataFrame, keys: list[str], order: Column, value: str, bucket: Column, out: str,
             total: Callable[[str], Column], combine: Callable[[Column, Column], Column], last: int = 0) -> DataFrame:
    d = df.withColumn(_B, bucket).withColumn("_cf_ord", order)
    w = (Window.partitionBy(*keys, _B).orderBy("_cf_ord")
         .rowsBetween(Window.unboundedPreceding, last))
    local = d.withColumn("_cf_local", total(value).over(w))
    per_bucket = d.groupBy(*keys, _B).agg(total(value).alias("_cf_total"))
    earlier = (Window.partitionBy(*keys).orderBy(_B)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, _B, total("_cf_total").over(earlier).alias("_cf_carry"))
    joined = local.join(carry, [*keys, _B], "left")
    return joined.select(*df.columns, combine(F.col("_cf_local"), F.col("_cf_carry")).alias(out))


def latest_as_of(rows: DataFrame, facts: DataFrame, key: str, at: str, bucket: Callable[[Column], Column],
                 out: str) -> DataFrame:
    """Add ``out``: the largest fact of the row's key whose ``at`` isn't after the row's own.

    ``facts`` has the columns ``key``, ``at`` and ``fact``, a struct that starts with ``at`` so that the latest is the
    largest. Rows and facts share one timeline per key, read in buckets of ``at``; no pairs of them are formed. Rows
    without a key or a time are kept, with a null ``out``.
    """
    fact_type, row_type = facts.schema["fact"].dataType, rows.schema
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(timed).select(F.col(key).alias("k"), F.col(at).alias("t"), F.lit(1).alias("asks"),
                                     F.lit(None).cast(fact_type).alias("fact"), F.struct(*rows.columns).alias("row"))
    known = facts.where(timed).select(F.col(key).alias("k"), F.col(at).alias("t"), F.lit(0).alias("asks"),
                                      "fact", F.lit(None).cast(row_type).alias("row"))
    line = running_max_in_key(known.unionByName(asked), ["k"], F.struct("t", "asks"), "fact", bucket(F.col("t")), out)
    found = line.where(F.col("asks") == 1).select("row.*", out)
    return found.unionByName(rows.where(~timed).withColumn(out, F.lit(None).cast(fact_type)))
