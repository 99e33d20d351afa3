"""Things that share most of their followers: products favoured by the same users, pages read by the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairs_in_common(follows: DataFrame, tile: int) -> DataFrame:
    """``a, b, shared`` for every two items, ``a < b``, that some follower has in common.

    ``follows`` holds distinct pairs of ``follower`` and ``item``. The items of a follower who has more than ``tile`` are
    dealt into parts, and each two parts meet under a key of their own. So the pairs of one busy follower spread over
    many tasks, and none is left out.
    """
    busy = follows.groupBy("follower").agg(F.ceil(F.count(F.lit(1)) / tile).alias("parts")).where("parts > 1")
    dealt = follows.join(busy, "follower", "left").select(
        "follower", "item", F.coalesce("parts", F.lit(1)).alias("parts")).withColumn("part", F.expr("pmod(xxhash64(item), parts)"))
    one = dealt.select("follower", F.col("item").alias("x"), F.col("part").alias("i"), F.explode(F.expr("sequence(part, parts - 1)")).alias("j"))
    two = dealt.select("follower", F.col("item").alias("y"), F.explode(F.expr("sequence(0L, part)")).alias("i"), F.col("part").alias("j"))
    met = one.join(two, ["follower", "i", "j"]).where("i < j or x < y")
    return met.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("shared"))


def most_alike(follows: DataFrame, k: int, tile: int = 1000) -> DataFrame:
    """For each ``item`` the ``k`` others with the largest share of common followers among the followers of either.

    Columns are ``item, rank, other, shared, score``. Ties go to the smaller item. Repeated rows count once, rows with a
    null not at all, and items that share no follower never meet.
    """
    follows = follows.select("follower", "item").dropna().distinct()
    size = follows.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = (pairs_in_common(follows, tile).join(size.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a")
             .join(size.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other"))))
    scored = pairs.select(ways.alias("way"), "shared", (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("score"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "other")
    return scored.select("way.*", "shared", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item", "rank", "other", "shared", "score")
