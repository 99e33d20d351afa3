"""Mix the sources of a corpus by temperature, for training on a budget of tokens.

A source's weight is its share of all tokens raised to an exponent, over the sum of these. Exponent 1 keeps the
shares, 0 makes all sources equal. The exponent is bisected to the smallest that keeps repetition within a limit, or
to the one that gives a wanted entropy.

Documents are dealt into blocks. Every pass over a source visits its blocks, and the documents in each block, in
another order. A last partial pass takes blocks in its order until the source's budget is used, and part of the block
that crosses it. Only sums of blocks are ever ordered together, so a source may hold any number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.token_counts import token_counts
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

BLOCK_ROWS = 1000
BISECTIONS = 24


def _uniform(*what: Column) -> Column:
    return F.pmod(F.xxhash64(*what), F.lit(1 << 40)) / float(1 << 40)


def _entropy(total: float, logs: float) -> float:
    """Entropy of weights w / total, given the sum of w log w."""
    return math.log(total) - logs / total


def find_exponent(totals: DataFrame, most_repeats: float | None, entropy: float | None) -> float:
    """Exponent from 0 to 1 for sources with columns ``share``, of which each step reads only two sums.

    With ``most_repeats``: the smallest for which no source is repeated more than so many times as often as another.
    With ``entropy``: the one at which the weights have this part of the largest possible entropy.
    """
    n = totals.count()
    if n < 2:
        return 1.0

    def too_flat(power: float) -> bool:
        weight = F.pow("share", F.lit(power))
        if most_repeats is not None:
            low, high = totals.agg(F.min(weight / F.col("share")), F.max(weight / F.col("share"))).first()
            return high > low * most_repeats
        total, logs = totals.agg(F.sum(weight), F.sum(weight * F.log(weight))).first()
        return _entropy(total, logs) > entropy * _entropy(n, 0.0)

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(spark: SparkSession, docs: DataFrame, tokenizer_file: str, most_repeats: float | None = 1.5,
                entropy: float | None = None, budget: int | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Rows of ``docs``, each as often as its source's weight asks for, with ``_pass`` (from 0) and ``_place``.

    Sorting by ``_place`` (0 to 1) spreads every source evenly over the run. ``budget`` is the number of tokens to
    give out, as the tokenizer in ``tokenizer_file`` counts them; without it, the smallest at which every source is used
    whole at least once, so that no document is lost. Null sources are one source. Empty documents weigh nothing and
    come once a pass. Columns of ``docs`` named like the two new ones are replaced.
    """
    folder = run_folder(spark, "mixing")
    source, row = F.xxhash64(F.col(source_col), F.lit("source")), F.xxhash64(F.col(id_col), F.col(text_col))
    keyed = docs.select(F.struct(source.alias("_source"), row.alias("_row")).alias("at"), F.col(text_col).alias("text"))
    sizes = write_and_read(spark, token_counts(spark, keyed, tokenizer_file, "at").select("at.*", F.col("n_tokens").alias("tokens")), f"{folder}/sizes")
    blocks = sizes.count() // BLOCK_ROWS + 1
    block = F.pmod("_row", F.lit(blocks)).alias("_block")
    by_block = write_and_read(spark, sizes.groupBy("_source", block).agg(F.sum("tokens").alias("tokens")), f"{folder}/blocks")
    totals = by_block.groupBy("_source").agg(F.sum("tokens").alias("total")).where("total > 0")
    whole = totals.agg(F.sum("total")).first()[0] or 1
    totals = write_and_read(spark, totals.withColumn("share", F.col("total") / whole), f"{folder}/totals")
    power = find_exponent(totals, most_repeats if entropy is None else None, entropy)
    weight = F.pow("share", F.lit(power))
    norm, least = totals.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    budget = budget if budget is not None else whole * (norm or 1) / (least or 1)
    epochs = F.coalesce(F.round(weight / F.lit(norm or 1) * budget / F.col("total"), 9), F.lit(1.0))
    plan = by_block.join(totals.select("_source", "total", epochs.alias("epochs")), "_source", "left").fillna({"total": 0, "epochs": 1.0})
    last = F.floor("epochs")
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_block", last), "_block")
    plan = (plan.withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
            .withColumn("left", (F.col("epochs") - last) * F.col("total") - F.col("before"))
            .select("_source", "_block", "epochs", "left", F.col("tokens").alias("held")))
    plan = write_and_read(spark, plan, f"{folder}/plan")
    # Of the block that crosses the budget, documents come in their order until the rest is used.
    within = Window.partitionBy("_source", "_block").orderBy("turn", "_row").rowsBetween(Window.unboundedPreceding, 0)
    cut = (sizes.select("*", block).join(plan.where("left > 0 and left < held"), ["_source", "_block"])
           .withColumn("turn", _uniform(F.col("_row"), last)).withColumn("used", F.sum("tokens").over(within) - F.col("tokens"))
           .where(F.col("used") < F.col("left")).groupBy("_source", "_block").agg(F.max("turn").alias("cut")))
    plan = write_and_read(spark, plan.join(cut, ["_source", "_block"], "left").select("_source", "_block", "epochs", F.when(
        F.col("left") <= 0, -1.0).when(F.col("left") >= F.col("held"), 1.0).otherwise(F.coalesce("cut", F.lit(-1.0))).alias("cut")), f"{folder}/cuts")
    whole = F.struct(*[docs[c] for c in docs.columns if c not in ("_pass", "_place")]).alias("whole")
    dealt = docs.select(whole, source.alias("_source"), row.alias("_row")).withColumn("_block", F.pmod("_row", F.lit(blocks)))
    passes = last.cast("int") + (_uniform(F.col("_row"), last) <= F.col("cut")).cast("int")
    dealt = dealt.join(plan, ["_source", "_block"]).withColumn("_passes", passes).where("_passes > 0")
    dealt = dealt.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
    spot = (_uniform(F.col("_block"), F.col("_pass")) + _uniform(F.col("_row"), F.col("_pass")) / blocks) / (1 + 1 / blocks)
    part = F.least(F.lit(1.0), F.col("epochs") - F.col("_pass"))
    return dealt.withColumn("_place", (F.col("_pass") + spot * part) / F.col("epochs")).select("whole.*", "_pass", "_place")
