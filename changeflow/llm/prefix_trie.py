"""Prefix tree of conversations: what a cache of shared beginnings would hold, and how many characters it would save.

A sequence of turns is named by the exclusive or of its turns' hashes, each bound to its place, so a conversation's
running value names all its prefixes at once, wherever it is cut. Equal names at a depth are one node.

Totals over subtrees follow the recursion of van Emde Boas trees. Blocks of twice 1, 2, 4 ... levels are cut at half
depth. Below the cut lies a forest for each cut prefix, above it one upper tree; both have their own totals already,
as all blocks of a size are worked on at once. The totals of a forest's roots are then added up under the name of their
cut prefix and grafted onto it and what lies above it, along the path of one conversation that runs through it. The
number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.operators.sizing import global_row_number
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

BLOCK_BITS = 9
ID_BITS = 12
NODE = ["depth", "one", "two"]
ABOVE = ["one_above", "two_above"]


def number_turns(spark: SparkSession, turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", keep: list[str] | None = None,
                 **more: F.Column) -> DataFrame:
    """``id``, ``position`` (from 1), ``role`` and ``text`` (null counts as empty) of every turn of a known conversation.

    Turns come in the order of ``order_col``, null first, and of role and text where it ties.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(order_col).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumns(more)
    placed = global_row_number(spark, rows, ["id", "turn", "role", "text"], "place", keep=["id", *(keep or ["role", "text"])])
    first = write_and_read(spark, placed.groupBy("id").agg(F.min("place").alias("first")), run_folder(spark, "first-turns"))
    return placed.join(first, "id").withColumn("position", F.col("place") - F.col("first") + 1).drop("place", "first")


def _paths(spark: SparkSession, turns: DataFrame, sequences: DataFrame | None, id_col: str, order_col: str) -> DataFrame:
    """A row for every prefix of every conversation: its name, the name of the prefix above, and whether it ends there."""
    hashes = {n: F.xxhash64(F.lit(n), "role", "text") for n in ("one", "two")}
    items = number_turns(spark, turns, id_col, order_col, [*hashes, "chars"], chars=F.char_length("text").cast("long"), **hashes)
    items = items.withColumns({n: F.xxhash64(n, "position") for n in hashes}).withColumn("block", F.shiftright("position", BLOCK_BITS))
    so_far = Window.partitionBy("id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = items.groupBy("id", "block").agg(*[F.bit_xor(n).alias(n) for n in hashes])
    carried = blocks.select("id", "block", *[F.coalesce(F.bit_xor(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in hashes])
    named = items.select("id", "block", "position", "chars", *[F.bit_xor(n).over(so_far).alias(f"{n}_here") for n in hashes], *hashes).join(carried, ["id", "block"])
    lengths = items.groupBy("id").agg(F.max("position").alias("n"))
    prefixes = named.select("id", F.col("position").alias("depth"), "chars", *[
        F.col(f"{n}_here").bitwiseXOR(F.col(f"{n}_before")).alias(n) for n in hashes], *[
        F.col(f"{n}_here").bitwiseXOR(F.col(f"{n}_before")).bitwiseXOR(F.col(n)).alias(f"{n}_above") for n in hashes])
    known = lengths if sequences is None else sequences.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct().join(lengths, "id", "full")
    zero = F.lit(0).cast("long")
    roots = known.select("id", zero.alias("depth"), zero.alias("chars"), *[zero.alias(c) for c in ("one", "two", *ABOVE)])
    ends = known.select("id", F.coalesce("n", zero).alias("depth"), F.lit(True).alias("ends"))
    return prefixes.unionByName(roots).join(ends, ["id", "depth"], "left")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, joined by commas in their order. Ids come in pieces of bounded length."""
    texts = ends.groupBy(*NODE, F.shiftright("id", ID_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *own, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done], pa.schema(
            [(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())]))

    ordered = texts.select(*NODE, "piece", "ids").repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.mapInArrow(digest, "depth long, one long, two long, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, sequences: DataFrame | None = None, id_col: str = "conv_id",
                order_col: str = "turn") -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (role and text), the empty one included.

    ``conv_id`` (smallest conversation that starts so) and ``depth`` name a node; ``parent_conv_id`` with one depth less
    is its parent. ``n_convs`` conversations start so, ``ends_sha256`` is the digest of the ids of those that are no
    longer. ``n_children`` counts next turns, ``n_leaves`` the childless nodes from here on. ``saved_tokens`` are the
    characters that needn't be read again from here on if every node is read once.

    ``sequences`` may list further ids, of conversations without turns. Turns without an id are left out. Repeated turns
    count each. Without conversations there are no nodes. Columns besides role, text and the two named aren't read.
    """
    folder = run_folder(spark, "prefix-trie")
    paths = write_and_read(spark, _paths(spark, turns, sequences, id_col, order_col), f"{folder}/paths")
    nodes = write_and_read(spark, paths.groupBy(*NODE, *ABOVE).agg(
        F.min("id").alias("id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")), f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(a).alias(n) for a, n in zip(ABOVE, NODE[1:])]).agg(
        F.count("*").alias("n_children"))
    nodes = write_and_read(spark, nodes.join(children, NODE, "left").fillna(0, ["n_children"]), f"{folder}/families")

    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    parts = [nodes.select("id", *NODE, *ABOVE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))]
    deepest, half = nodes.agg(F.max("depth")).first()[0] or 0, 1
    while half <= deepest:
        block = F.floor(F.col("depth") / (2 * half)).alias("block")
        below = reduce(DataFrame.unionByName, parts).where(F.col("depth") % (2 * half) == half)
        cut = below.groupBy("depth", *ABOVE).agg(F.min("id").alias("id"), *sums).select("id", block, "n_leaves", "saved_tokens")
        upper = paths.where(F.col("depth") % (2 * half) < half).select("id", block, *NODE, *ABOVE)
        grafted = cut.join(upper, ["id", "block"]).groupBy(*NODE, *ABOVE).agg(F.min("id").alias("id"), *sums)
        parts.append(write_and_read(spark, grafted, f"{folder}/grafted-{half}"))
        half *= 2

    totals = reduce(DataFrame.unionByName, parts).groupBy(*NODE).agg(*sums)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(n).alias(a) for a, n in zip(ABOVE, NODE[1:])], F.col("id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", *ABOVE], "left")
    found = write_and_read(spark, found, f"{folder}/parents").join(totals, NODE).join(_digests(paths.where("ends")), NODE, "left")
    return found.select(F.col("id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
