"""Exact nearest neighbours of binary codes by Hamming distance, with multi-index hashing.

A 64-bit code is cut into four segments, each with an index of its own. If two codes differ in at most 4 (r + 1) - 1
bits, some segment differs in at most r. A search therefore reads the index entries at segment distance 0, then 1, and
so on, measures whole distances, and stops once the k-th smallest is within what the entries read so far must hold.

Equal codes are one entry with its smallest ids. Entries are dealt into shards, each searched for all queries; the
best of every shard are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.embedding_dedup import matrix, usable
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

SEGMENTS, SEGMENT_BITS = 4, 16
SHARD_CODES = 250_000
BLOCK_QUERIES = 32  # searched at once, so that their candidates fit in memory even if all codes are alike
#: For each radius, the numbers that turn a segment into all segments at this distance.
_ALL = np.arange(1 << SEGMENT_BITS)
FLIPS = [_ALL[np.bitwise_count(_ALL) == radius] for radius in range(SEGMENT_BITS + 1)]


def segments(codes: np.ndarray) -> np.ndarray:
    """The segments of each code, as numbers."""
    return np.ascontiguousarray(codes).view(np.uint16).reshape(-1, SEGMENTS)


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, code) of every usable vector: the signs of its products with 64 random directions that never change."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            width = int(np.diff(column.offsets.to_numpy()).max(initial=1))
            directions = np.random.default_rng(11).standard_normal((64, 1 << 12))[:, :width] if width <= 1 << 12 \
                else np.random.default_rng(11).standard_normal((width, 64)).T
            bits = matrix(column, width) @ directions.T > 0
            code = (bits.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(code.view(np.int64))], ["id", "code"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.where(F.col("id").isNotNull() & usable("vector")).mapInArrow(codes, "id long, code long")


class CodeIndex:
    """Distinct codes, each with the sorted ids that have it, indexed by each of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, id_starts: np.ndarray):
        self.codes, self.ids, self.id_starts = codes, ids, id_starts
        self.held = np.diff(id_starts)
        self.orders, self.starts = [], []
        for values in segments(codes).T:
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.searchsorted(values[self.orders[-1]], np.arange((1 << SEGMENT_BITS) + 1)))

    def candidates(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query and a code whose closest segment differs in ``radius`` bits, with their whole distances."""
        found = []
        for s, (order, starts) in enumerate(zip(self.orders, self.starts)):
            values = segments(queries)[:, s, None] ^ FLIPS[radius]
            first, n = starts[values].ravel(), (starts[values + 1] - starts[values]).ravel()
            full = np.flatnonzero(n)
            first, n, query = first[full], n[full], full // len(FLIPS[radius])
            rows = order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            query = np.repeat(query, n)
            apart = np.bitwise_count(segments(self.codes[rows] ^ queries[query]))
            new = (apart[:, :s] > radius).all(1) & (apart[:, s:] >= radius).all(1)  # else another segment has found it
            found.append((query[new], rows[new], apart[new].sum(1, dtype=np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest ids of each query: query numbers, ids and distances, ordered by query, distance and id."""
        open_, pairs, done = np.arange(len(queries)), tuple(np.zeros(0, np.int64) for _ in range(3)), []
        for radius in range(SEGMENT_BITS + 1):
            query, rows, far = self.candidates(queries[open_], radius)
            pairs = tuple(np.concatenate(x) for x in zip(pairs, (open_[query], rows, far)))
            sure = pairs[2] < SEGMENTS * (radius + 1)
            covered = np.bincount(pairs[0][sure], self.held[pairs[1][sure]], len(queries)) >= k
            if radius == SEGMENT_BITS:
                covered[open_] = True
            ready = covered[pairs[0]]
            done.append(tuple(x[ready] for x in pairs))
            pairs, open_ = tuple(x[~ready] for x in pairs), open_[~covered[open_]]
            if not len(open_):
                break
        query, rows, far = (np.concatenate(x) for x in zip(*done))
        # Codes no farther than the one that holds the k-th id, then their ids.
        order = np.lexsort((far, query))
        query, rows, far = query[order], rows[order], far[order]
        before = np.cumsum(self.held[rows]) - self.held[rows]
        before -= before[np.searchsorted(query, query)]
        last = np.full(len(queries), -1)
        np.maximum.at(last, query[before < k], far[before < k])
        near = far <= last[query]
        query, rows, far = query[near], rows[near], far[near]
        n = self.held[rows]
        ids = self.ids[np.repeat(self.id_starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        query, far = np.repeat(query, n), np.repeat(far, n)
        order = np.lexsort((ids, far, query))
        query, ids, far = query[order], ids[order], far[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], ids[best], far[best]


def nearest(spark: SparkSession, base: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` rows of ``base`` nearest to each row of ``queries``, itself left out.

    Both have columns id and code; rows where one is null are left out. Ties go to the smaller id. Rows that repeat
    an id and a code count once.
    """
    folder = run_folder(spark, "hamming")
    base, queries = (x.where("id is not null and code is not null").select("id", "code") for x in (base, queries))
    # One more than k, as a query may find itself. Spark drops the rest of a frequent code before the shuffle.
    by_code = Window.partitionBy("code").orderBy("id")
    entries = (base.distinct().withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1)
               .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    entries = write_and_read(spark, entries, f"{folder}/entries")
    asked = write_and_read(spark, queries.distinct(), f"{folder}/queries")
    shards = entries.count() // SHARD_CODES + 1
    # With fewer shards than tasks, each shard is searched by several tasks with a block of the queries each.
    blocks = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    number = lambda column, most: F.pmod(F.xxhash64("code"), F.lit(most)).cast("int").alias(column)
    every = lambda column, most: F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias(column)
    dealt = entries.select("code", "ids", number("shard", shards), every("block", blocks))
    spread = asked.select("code").distinct().select("code", number("block", blocks), every("shard", shards))

    def search(wanted: pa.Table, held: pa.Table) -> pa.Table:
        asked = wanted.column("code").to_numpy()
        found = [tuple(np.zeros(0, np.int64) for _ in range(3))]
        if held.num_rows:
            lists = held.column("ids").combine_chunks()
            index = CodeIndex(held.column("code").to_numpy().view(np.uint64), lists.flatten().to_numpy(),
                              lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py())
            for at in range(0, len(asked), BLOCK_QUERIES):
                query, ids, far = index.nearest(asked[at:at + BLOCK_QUERIES].view(np.uint64), k + 1)
                found.append((asked[query + at], ids, far))
        return pa.table(dict(zip(("code", "ids", "far"), map(np.concatenate, zip(*found)))))

    found = (spread.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
             .applyInArrow(search, "code long, ids long, far long"))
    merged = found.groupBy("code").agg(F.collect_list(F.struct(F.col("far").cast("int").alias("far"), "ids")).alias("near"))
    merged = write_and_read(spark, merged.select("code", F.slice(F.array_sort("near"), 1, k + 1).alias("near")), f"{folder}/merged")
    own = asked.join(merged, "code").select(F.col("id").alias("query_id"), F.slice(F.filter(
        "near", lambda x: x["ids"] != F.col("id")), 1, k).alias("near"))
    return own.select("query_id", F.posexplode("near").alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("x.ids").alias("id"), F.col("x.far").alias("distance"))
