"""Allow and block lists for urls, looked up in cascades of Bloom filters.

A cascade says exactly, for every key that occurs in the corpus, whether it is listed. Its first filter holds the
listed keys; the second the other keys that pass the first; the third the listed keys that pass the second, and so on
until none is left. Keys are strings made of a host and the start of a path, such as ``example.org/es/``.

The filters are small enough to broadcast: their size follows from the number of listed keys, and is checked.
Building joins only the few keys that pass a filter; judging urls joins nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

MOST_BYTES = 256 << 20
Filter = tuple[np.ndarray, int, int]


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def _positions(one: np.ndarray, two: np.ndarray, bits: int, tests: int, level: int) -> np.ndarray:
    """Bit positions of keys, one row per key; each level of a cascade hashes anew."""
    k = np.arange(1, tests + 1, dtype=np.uint64) + np.uint64(level << 8)
    x = one.astype(np.int64).view(np.uint64)[:, None] ^ (two.astype(np.int64).view(np.uint64)[:, None] * (k * np.uint64(2) + np.uint64(1)))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) % np.uint64(bits)


def _passes(filter_: Filter, one: np.ndarray, two: np.ndarray, level: int) -> np.ndarray:
    words, bits, tests = filter_
    at = _positions(one, two, bits, tests, level)
    return ((words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).all(1)


def _build_filter(keys: DataFrame, count: int, rate: float, level: int) -> Filter:
    """A Bloom filter of ``keys``; tasks send only the words of the filter that they fill."""
    bits = max(64, math.ceil(-count * math.log(rate) / math.log(2) ** 2))
    tests = max(1, round(bits / max(count, 1) * math.log(2)))
    if bits > MOST_BYTES * 8:
        raise ValueError(f"{count} listed keys need a filter of {bits // 8 >> 20} MB, over the {MOST_BYTES >> 20} MB that are broadcast")

    def words(batches):
        for b in batches:
            at = _positions(b["one"].to_numpy(), b["two"].to_numpy(), bits, tests, level).ravel()
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "mask": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    filled = keys.select("one", "two").mapInPandas(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    out = np.zeros(bits // 64 + 1, np.uint64)
    out[filled["word"].to_numpy(int)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return out, bits, min(tests, 30)


def _passing(filter_: Filter, level: int):
    @F.pandas_udf("boolean")
    def passes(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(_passes(filter_, one.to_numpy(), two.to_numpy(), level))
    return passes


def build_cascade(spark: SparkSession, listed: DataFrame, others: DataFrame) -> list[Filter]:
    """Filters that tell the keys of ``listed`` from those of ``others`` without error (column ``key`` of each).

    The first filter lets so many other keys pass as there are listed ones; each later one lets half pass.
    """
    folder = run_folder(spark, "url-cascade")
    one, two = _hashes(F.col("key"))
    listed = write_and_read(spark, listed.where("key is not null").select("key").distinct().withColumns({"one": one, "two": two}), f"{folder}/0")
    others = others.where("key is not null").select("key").distinct().withColumns({"one": one, "two": two})
    inside, outside, n, total = listed, others, listed.count(), None
    filters: list[Filter] = []
    while n:
        level = len(filters)
        if level == 0:
            total = others.count()
            rate = min(0.5, max(1e-9, n * math.sqrt(0.5) / max(total, 1)))
        else:
            rate = 0.5
        new = _build_filter(inside, n, rate, level)
        filters.append(new)

        wrong = outside.where(_passing(new, level)("one", "two"))
        if level == 0:
            wrong = wrong.join(listed.select("key"), "key", "left_anti")
        wrong = write_and_read(spark, wrong, f"{folder}/{level + 1}")
        inside, outside, n = wrong, inside, wrong.count()
    return filters


def in_cascade(filters: list[Filter], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which keys are listed: those whose first failed filter is an even one, counted from one."""
    listed, open_ = np.full(len(one), len(filters) % 2 == 1), np.ones(len(one), bool)
    for level, filter_ in enumerate(filters):
        rows = np.flatnonzero(open_)
        stop = rows[~_passes(filter_, one[rows], two[rows], level)]
        listed[stop], open_[stop] = level % 2 == 1, False
    return listed


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` are (allow or block, host, start of path). A rule fits its host and all subdomains if the path starts
    with the rule's; the longest wins. A url that no rule fits has a null rule and is allowed, as it isn't listed.
    Null and malformed urls have an empty host and path. Rows that repeat are judged each; other columns aren't read.
    """
    table = spark.createDataFrame([(kind, host.lower() + path, host.count(".") + 1, len(path)) for kind, host, path in rules],
                                  "kind string, key string, labels int, length int")
    # Keys of a url that may be listed: one for each shape, that is number of host labels and length of path, in the list.
    shapes = sorted({(host.count(".") + 1, len(path)) for _, host, path in rules})
    host, path = url_parts(url_col)
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keys = F.array_distinct(F.array(*[F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)) for n, m in shapes]))
    urls = urls.withColumn("keys", keys if rules else F.array().cast("array<string>"))
    corpus = urls.select(F.explode("keys").alias("key")).distinct()
    known = spark.sparkContext.broadcast(build_cascade(spark, table, corpus))
    blocked = spark.sparkContext.broadcast(build_cascade(spark, table.where("kind = 'block'"), table.where("kind = 'allow'")))

    @F.pandas_udf("array<int>")
    def kinds(ones: pd.Series, twos: pd.Series) -> pd.Series:
        """0: not listed, 1: allowed, 2: blocked."""
        ends = np.cumsum(ones.map(len).to_numpy(int))
        one, two = np.concatenate([*ones, np.zeros(0, np.int64)]), np.concatenate([*twos, np.zeros(0, np.int64)])
        out = in_cascade(known.value, one, two) * (1 + in_cascade(blocked.value, one, two))
        return pd.Series(np.split(out.astype(np.int32), ends[:-1]) if len(ends) else [])

    one, two = F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit(1)))
    fits = F.filter(F.arrays_zip("keys", "kinds"), lambda x: x["kinds"] > 0)
    best = F.array_max(F.transform(fits, lambda x: F.struct(F.length(x["keys"]).alias("n"), x["keys"].alias("rule"), x["kinds"].alias("kind"))))
    return (urls.withColumn("kinds", kinds(one, two)).withColumn("best", best)
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.when(F.col("best.kind") == 2, "block").otherwise("allow").alias("verdict")))
