"""Keyed tables kept in levels, so that many small merges rewrite each row only a few times.

Levels carry like the digits of a binary counter: merge number n takes the rows of all levels below the lowest set bit of
n with it into the level of that bit, which holds nothing current. What ``number`` merges have written lies in the levels
of its set bits. A merge never writes what it reads, so it can be repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from changeflow.sinks.files import newest_version, write_table


def merge_level(spark: SparkSession, path: str, number: int, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``changes`` into the table at ``path`` as its merge ``number``, counted from 1.

    ``merge`` takes rows of several merges together and returns one row per key, in the columns of ``changes``.
    """
    level = (number & -number).bit_length() - 1
    lower = [spark.read.schema(changes.schema).parquet(f"{path}/level-{k}") for k in range(level)]
    write_table(merge(reduce(DataFrame.unionByName, lower, changes)), f"{path}/level-{level}")
    write_table(spark.range(0, 1, 1, 1), f"{path}/merged/version-{number}")


def read_levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The current levels of the table at ``path``; a key may have a row in each."""
    number = newest_version(spark, f"{path}/merged")
    return [spark.read.parquet(f"{path}/level-{k}") for k in range(number.bit_length()) if number >> k & 1]
