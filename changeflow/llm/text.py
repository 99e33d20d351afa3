"""Words of whole texts as 64-bit hashes, computed for many texts at once, and samples of bounded size.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return; A-Z count
as lower case. Hashing works on the UTF-8 bytes that Arrow already holds, so no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.worker import kept

SLICE_BYTES = 1 << 21
SHORT = 1 << 12
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20250101)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, for positions up to ``n``. Those for longer texts aren't kept."""
    powers = kept.get("powers")
    if powers is None or len(powers[0]) < n:
        size, powers = SHORT if n <= SHORT else max(n, SLICE_BYTES), []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            powers.append(np.multiply.accumulate(steps))
        if size <= SLICE_BYTES:
            kept["powers"] = powers
    return powers[0], powers[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (nulls count as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``most`` bytes of text at a time; a longer text stays whole."""
    _, at = utf8(batch.column(batch.schema.get_field_index(column)))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def word_starts(data: np.ndarray, at: np.ndarray, gaps: np.ndarray = IS_SPACE) -> np.ndarray:
    """Positions at which words start, that is bytes outside ``gaps``; a word never spans two texts."""
    word = ~gaps[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    text_starts = at[:-1][at[:-1] < len(data)]
    first[text_starts] = word[text_starts]
    return np.flatnonzero(first)


def word_hashes(data: np.ndarray, at: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and for each text the index of its first word (one more entry at the end)."""
    starts = word_starts(data, at, gaps)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    power, inverse = _power_tables(len(data))
    values = np.where(gaps, 0, _BYTE_VALUE[LOWER]).astype(np.uint64)[data]
    values *= power[:len(data)]
    return mix(np.add.reduceat(values, starts) * inverse[starts]), np.searchsorted(starts, at)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and starts, as :func:`utf8` gives them, of about ``most`` bytes of consecutive texts at a time."""
    data, at = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def crc_fold(key: str, folds: int) -> Column:
    """Remainder that deals rows into folds by the CRC-32 of the key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key`` alike in every run; all rows if there are no more."""
    total = rows.count()
    if total <= most:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(steps)) < int(steps * most / total))


def sample_of_each(spark: SparkSession, rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key`` alike in every run; all rows if there are no more.

    Half of them are shared out equally among the groups, so that a rare group keeps its rows however large the table
    is. What is left, with the shares that small groups can't fill, is drawn evenly over the other rows. Every group
    keeps at least one row. What is broadcast has one row for each group.
    """
    steps = 1 << 30
    turn = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(steps))
    groups = rows.groupBy(group).agg(F.count("*"), F.min(turn)).collect()
    total = sum(n for _, n, _ in groups)
    if total <= most:
        return rows
    shares = [min(n, most / 2 / len(groups)) for _, n, _ in groups]
    rest = (most - sum(shares)) / (total - sum(shares))
    limits = [(name, max(first, int(steps * (share + (n - share) * rest) / n))) for (name, n, first), share in zip(groups, shares)]
    limits = spark.createDataFrame(limits, f"{group} {rows.schema[group].dataType.simpleString()}, _limit long")
    return rows.join(F.broadcast(limits), group).where(turn <= F.col("_limit")).select(rows.columns)
