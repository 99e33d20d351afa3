"""Groups of spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

If two words are so near, either the first half of a word or its second half stands unchanged in the other. So the
vocabulary is searched from both ends: a search matches one half exactly and goes on through the other half with one
error allowed. Each end has its own index, over the words or over their mirror images, as a search never turns round.

An index is the Burrows-Wheeler transform of a piece of the vocabulary, with delimiters around the words. The words
that start with what has been matched so far are a range of ranks among its suffixes, and one more letter narrows the
range by two look-ups. All words that start alike stand together in the order of the vocabulary, so a word is looked up
only in the pieces that its half can be in. Pieces have a bounded size, whatever the vocabulary's.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.bpe import windows
from changeflow.llm.text import slices
from changeflow.operators.sizing import global_row_number
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
INDEX_WORDS = 20_000
BATCH = 20_000
_LAST = "\U0010FFFF"


def document_words(docs: DataFrame, least: int = LEAST_LETTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``word`` and ``times`` for the distinct words of each document with ``least`` letters or more.

    A word is a run of Latin letters; only A-Z are lower-cased. Null texts have no words. Other columns aren't read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, words, times = [], [], []
                for row, text in enumerate(part.column("text")):
                    found = Counter()
                    for window in windows((text.as_py() or "").encode().lower().decode()):  # of bytes, lower() changes A-Z only
                        found.update(RUN.findall(window))
                    kept = [w for w in found if len(w) >= least]
                    rows += [row] * len(kept)
                    words += kept
                    times += map(found.__getitem__, kept)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows, pa.int64())), pa.array(words, pa.string()),
                                                  pa.array(times, pa.int64())], ["id", "word", "times"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, word string, times long")


class Index:
    """Suffix ranks over the mirror images of ``words`` (all different), each after a delimiter, read in a circle."""

    def __init__(self, words: list[str]):
        code = np.frombuffer("".join("\0" + w[::-1] for w in words).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(code, return_inverse=True)
        self.n, self.starts = len(text), np.flatnonzero(text == 0)
        rank, step, longest = text.astype(np.int64), 1, max(map(len, words)) + 2
        while True:  # ranks by the first 1, 2, 4 ... symbols; beyond a word's length, order doesn't matter
            key = rank * self.n + np.roll(rank, -step)
            order = np.argsort(key, kind="stable")
            rank = np.empty(self.n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            step *= 2
            if step >= longest:
                break
        self.order, self.before = order, text[order - 1]
        self.keys = np.sort(self.before * (self.n + 1) + np.arange(self.n))

    def codes(self, text: str) -> np.ndarray:
        """Numbers of the letters of ``text``; one past the last for letters that no word holds."""
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, code), len(self.letters) - 1)
        return np.where(self.letters[at] == code, at, len(self.letters))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ranks after one more letter; low = high if there is no such word."""
        return np.searchsorted(self.keys, letter * (self.n + 1) + low), np.searchsorted(self.keys, letter * (self.n + 1) + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters go on from each range, as (number of the range, letter)."""
        size, many = high - low, len(self.letters)
        few, wide = np.flatnonzero(size <= many), np.flatnonzero(size > many)
        at = np.repeat(low[few] - np.cumsum(size[few]) + size[few], size[few]) + np.arange(size[few].sum())
        found = np.unique(np.concatenate([np.repeat(few, size[few]) * many + self.before[at], (wide[:, None] * many + np.arange(many)).ravel()]))
        found = found[found % many > 0]  # 0 is the delimiter
        return found // many, found % many


def one_error(index: Index, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) of numbers that differ by one letter, where the first ``exact`` letters of the query stand."""
    size = np.array([len(q) for q in queries])
    letters, first = np.append(index.codes("".join(queries)), 0), np.cumsum(size) - size
    q = np.arange(len(queries))
    low, high = np.zeros(len(q), np.int64), np.full(len(q), len(index.starts))
    done = []
    for i in range(int(exact.max())):  # the half that must stand
        short = exact[q] == i
        done.append((q[short], low[short], high[short]))
        q, low, high = q[~short], low[~short], high[~short]
        low, high = index.extend(low, high, letters[first[q] + i])
        on = low < high
        q, low, high = q[on], low[on], high[on]
    q, low, high = (np.concatenate(x) for x in zip(*done, (q, low, high)))
    at, wrong = exact[q], []
    while len(q):  # the other half: go on exactly, and leave with each possible error
        inner = at < size[q]
        wrong.append((q[inner], at[inner] + 1, low[inner], high[inner]))  # a letter is missing
        own, letter = index.next_letters(low, high)
        new_low, new_high = index.extend(low[own], high[own], letter)
        on = new_low < new_high
        own, letter, new_low, new_high = own[on], letter[on], new_low[on], new_high[on]
        wrong.append((q[own], at[own], new_low, new_high))  # a letter is added
        same = inner[own] & (letters[first[q[own]] + at[own]] == letter)
        other = inner[own] & ~same
        wrong.append((q[own[other]], at[own[other]] + 1, new_low[other], new_high[other]))  # a letter is replaced
        q, at, low, high = q[own[same]], at[own[same]] + 1, new_low[same], new_high[same]
    q, at, low, high = (np.concatenate(x) for x in zip(*wrong))
    hits = []
    while len(q):  # after the error everything must stand, up to the delimiter
        ended = at == size[q]
        low, high = index.extend(low, high, np.where(ended, 0, letters[first[q] + np.minimum(at, size[q] - 1)]))
        hit = ended & (low < high)
        hits.append(np.stack([q[hit], np.searchsorted(index.starts, index.order[low[hit]])]))
        on = ~ended & (low < high)
        q, at, low, high = q[on], at[on] + 1, low[on], high[on]
    return tuple(np.unique(np.concatenate(hits, axis=1), axis=1)) if hits else (q, q)


def _near(spark: SparkSession, words: DataFrame, mirrored: bool, index_words: int) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word, ``best`` (-n, word), of the near words that share the first
    half with it or, ``mirrored``, only the second."""
    turned = F.reverse("word") if mirrored else F.col("word")
    placed = global_row_number(spark, words.select("word", "n", turned.alias("turned")), ["turned"], "place")
    placed = write_and_read(spark, placed.withColumn("part", F.floor((F.col("place") - 1) / index_words)).drop("place"), run_folder(spark, "vocabulary"))
    # One word for each index, tens of thousands of times fewer than there are words.
    lows = [r.low for r in placed.groupBy("part").agg(F.min("turned").alias("low")).orderBy("part").collect()]

    @F.arrow_udf("array<long>")
    def parts(halves: pa.Array) -> pa.Array:
        return pa.array([range(max(0, bisect_right(lows, h) - 1), bisect_right(lows, h + _LAST)) for h in halves.to_pylist()], pa.list_(pa.int64()))

    half = F.floor(F.length("word") / 2)
    half = F.length("word") - half if mirrored else half
    asked = placed.select("word", "turned", F.lit(None).cast("long").alias("n"), F.explode(parts(F.substring("turned", F.lit(1), half.cast("int")))).alias("part"))

    def search(table: pa.Table) -> pa.Table:
        own = table.filter(table.column("n").is_valid())
        asks = table.filter(table.column("n").is_null()).column("turned").to_pylist()
        known, n = own.column("turned").to_pylist(), own.column("n").to_numpy()
        index, order = Index(known), np.empty(len(known), np.int64)
        order[np.argsort(np.array(own.column("word").to_pylist(), object), kind="stable")] = np.arange(len(known))
        out = []
        for top in range(0, len(asks), BATCH):
            some = asks[top:top + BATCH]
            size = np.array([len(s) for s in some])
            exact = size - size // 2 if mirrored else size // 2
            q, v = one_error(index, some, exact)
            if mirrored:  # those that share the first half too are found from the other end
                first = [not known[b].endswith(some[a][exact[a]:]) for a, b in zip(q.tolist(), v.tolist())]
                q, v = q[np.array(first, bool)], v[np.array(first, bool)]
            turn = np.lexsort((order[v], -n[v], q))
            q, v = q[turn], v[turn]
            start = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else q
            out += zip((some[a] for a in q[start].tolist()), np.diff(np.append(start, len(q))).tolist(), (-n[v[start]]).tolist(), (known[b] for b in v[start].tolist()))
        turn_back = (lambda w: w[::-1]) if mirrored else str
        return pa.table({"word": pa.array([turn_back(r[0]) for r in out], pa.string()), "n_near": pa.array([r[1] for r in out], pa.int64()),
                         "minus_n": pa.array([r[2] for r in out], pa.int64()), "near": pa.array([turn_back(r[3]) for r in out], pa.string())})

    found = placed.select("word", "turned", "n", "part").unionByName(asked).groupBy("part").applyInArrow(
        search, "word string, n_near long, minus_n long, near string")
    return found.select("word", "n_near", F.struct("minus_n", F.col("near").alias("word")).alias("best"))


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that lead on from each word of ``forms`` (word, form; no null, no circle)."""
    folder, turn = run_folder(spark, "forms"), 0
    state = write_and_read(spark, forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        turn += 1
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = write_and_read(spark, state.join(onward, "root", "left"), f"{folder}/{turn}")
        ended = state.where("next is not null").isEmpty()
        state = state.select("word", F.coalesce("next", "root").alias("root"))
        if ended:
            return state


def spelling_variants(spark: SparkSession, words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      index_words: int = INDEX_WORDS) -> DataFrame:
    """One row for every word of ``words`` (word, times; repeats add up) that has so many letters and occurrences.

    ``n`` counts its occurrences and ``n_near`` the words one letter away. ``form`` is the most frequent of these
    (of several the first in code-point order), if it occurs at least twice as often as the word, with ``form_n``
    occurrences; else null. ``root`` is where forms lead to from the word, or the word itself. Null words are left out.
    """
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("times").alias("n")).where(F.col("n") >= least_count)
    counts = write_and_read(spark, counts, run_folder(spark, "word-counts"))
    both = reduce(DataFrame.unionByName, [_near(spark, counts, mirrored, index_words) for mirrored in (False, True)])
    near = both.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    form = F.when(-F.col("best.minus_n") >= 2 * F.col("n"), F.col("best"))
    found = write_and_read(spark, counts.join(near, "word", "left").select(
        "word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-form["minus_n"]).alias("form_n")), run_folder(spark, "near-words"))
    roots = follow(spark, found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
