"""Language of texts, word by word, so that mixed texts fall into spans.

A word's script leaves only the languages written in it. Among these, each word is scored by its letter triples. A
Viterbi pass then labels all words of a text so that the sum of scores is largest, where every change of language
costs a penalty. Many texts are labelled side by side, one word of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.text import LOWER, sample_of_each, text_slices, word_starts

MOST_TEXTS = 4000
TRIPLE_BITS = 16
SWITCH = 8.0
BATCH_BYTES = 1 << 25
UNKNOWN = "und"
_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: First byte of a letter in UTF-8, by script.
SCRIPTS = {"latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF], "cyrillic": range(0xD0, 0xD4),
           "armenian and hebrew": range(0xD4, 0xD8), "arabic": range(0xD8, 0xDE), "indic and thai": [0xE0], "kana": [0xE3],
           "han": range(0xE4, 0xEA), "hangul": range(0xEA, 0xEE)}
_SCRIPT = np.full(256, len(SCRIPTS))
for _k, _bytes in enumerate(SCRIPTS.values()):
    _SCRIPT[list(_bytes)] = _k


def letter_triples(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each byte of a word with its neighbours; where each word's bytes start among these; its script; and
    the first word of each text."""
    low = np.where(_GAPS, 0, LOWER)[data].astype(np.uint32)
    accented = np.zeros(len(low), bool)
    accented[1:] = (low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] < 0x9F)
    low[accented] += 0x20  # capital letters with accents
    wide = np.concatenate([[0], low, [0]]).astype(np.uint32)
    triple = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    starts = word_starts(data, at, _GAPS)
    inside = ~_GAPS[data]
    place = np.cumsum(inside)
    return (triple >> np.uint32(32 - TRIPLE_BITS))[inside], place[starts] - 1, _SCRIPT[data[starts]], np.searchsorted(starts, at)


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word. ``scores`` has a row for each word, ``first`` each text's first word."""
    n, label = np.diff(first), np.zeros(len(scores), np.int16)
    order = np.argsort(-n, kind="stable")
    start, running = first[:-1][order], np.searchsorted(-n[order], -np.arange(n.max(initial=0)), "left")
    best, stay = np.zeros(len(scores), np.int16), np.ones(scores.shape, bool)
    total = np.zeros((len(n), scores.shape[1]), np.float32)
    for t, k in enumerate(running.tolist()):
        rows, now = start[:k] + t, total[:k]
        top = now.max(1, keepdims=True) - switch
        best[rows], stay[rows] = now.argmax(1), now >= top
        total[:k] = np.maximum(now, top) + scores[rows]
    current = total.argmax(1).astype(np.int16)
    for t in range(len(running) - 1, -1, -1):
        k = running[t]
        rows, own = start[:k] + t, current[:k]
        label[rows] = own
        current[:k] = np.where(stay[rows, own], own, best[rows])
    return label


@dataclass
class LanguageModel:
    names: list[str]
    weights: np.ndarray   # log-probability of each letter triple in each language, less the mean
    written: np.ndarray   # whether a script is used by a language

    def word_scores(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        triples, starts, script, first = letter_triples(data, at)
        if not len(starts):
            return np.zeros((0, len(self.names)), np.float32), first
        scores = np.add.reduceat(self.weights[triples], starts, axis=0)
        return np.where(self.written[script], scores, np.where(self.written[script].any(1, keepdims=True), -2 * SWITCH, 0)).astype(np.float32), first

    def label(self, texts: pa.Array) -> Iterator[tuple[str, float, list[dict]]]:
        """Main language, its share of the words, and spans (language, first word, number of words) of every text."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        done = 0
        for data, at in text_slices(texts, BATCH_BYTES):
            parts = [self.word_scores(data[at[a]:at[b]], at[a:b + 1] - at[a]) for a, b in _runs(at)]
            scores = np.concatenate([s for s, _ in parts])
            counts = np.concatenate([np.diff(f) for _, f in parts])
            first = np.concatenate([[0], np.cumsum(counts)])
            labels = viterbi(scores, first)
            change = np.ones(len(labels), bool)
            change[1:] = labels[1:] != labels[:-1]
            change[first[:-1][counts > 0]] = True
            spans = np.flatnonzero(change)
            ends, text_spans = np.append(spans[1:], len(labels)), np.searchsorted(spans, first)
            for d in range(len(counts)):
                if not letters[done + d] or not self.names:
                    yield UNKNOWN, 0.0, []
                    continue
                own = range(text_spans[d], text_spans[d + 1])
                held = np.zeros(len(self.names))
                for s in own:
                    held[labels[spans[s]]] += ends[s] - spans[s]
                yield (self.names[int(held.argmax())], float(held.max() / max(1, held.sum())),
                       [{"lang": self.names[labels[spans[s]]], "first_word": int(spans[s] - first[d]), "words": int(ends[s] - spans[s])} for s in own])
            done += len(counts)


def _runs(at: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, end
        row = end


def fit(sample: pa.Table) -> LanguageModel:
    """Learn letter triples and scripts from columns text and lang."""
    langs = sample.column("lang").to_pylist()
    names = sorted(set(langs))
    counts, scripts = np.zeros((1 << TRIPLE_BITS, len(names))), np.zeros((len(SCRIPTS) + 1, len(names)))
    for k, name in enumerate(names):
        own = sample.column("text").filter(pa.array([x == name for x in langs])).combine_chunks()
        for data, at in text_slices(own):
            triples, _, script, _ = letter_triples(data, at)
            counts[:, k] += np.bincount(triples, minlength=len(counts))
            scripts[:, k] += np.bincount(script, minlength=len(scripts))
    logs = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * len(counts)))
    return LanguageModel(names, (logs - logs.mean(1, keepdims=True)).astype(np.float32), scripts > 0.01 * scripts.sum(0))


def predict_languages(spark: SparkSession, docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", most: int = MOST_TEXTS) -> DataFrame:
    """Id, ``lang_pred``, ``score`` (share of the words) and ``spans`` of every row of ``docs``.

    The model is fitted to at most about ``most`` rows for which ``learn`` holds and text and language aren't null,
    among them rows of every language.
    ``und`` is returned for null texts, texts without letters, and all texts if there is nothing to learn from.
    """
    known = docs.where(learn & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample_of_each(spark, known, "_id", "lang", most)
    model = spark.sparkContext.broadcast(fit(sample.select("text", "lang").toArrow()))
    kind = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, first_word: int, words: int>>>"
    arrow = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
        [("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])))])

    @F.arrow_udf(kind)
    def label(texts: pa.Array) -> pa.Array:
        return pa.array([{"lang_pred": a, "score": b, "spans": c} for a, b, c in model.value.label(texts)], arrow)

    return docs.select(id_col, label(text_col).alias("found")).select(id_col, "found.*")
