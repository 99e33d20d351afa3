"""Urls, tokens, segmentations, mixing and learned labels."""

import gc
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeflow.llm import jobs, language_spans, quality, segmentation, source_mixing, text, token_counts, toxicity, url_rules
from changeflow.llm.labelled import labelled_texts, scorer

ODD_TEXTS = ["", None, " ", "a", "  two  spaces \n\n and\tlines \n", "don't STOP 123 it's", "日本語のテキスト 한국어", "x<|endoftext|>y", "é à  z　", "a\r\nb \x1c c\x85d",
             "no_break" * 500, "😀 emoji 👩‍👩‍👧", "tab\t\t end   "]


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    want = {
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "HTTP://WWW.Example.ORG/es/?q=/": ("www.example.org", "/es/", "example.org/es/", "block"),
        "https://a.b.example.org/en/123#x": ("a.b.example.org", "/en/123", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://shop.com/de/x": ("shop.com", "/de/x", "com/de/", "block"),
        "http://shop.com/DE/x": ("shop.com", "/DE/x", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://?": ("", "", None, "allow"),
        "http://é.com/de/\n": ("é.com", "/de/\n", "com/de/", "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(want)], "page_id long, url string, key string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark, pages, jobs.URL_RULES).collect()}
    assert got == dict(enumerate(want.values()))


def test_a_cascade_has_no_errors_on_known_keys(spark):
    keys = spark.range(6000).selectExpr("concat('key', id) AS key", "id")
    listed = keys.where("id % 9 = 0")
    filters = url_rules.build_cascade(spark, listed, keys)
    rows = keys.selectExpr("id", "xxhash64(key) AS one", "xxhash64(key, 1) AS two").toPandas()
    assert len(filters) > 1
    assert (url_rules.in_cascade(filters, rows["one"].to_numpy(), rows["two"].to_numpy()) == (rows["id"] % 9 == 0)).all()


def test_long_texts_reach_python_a_few_at_a_time(spark):
    scorer(spark, None)

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = spark.range(0, 100, 1, 1).selectExpr("id", "repeat('word ', IF(id = 50, 2000000, 40000)) AS text")
    got = {r.id: r.held for r in texts.select("id", batch_bytes("text").alias("held")).collect()}
    assert len(got) == 100 and max(got[0], got[99]) < 6e6 and got[50] >= 1e7  # a text is never cut
    held = texts.where("id <> 50").select("text").mapInArrow(lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert sum(r.n for r in held) > 19e6 and max(r.n for r in held) < 6e6


def test_a_worker_keeps_one_model_at_a_time(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(0, 64, 1, 16).selectExpr("id AS doc_id", "concat('some words ', id) AS text")

    def held(batches):
        known = [o for o in gc.get_objects() if type(o).__name__ in ("PieceLengths", "Lattices")]
        yield pa.record_batch({"n": [len(known)]})

    token_counts.token_counts(spark, docs, path).agg(F.sum("n_tokens")).collect()
    assert segmentation.sample_segmentations(spark, docs, jobs.piece_model()).where("restored").count() == 128
    assert max(r.n for r in docs.mapInArrow(held, "n long").collect()) == 1


def test_token_counts_equal_the_tokenizer(spark, sf0001):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(spark, docs, path).collect()}
    encode = Tokenizer.from_file(path).encode
    assert got == {i: (len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_segmentations_differ_and_decode_to_the_text(spark):
    model = jobs.piece_model()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, rank int")
    found = segmentation.sample_segmentations(spark, docs, model, 3)
    rows = found.withColumn("text", segmentation.decode(spark, "pieces", model)).collect()
    assert all(r.text == (ODD_TEXTS[r.doc_id] or "") and r.restored for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    again = segmentation.sample_segmentations(spark, docs.repartition(3), model, 3).collect()
    assert {(r.doc_id, r.rank): tuple(r.pieces) for r in again} == {(r.doc_id, r.rank): tuple(r.pieces) for r in rows}


def test_segmentations_are_drawn_without_replacement():
    lattices, n = segmentation.Lattices(jobs.piece_model()), 8000
    keys = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(7919)
    first, second, chance = Counter(), Counter(), {}
    for one, two in segmentation.sample_texts(lattices, ["ings"] * n, keys, 2):
        for (pieces, log, _), seen in ((one, first), (two, second)):
            seen[tuple(pieces)] += 1
            chance[tuple(pieces)] = math.exp(log)
    assert sum(chance.values()) == pytest.approx(1, abs=1e-3)
    for pieces, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != pieces)
        assert first[pieces] / n == pytest.approx(p, abs=0.02)
        assert second[pieces] / n == pytest.approx(after, abs=0.02)


def test_inclusion_scores_weigh_samples_back_to_the_whole():
    lattices, n = segmentation.Lattices(jobs.piece_model()), 8000
    keys = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(104729)
    weight = Counter()
    for found in segmentation.sample_texts(lattices, ["ings"] * n, keys, 3):
        for pieces, log, included in found:
            weight[tuple(pieces)] += math.exp(log - included) / n
    assert sum(weight.values()) == pytest.approx(1, abs=0.03)
    chance = {tuple(p): math.exp(log) for f in segmentation.sample_texts(lattices, ["ings"] * 500, keys[:500], 3) for p, log, _ in f}
    assert all(weight[p] == pytest.approx(chance[p], abs=0.03) for p in chance)


def test_samples_do_not_depend_on_what_the_cache_has_forgotten(monkeypatch, sf0001, spark):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()]
    keys = np.arange(1, len(texts) + 1, dtype=np.uint64)
    whole = list(segmentation.sample_texts(segmentation.Lattices(jobs.piece_model()), texts, keys, 2))
    monkeypatch.setattr(segmentation, "CACHED_CHUNKS", 200)
    small = segmentation.Lattices(jobs.piece_model())
    for n, want in enumerate(whole):
        got, = segmentation.sample_texts(small, texts[n:n + 1], keys[n:n + 1], 2)
        assert [p.tolist() for p, _, _ in got] == [p.tolist() for p, _, _ in want]


def mixing_docs(spark):
    rows = [(i, "w " * (i % 7 + 1) + "end", "large" if i % 10 else None if i % 20 else "small") for i in range(4000)]
    return spark.createDataFrame([*rows, (9001, None, "large"), (9002, "", "empty")], "doc_id long, text string, source string")


def test_mixing_keeps_every_document_and_limits_repeats(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_ROWS", 50)
    got = source_mixing.mix_sources(spark, mixing_docs(spark), jobs.tokenizer_file(), most_repeats=1.5).toPandas()
    assert got["doc_id"].nunique() == 4002 and got["_place"].between(0, 1).all()
    got["words"] = got["text"].fillna("").str.split().str.len()
    first = got[got["_pass"] == 0].groupby("source", dropna=False)["words"].sum()
    uses = got.groupby("source", dropna=False)["words"].sum() / first
    assert uses["large"] == 1 and uses["small"] == pytest.approx(1.5, abs=0.05)
    early = got[got["_place"] < 0.5].groupby("source")["words"].sum() / got.groupby("source")["words"].sum()
    assert early["large"] == pytest.approx(0.5, abs=0.06) and early["small"] == pytest.approx(0.5, abs=0.12)


def test_mixing_to_equal_weights_within_a_budget(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_ROWS", 50)
    got = source_mixing.mix_sources(spark, mixing_docs(spark), jobs.tokenizer_file(), most_repeats=None, entropy=1.0, budget=6000).toPandas()
    words = got["text"].fillna("").str.split().str.len().groupby(got["source"].fillna("null")).sum()
    assert all(words[s] == pytest.approx(2000, abs=10) for s in ("large", "small", "null"))


def test_mixing_weighs_texts_without_spaces_by_their_tokens(spark):
    rows = [(i, (" " if i % 2 else "\n").join(["w"] * 20), "words" if i % 2 else "lines") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = source_mixing.mix_sources(spark, docs, jobs.tokenizer_file()).toPandas().groupby("source").size()
    assert uses["lines"] == 300 and uses["words"] == pytest.approx(450, abs=2)


def auc(scores, labels):
    rank = np.argsort(np.argsort(scores)) + 1
    n = labels.sum()
    return (rank[labels == 1].sum() - n * (n + 1) / 2) / n / (len(labels) - n)


@pytest.mark.parametrize("module, label, least", [(toxicity, "toxic", 0.8), (quality, "quality", 0.97)])
def test_learned_scores_rank_held_out_documents(spark, sf001, module, label, least):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    score = scorer(spark, module.fit(labelled_texts(docs, labels, label, jobs.learned_from(3, 1))))
    rows = docs.select("doc_id", score("text").alias("score")).join(labels, "doc_id").toPandas()
    rows = rows[[zlib.crc32(str(i).encode()) % 3 == 1 for i in rows["doc_id"]]]
    assert auc(rows["score"].to_numpy(), rows[label].to_numpy()) > least


@pytest.mark.parametrize("module", [toxicity, quality])
def test_scores_without_anything_to_learn_are_all_equal(module):
    for labels in ([], [1, 1]):
        model = module.fit(pa.table({"text": pa.array(["a b"] * len(labels), pa.string()), "label": pa.array(labels, pa.int64())}))
        scores = model.score(pa.array(["", None, "some words", "x " * 5000]))
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 1


def test_languages_of_held_out_and_mixed_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    en, de = (docs.where(f"lang = '{x}' and length(text) between 400 and 1500").orderBy("doc_id").first().text for x in ("en", "de"))
    extra = spark.createDataFrame([(-1, en + " " + de, None), (-2, None, "en"), (-3, "12 34 !?", "en"), (-4, "", "de")], "doc_id long, text string, lang string")
    found = language_spans.predict_languages(spark, docs.select("doc_id", "text", "lang").unionByName(extra), jobs.learned_from(4, 2))
    rows = {r.doc_id: r for r in found.collect()}
    assert [s.lang for s in rows[-1].spans] == ["en", "de"]
    assert [(rows[i].lang_pred, rows[i].score) for i in (-2, -3, -4)] == [("und", 0.0)] * 3
    held = [(r.lang, rows[r.doc_id].lang_pred) for r in docs.collect() if r.lang and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([a == b for a, b in held]) > 0.95


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, "the cat and the dog sat on the mat", "en") for i in range(6000)]
    rows += [(i, "kissa ja koira istuivat matolla yhdessä", "fi") for i in range(6000, 6004)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_spans.predict_languages(spark, docs, F.lit(True), most=200)
    assert {(r.lang, r.lang_pred) for r in found.join(docs, "doc_id").select("lang", "lang_pred").distinct().collect()} == {("en", "en"), ("fi", "fi")}
    known = docs.withColumnRenamed("doc_id", "_id")
    assert text.bounded_sample(known, "_id", 200).where("lang = 'fi'").count() == 0
    assert 150 < text.sample_of_each(spark, known, "_id", "lang", 200).count() < 250


def test_viterbi_equals_all_labelings():
    from itertools import product

    scores = np.random.default_rng(4).normal(size=(6, 3)).astype(np.float32) * 3
    best = max(product(range(3), repeat=6), key=lambda x: sum(scores[i, k] for i, k in enumerate(x)) - 2 * sum(a != b for a, b in zip(x, x[1:])))
    assert tuple(language_spans.viterbi(scores, np.array([0, 6]), 2.0)) == best
