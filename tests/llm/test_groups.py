"""Near-copy groups, nearest codes and components against plain computations over all pairs."""

import re

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from changeflow.llm import embedding_dedup, graph, hamming_search, jaccard_join


def components_of(nodes, links):
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (200, 159), (7, 8)]
    got = {r.node: r.component for r in graph.components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    want = components_of({n for link in links for n in link} - {5}, links[:-3] + links[-2:])
    assert got == want


def text_rows():
    draw, rows = np.random.default_rng(1), []
    for group in range(12):
        words = [f"w{draw.integers(60)}" for _ in range(int(draw.integers(3, 90)))]
        for _ in range(6):
            copy = list(words)
            for _ in range(int(draw.integers(0, 4))):
                copy[int(draw.integers(len(copy)))] = f"x{draw.integers(30)}"
            rows.append(" ".join(copy))
    return [*rows, rows[0], rows[0].upper(), "", None, "  \n\t", "one two", "ONE  two\n", "É a b c d", "é a b c d", "x " * 3000]


def test_similar_groups_equal_all_pairs(spark):
    texts = text_rows()
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(
        spark, spark.createDataFrame(rows, "doc_id long, text string, one int")).collect()}
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = components_of(range(len(sets)), links)
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_a_family_cut_into_tiles_gives_the_same_groups(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(text_rows())), "doc_id long, text string")
    rows = lambda: sorted((r.doc_id, r.n_links, r.component_id) for r in jaccard_join.similar_groups(spark, docs).collect())
    whole = rows()
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 90)
    assert rows() == whole


@pytest.mark.parametrize("tile", [90, 400_000])
def test_every_link_of_a_document_counts(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    texts = text_rows()
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[30])]
    got = sorted((r.doc_id, r.n_links) for r in jaccard_join.similar_groups(
        spark, spark.createDataFrame([*rows, (None, texts[0])], "doc_id long, text string")).where("doc_id is not null").collect())
    sets = [shingles(t) for _, t in rows]
    near = [sum(bool(s and o) and 100 * len(s & o) >= 80 * len(s | o) for o in sets) - bool(s) for s in sets]
    assert max(near) > 3 and got == sorted((i, n) for (i, _), n in zip(rows, near))


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long), (2, long + " end"), (2, "quite another text of some words"), (1, long), (None, long), (None, long), (3, None), (4, "")]
    kept = jaccard_join.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (1, long), (2, "quite another text of some words"), (None, long), (None, long), (3, None), (4, "")]))


def test_texts_are_not_hashed_again_if_no_id_repeats(spark):
    texts = spark.createDataFrame([(1, "one text of five words"), (2, "one text of five words"), (3, "another")], "doc_id long, text string")
    kept = jaccard_join.keep_one_of_each_group(spark, texts)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert "EvalPython" not in kept._jdf.queryExecution().toString()


def test_no_rows_give_no_groups(spark):
    assert jaccard_join.similar_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_dedup.near_duplicates(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 16))
    rows = [base[i % 30] + draw.normal(size=16) * 0.12 * (i % 5) for i in range(200)]
    rows += [rows[0]] * 5 + [rows[1] * 3]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], 1) for i, v in enumerate([*rows, *odd])]


def test_near_vectors_equal_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 64)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(
        spark, spark.createDataFrame(vectors, "vec_id long, embedding array<float>, rep int")).collect()}
    x = np.array([v for _, v, _ in vectors[:206]])
    near = (x @ x.T) / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(x, axis=1) >= 0.9
    links = [(int(i), int(j)) for i, j in zip(*np.nonzero(near)) if i != j]
    low, n = components_of(range(len(vectors)), links), near.sum(1) - 1
    assert got == {i: (int(n[i]) if i < 206 else 0, low[i], low[i] == i) for i in range(len(vectors))}


def test_pairs_of_tiles_are_not_listed_by_the_driver(spark, vectors, monkeypatch):
    rows, made, create = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, rep int"), [], SparkSession.createDataFrame
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 16)
    monkeypatch.setattr(SparkSession, "createDataFrame", lambda self, data, *a, **k: made.append(len(data)) or create(self, data, *a, **k))
    embedding_dedup.near_duplicates(spark, rows)
    assert made and max(made) <= len(vectors) / 16 + 1


def test_nearest_codes_equal_a_full_scan(spark, vectors):
    codes = hamming_search.sign_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, code int"), "vec_id", "embedding")
    assert codes.count() == 206
    got = {}
    for r in hamming_search.nearest(spark, codes, codes.where("id % 20 = 0"), 7).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    known = {r.id: r.code & (1 << 64) - 1 for r in codes.collect()}
    assert got == {q: sorted(((c ^ known[q]).bit_count(), i) for i, c in known.items() if i != q)[:7] for q in known if q % 20 == 0}


def test_fewer_codes_than_wanted_neighbours(spark):
    codes = spark.createDataFrame([(1, 0), (2, 0), (3, -1), (None, 1), (4, None)], "id long, code long")
    got = hamming_search.nearest(spark, codes, codes.where(F.col("id") == 1), 5).orderBy("rank").collect()
    assert [(r.id, r.distance) for r in got] == [(2, 0), (3, 64)]
