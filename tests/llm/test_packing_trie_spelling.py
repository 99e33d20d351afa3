"""Word ids, packing, prefix trees and spelling variants against plain computations on small made-up rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import bpe, packing, prefix_trie, spelling
from changeflow.llm.jobs import tokenizer_file

TEXTS = [None, "", " ", "It's a Straße, l'été… isn't 'SAID'?", "x<|endoftext|>y <|endoftext|>", "ét́ ́a 日本語 \x1c\x85b 12,5", "Σίσυφος ΣΑΣ İi",
         "word " * 3000, "a" * 9000]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file(name="word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aAbeésSßtTre'’, .-1́\n<|Ω×÷"), max_size=40))
def test_ids_of_any_text(library, text):
    with open(tokenizer_file(name="word_bpe_49k.json"), encoding="utf-8") as f:
        test_ids_of_any_text.ids = ids = getattr(test_ids_of_any_text, "ids", None) or packing.PieceIds(f.read())
    assert np.frombuffer(ids.of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_windows_join_to_the_text():
    text = "ab cd\nefghij k " * 5
    parts = list(bpe.windows(text, 7))
    assert "".join(parts) == text and len(parts) > 3 and all(p[0].isspace() for p in parts[1:])


def fewest(sizes, capacity):
    """The best number of sequences, by trying everything."""
    best, sizes = [len(sizes)], sorted(sizes, reverse=True)

    def place(k, bins):
        if len(bins) >= best[0]:
            return
        if k == len(sizes):
            best[0] = len(bins)
            return
        for b in {held: n for n, held in enumerate(bins) if held + sizes[k] <= capacity}.values():
            place(k + 1, [held + sizes[k] * (n == b) for n, held in enumerate(bins)])
        place(k + 1, [*bins, sizes[k]])

    place(0, [])
    return best[0]


def check_places(sequence, offset, size, capacity):
    end = defaultdict(int)
    for own, at, n in sorted(zip(sequence, offset, size)):
        assert at == end[own]
        end[own] += n
    assert max(end.values()) <= capacity
    return len(end)


def test_packing_is_as_good_as_trying_everything():
    draw = np.random.default_rng(5)
    improved = 0
    for _ in range(300):
        capacity = int(draw.integers(10, 100))
        sizes = draw.integers(max(1, capacity // 8), max(2, capacity * 2 // 3), int(draw.integers(1, 12)))
        used = check_places(*(x.tolist() for x in packing.pack_sizes(sizes, capacity)), sizes.tolist(), capacity)
        assert packing.fewest_possible(sizes, capacity) <= used == fewest(sizes.tolist(), capacity)
        improved += len(packing.best_fit(sorted(sizes.tolist(), reverse=True), capacity)) > used
    assert improved


def test_documents_packed_whole(spark, library):
    docs = [(n, text, "x", 1) for n, text in enumerate(TEXTS)] + [(3, TEXTS[3], "y", 2), (None, "no id", None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, ids string, sequence_id int")
    rows = packing.pack_documents(spark, frame, tokenizer_file(name="word_bpe_49k.json"), capacity=1000).collect()
    whole = defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        assert r.start == r.piece * 1000 and r.length == len(r.ids) / 4
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for key, text, *_ in docs:
        one = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert whole[key] == one * (2 if key == 3 else 1) or (key == 3 and sorted(whole[3]) == sorted(one * 2))
    used = check_places([r.sequence_id for r in rows], [r.offset for r in rows], [r.length for r in rows], 1000)
    assert used == packing.fewest_possible(np.array([int(r.length) for r in rows]), 1000)
    assert packing.pack_documents(spark, frame.limit(0), tokenizer_file(name="word_bpe_49k.json")).count() == 0


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node]))
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *totals[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefix_trie(spark):
    draw = np.random.default_rng(2)  # made-up turns
    conversations = {int(c): [("user" if d % 2 else "", "é" * int(draw.integers(0, 3))) for d in range(int(draw.integers(0, 21)))] for c in range(-20, 9000, 150)}
    conversations[7] = [("user", "a")] * 700
    conversations[8] = [("user", "a")] * 700 + [("user", "b")]
    turns = [(c, d if d else None, r or None, x or None, "x") for c, ts in conversations.items() for d, (r, x) in enumerate(ts)] + [(None, 1, "user", "no id", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert {tuple(r) for r in prefix_trie.prefix_trie(spark, frame, ids).collect()} == plain_trie(conversations)
    assert prefix_trie.prefix_trie(spark, frame.limit(0)).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:k] + long_[k + 1:] == short for k in range(len(long_)))


@pytest.mark.parametrize("index_words", [7, 1000])
def test_spelling_variants(spark, index_words):
    draw = np.random.default_rng(index_words)  # made-up words
    counts = {"".join(draw.choice(list("abéz"), draw.integers(4, 8))): int(draw.integers(1, 60)) for _ in range(150)}
    rows = [(w, n) for w, total in counts.items() for n in (1, total - 1)] + [(None, 50)]
    found = spelling.spelling_variants(spark, spark.createDataFrame(rows, "word string, times long"), index_words=index_words).collect()
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, want = {}, {}
    for w, n in known.items():
        near = [v for v in known if one_apart(w, v)]
        best = min(near, key=lambda v: (-known[v], v), default=None)
        forms[w] = best if best and known[best] >= 2 * n else None
        want[w] = (forms[w], n, len(near), known.get(forms[w]))
    for r in found:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.n, r.n_near, r.form_n, r.root) == (*want.pop(r.word), root)
    assert not want


def test_words_of_documents(spark):
    rows = [(1, "Ämter ämter HAUS-haus l'Été", 5), (1, None, 5), (2, "", 5), (None, "éé éé×÷ x1y", 5)]
    found = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string, word int"), 2).collect()
    assert {tuple(r) for r in found} == {(1, "Ämter", 1), (1, "ämter", 1), (1, "haus", 2), (1, "Été", 1), (None, "éé", 1), (None, "éé×÷", 1)}
    assert spelling.spelling_variants(spark, spark.createDataFrame([], "word string, times long")).count() == 0
