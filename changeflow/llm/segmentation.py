"""Sampled segmentations of texts into SentencePiece pieces, and back.

A text can be cut into pieces in very many ways, which form a lattice. Piece frequencies fall as in Zipf's law by the
piece's place in the vocabulary, and a segmentation is as likely as the product of its pieces. For each text the
``k`` segmentations with the largest Gumbel-perturbed log-probabilities are returned. That is a sample without
replacement, so all of them differ.

The search goes from the best bound down. A sampled path leaves, at each of its pieces, the region of all paths that
take another piece there. The largest perturbed value inside a region is drawn from its total probability alone. The
region with the largest value gives the next segmentation, and splits up in turn. Random numbers depend on the row's
key and the place in the text only, so that any run gives the same result.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.text import mix, slices, utf8
from changeflow.llm.worker import free_memory, keep_only
from changeflow.session import send_small_batches

SPACE = "▁"
#: No piece holds a space after another character, or a line end beside others, so a text's chunks are cut apart.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n+")
CACHED_CHUNKS = 160_000
LEARNT_AT_ONCE = 8192
FAR = 60.0
SLICE = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = 0x110000  # codes from here on stand for bytes
_LEAD = 20  # bits of a piece's name that lead to its place


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on ``seed`` only."""
    return ((mix(seed) >> np.uint64(12)).astype(float) + 0.5) / float(1 << 52)


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


class Lattices(dict):
    """A number for each chunk seen, and the lattices of these chunks. A lattice has a node before each character
    (or byte, if no piece has the character). A node's pieces stand together, with the chance of each given that a
    path has come to the node, summed up."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor = p = SentencePieceProcessor(model_proto=model)
        self.texts = PieceTexts(p)
        usable = [i for i in range(p.vocab_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        usable.sort(key=lambda i: -p.get_score(i))
        norm = math.log(sum(1 / (n + 10) for n in range(len(usable))))
        pieces = {tuple(map(ord, p.id_to_piece(i))): (i, -math.log(n + 10) - norm) for n, i in enumerate(usable)}
        self.known = np.zeros(_BYTE, bool)
        self.known[[c for piece in pieces for c in piece]] = True
        pieces |= {(_BYTE + b,): (p.piece_to_id(f"<0x{b:02X}>"), 0.0) for b in range(256)}
        longer = {piece[:n] for piece in pieces for n in range(1, len(piece))}
        names = {self._name(part): (*pieces.get(part, (-1, 0.0)), part in longer) for part in longer | pieces.keys()}
        self.names = np.array(sorted(names), np.uint64)
        self.ids, self.logs, self.longer = (np.array(x) for x in zip(*(names[n] for n in sorted(names))))
        self.first = np.searchsorted(self.names, np.arange(1 << _LEAD, dtype=np.uint64) << np.uint64(64 - _LEAD)).astype(np.int32)
        self.new: list[str] = []
        self.uses = np.zeros(0, np.int64)
        self.ends, self.node = array("q", [0]), array("q", [0])
        self.sums, self.log, self.jump, self.piece = array("d"), array("d"), array("b"), array("i")

    @staticmethod
    def _name(part: tuple[int, ...]) -> int:
        name = 0
        for code in part:
            name = (name + code + 1) * int(_STEP) % (1 << 64)
        return name

    def _find(self, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each name stands or would stand, and whether it is there. The leading bits lead to it but for a few steps."""
        at = np.minimum(self.first[name >> np.uint64(64 - _LEAD)], len(self.names) - 1)
        found = self.names[at]
        on = np.flatnonzero(found < name)
        while len(on):
            at[on] += 1
            on = on[at[on] < len(self.names)]
            found[on] = self.names[at[on]]
            on = on[found[on] < name[on]]
        return at, found == name

    def count(self, number: np.ndarray) -> None:
        """Note that these chunks were used."""
        uses = np.bincount(number, minlength=len(self.uses))
        uses[:len(self.uses)] += self.uses
        self.uses = uses

    def forget(self, most: int) -> None:
        """Keep the chunks used most, fewer than ``most``, and none that was used once. Earlier uses count half from then on."""
        least = max(1, int(np.partition(self.uses, -most)[-most])) if most < len(self.uses) else 1
        kept, chunks = np.flatnonzero(self.uses > least), list(self)
        self.clear()
        self.update((chunks[old], new) for new, old in enumerate(kept.tolist()))
        self.uses = self.uses[kept] // 2
        ends, node = np.array(self.ends), np.array(self.node)
        nodes = np.diff(ends)[kept]
        at = _ranges(ends[kept], nodes)
        edges = np.diff(node)[at]
        self.ends, self.node = (array("q", np.concatenate([[0], np.cumsum(n)]).astype(np.int64).tobytes()) for n in (nodes, edges))
        at = _ranges(node[at], edges)
        self.sums, self.log, self.jump, self.piece = (
            array(x.typecode, np.frombuffer(x, x.typecode)[at].tobytes()) for x in (self.sums, self.log, self.jump, self.piece))

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def learn(self) -> None:
        """Build the lattices of the chunks numbered since the last call, some at a time as this takes much room."""
        chunks, self.new = self.new, []
        for first in range(0, len(chunks), LEARNT_AT_ONCE):
            self._build(chunks[first:first + LEARNT_AT_ONCE])

    def _build(self, chunks: list[str]) -> None:
        text = "".join(chunks)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        strange = np.flatnonzero(~self.known[code])
        if len(strange):
            raw = [text[i].encode() for i in strange]
            size = np.ones(len(code), int)
            size[strange] = [len(r) for r in raw]
            as_bytes = np.repeat(~self.known[code], size)
            code, owner = np.repeat(code, size), np.repeat(owner, size)
            code[as_bytes] = _BYTE + np.frombuffer(b"".join(raw), np.uint8).astype(int)
        end = np.cumsum(np.bincount(owner, minlength=len(chunks)))
        self.ends.frombytes((end + self.ends[-1]).tobytes())
        end, found = end[owner], []
        start, name, length = np.arange(len(code)), np.zeros(len(code), np.uint64), 0
        while len(start):
            name = (name + (code[start + length] + 1).astype(np.uint64)) * _STEP
            length += 1
            at, real = self._find(name)
            start, name, at = start[real], name[real], at[real]
            full = self.ids[at] >= 0
            found.append((start[full], np.full(full.sum(), length), at[full]))
            on = self.longer[at] & (start + length < end[start])
            start, name = start[on], name[on]
        start, jump, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start, kind="stable")
        start, jump, at = start[order], jump[order], at[order]
        # From the end of all chunks back: the log-probability of everything after each node. Chances are taken relative to
        # the next node's, which keeps them within range.
        left = end[start] - start
        order = np.argsort(left.astype(np.min_scalar_type(int(left.max()))), kind="stable")  # short integers sort faster
        own = (start + owner[start])[order]  # each chunk has a node more, for its end
        to, chance = own + jump[order], self.logs[at[order]]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        node, later, total = own[first], np.zeros(len(code) + len(chunks)), np.empty(len(first))
        groups = np.flatnonzero(np.diff(left[order[first]], prepend=0))
        for a, b in zip(groups.tolist(), [*groups[1:].tolist(), len(first)]):
            i, j = first[a], first[b] if b < len(first) else len(own)
            after = later[node[a:b] + 1]
            chance[i:j] += later[to[i:j]] - later[own[i:j] + 1]
            total[a:b] = np.log(np.add.reduceat(np.exp(chance[i:j]), first[a:b] - i))
            later[node[a:b]] = after + total[a:b]
        log = np.empty(len(start))
        log[order] = chance - np.repeat(total, np.diff(first, append=len(own)))
        count = np.bincount(start, minlength=len(code))
        last = np.cumsum(count)
        sums = np.cumsum(np.exp(log))
        sums -= np.repeat(np.concatenate([[0], sums[last[:-1] - 1]]), count)
        sums[last - 1] = 1
        self.node.frombytes((last + self.node[-1]).tobytes())
        self.sums.frombytes(sums.tobytes())
        self.log.frombytes(log.tobytes())
        self.jump.frombytes(jump.astype(np.int8).tobytes())
        self.piece.frombytes(self.ids[at].astype(np.int32).tobytes())


class Tables:
    """The lattices as arrays, while no chunk is added."""

    def __init__(self, of: Lattices):
        self.ends, self.node, self.sums, self.log, self.jump, self.piece = (
            np.frombuffer(x, x.typecode) if len(x) else np.zeros(0, x.typecode) for x in (of.ends, of.node, of.sums, of.log, of.jump, of.piece))

    def paths(self, first: np.ndarray, last: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random path through each chunk: the pieces' edges and nodes, and where each chunk's own start."""
        rows, node, steps = np.arange(len(first)), first, []
        while len(rows):
            seed = seed + _STEP
            draw, edge = _uniform(seed), self.node[node]
            on = np.flatnonzero(draw > self.sums[edge])
            while len(on):
                edge[on] += 1
                on = on[draw[on] > self.sums[edge[on]]]
            steps.append((rows, edge, node))
            node = node + self.jump[edge]
            go = node < last
            rows, node, last, seed = rows[go], node[go], last[go], seed[go]
        count = np.zeros(len(first), np.int64)
        for own, _, _ in steps:
            count[own] += 1  # a chunk is in each step once at most
        start = np.concatenate([[0], np.cumsum(count)])
        edges, nodes = np.empty(start[-1], np.int64), np.empty(start[-1], np.int64)
        for n, (own, edge, node) in enumerate(steps):
            edges[start[own] + n], nodes[start[own] + n] = edge, node
        return edges, nodes, start


def _largest(log_mass: np.ndarray, bound: float, draw: np.ndarray) -> np.ndarray:
    """Largest perturbed value in regions with this probability, given that it is below ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isneginf(log_mass), -np.inf, log_mass - np.log(np.exp(np.minimum(log_mass - bound, 700)) - np.log(draw)))


class Search:
    """The best-first search in one text. ``fresh`` are random paths through all its chunks, one for each result."""

    def __init__(self, tables: Tables, fresh: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ends: np.ndarray, seed: np.uint64):
        self.tables, self.fresh, self.ends, self.seed = tables, fresh, ends, np.array([seed])
        self.drawn: list[float] = []
        self.found, self.starts, self.totals = [], [], []   # of each segmentation: edges and nodes, chunks, log-probability
        self.logs, self.regions, self.taken = [], [], {}    # beside each of its pieces: log-probability so far, largest value
        self._add(*fresh[0], 0, np.zeros(0), 0.0, -math.log(-math.log(self._draw_one())))

    def _draw(self, n: int) -> np.ndarray:
        self.seed = mix(self.seed + _STEP)
        return _uniform(self.seed + np.arange(1, n + 1, dtype=np.uint64) * _STEP)

    def _draw_one(self) -> float:
        if not self.drawn:
            self.drawn = self._draw(32).tolist()
        return self.drawn.pop()

    def _add(self, edges: np.ndarray, nodes: np.ndarray, start: np.ndarray, since: int, logs: np.ndarray, log: float, value: float) -> None:
        """A segmentation with its perturbed value, and the regions beside its pieces from ``since`` on.

        Regions after a start less likely than exp(-FAR) can't hold the largest value: random numbers have 52 bits, which
        lift a region by 37 at most, and some other region has a fair share of what isn't found yet.
        """
        steps, near = self.tables.log[edges[since:]], 128
        total = log + float(steps.sum())
        while near < len(steps) and log + steps[:near].sum() >= -FAR:
            near *= 2
        steps = steps[:near]
        before = log + np.cumsum(steps) - steps
        near = int(np.searchsorted(-before, FAR, "right"))
        before, steps, own = before[:near], steps[:near], nodes[since:since + near]
        with np.errstate(divide="ignore"):
            rest = np.where(self.tables.node[own + 1] - self.tables.node[own] == 1, -np.inf, before + np.log(-np.expm1(np.minimum(steps, -1e-16))))
        self.found.append((edges, nodes)), self.starts.append(start)
        self.totals.append(total)
        self.logs.append(np.concatenate([logs, before]))
        self.regions.append(np.concatenate([np.full(since, -np.inf), _largest(rest, value, self._draw(near))]))

    def best(self) -> tuple[float, int]:
        """The largest value in any region, and which segmentation the region is beside."""
        return max((float(r.max(initial=-np.inf)), k) for k, r in enumerate(self.regions))

    def next(self) -> bool:
        """Find the next segmentation; false if there is no other."""
        value, k = self.best()
        if value == -np.inf:
            return False
        tables, (edges, nodes), t = self.tables, self.found[k], int(self.regions[k].argmax())
        log, node = float(self.logs[k][t]), int(nodes[t])
        own = np.arange(tables.node[node], tables.node[node + 1])
        taken = self.taken.setdefault((k, t), {int(edges[t])})
        left = np.where([int(e) in taken for e in own], 0.0, np.exp(tables.log[own]))
        pick = int(np.searchsorted(np.cumsum(left), self._draw_one() * left.sum(), "right"))
        pick = min(pick, int(np.flatnonzero(left)[-1]))
        taken.add(int(own[pick]))
        left[pick] = 0
        with np.errstate(divide="ignore"):
            self.regions[k][t] = _largest(np.array([log + np.log(left.sum())]), value, np.array([self._draw_one()]))[0]
        # The rest of this chunk, piece by piece; all later chunks as drawn beforehand.
        chunk = int(np.searchsorted(self.starts[k], t, "right")) - 1
        new, at = [(int(own[pick]), node)], node + int(tables.jump[own[pick]])
        while at < self.ends[chunk]:
            first, last = tables.node[at], tables.node[at + 1]
            edge = int(first + np.searchsorted(tables.sums[first:last], self._draw_one()))
            new.append((edge, at))
            at += int(tables.jump[edge])
        later_edges, later_nodes, start = self.fresh[len(self.found)]
        tail = start[chunk + 1]
        e, n = np.array(new).T
        self._add(np.concatenate([edges[:t], e, later_edges[tail:]]), np.concatenate([nodes[:t], n, later_nodes[tail:]]),
                  np.concatenate([self.starts[k][:chunk + 1], start[chunk + 1:] - tail + t + len(new)]),
                  t + 1, np.append(self.logs[k][:t], log), log + float(tables.log[own[pick]]), value)
        return True


def sample_texts(lattices: Lattices, texts: list[str | None], keys: np.ndarray, k: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` segmentations: piece ids, log-probability, and log of the chance to be included."""
    if len(lattices) > CACHED_CHUNKS:
        lattices.forget(CACHED_CHUNKS // 2)
    chunks = [CHUNK.findall(lattices.processor.normalize(t)) if t else [] for t in texts]
    at = np.concatenate([[0], np.cumsum([len(c) for c in chunks])]).astype(int)
    number = np.fromiter(map(lattices.__getitem__, chain.from_iterable(chunks)), np.int64, at[-1])
    lattices.count(number)
    lattices.learn()
    tables = Tables(lattices)
    first, last = tables.ends[number], tables.ends[number + 1]
    within = np.arange(len(number)) - np.repeat(at[:-1], np.diff(at))
    seeds = mix(np.repeat(keys, np.diff(at)) + within.astype(np.uint64) * _STEP)
    fresh = [tables.paths(first, last, mix(seeds + np.uint64(r))) for r in range(k)]
    for d, key in enumerate(keys):
        a, b = at[d], at[d + 1]
        if a == b:
            yield [(np.zeros(0, np.int32), 0.0, 0.0)]
            continue
        own = [(e[s[a]:s[b]], n[s[a]:s[b]], s[a:b + 1] - s[a]) for e, n, s in fresh]
        search = Search(tables, own, last[a:b], key)
        while len(search.found) < k and search.next():
            pass
        bound = search.best()[0]
        out = []
        for (edges, _), log in zip(search.found, search.totals):
            x = log - bound
            out.append((tables.piece[edges], log, x if x < -30 else 0.0 if x > 5 else math.log(-math.expm1(-math.exp(x)))))
        yield out


def sample_segmentations(spark: SparkSession, docs: DataFrame, model: bytes, k: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``k`` rows for each row of ``docs``, or fewer if its text can't be cut in so many ways: id, ``rank``, ``pieces``
    (ids), ``log_prob``, ``log_inclusion`` (log of the chance to be among the ``k``) and ``restored`` (whether decoding
    the pieces gives the text back, as it must unless the model normalises texts).

    Null and empty texts give one row without pieces. Rows that repeat an id and a text get the same samples; null
    ids count as one key. Other columns aren't read.
    """
    shared = spark.sparkContext.broadcast(model)
    send_small_batches(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = keep_only(("lattices", shared.value), lambda: Lattices(shared.value))
        for batch in batches:
            free_memory()
            for part in slices(batch, "text", SLICE):
                found = list(sample_texts(lattices, part.column("text").to_pylist(), part.column("key").to_numpy().view(np.uint64), k))
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                flat = [x for f in found for x in f]
                ends = np.concatenate([[0], np.cumsum([len(x[0]) for x in flat])]).astype(np.int32)
                pieces = np.concatenate([x[0] for x in flat]).astype(np.int32)
                (back, b), (data, a) = lattices.texts.join(pieces, ends), utf8(part.column("text"))
                same = [np.array_equal(back[b[k]:b[k + 1]], data[a[r]:a[r + 1]]) for k, r in enumerate(row.tolist())]
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(row)), pa.array([r for f in found for r in range(1, len(f) + 1)], pa.int32()),
                    pa.ListArray.from_arrays(ends, pieces), pa.array([x[1] for x in flat], pa.float64()),
                    pa.array([x[2] for x in flat], pa.float64()), pa.array(same, pa.bool_())],
                    ["id", "rank", "pieces", "log_prob", "log_inclusion", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit("row")).alias("key"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, rank int, pieces array<int>, log_prob double, log_inclusion double, restored boolean").withColumnRenamed("id", id_col)


class PieceTexts:
    """The bytes that each piece stands for."""

    def __init__(self, processor):
        texts = [b"" if processor.is_control(i) else bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()
                 for i, piece in ((i, processor.id_to_piece(i)) for i in range(processor.vocab_size()))]
        self.size = np.array([len(t) for t in texts])
        self.start, self.data = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(texts), np.uint8)

    def join(self, pieces: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, and where each starts. The space put before every text is left out."""
        size = self.size[pieces]
        at = np.concatenate([[0], np.cumsum(size)])
        out = self.data[np.repeat(self.start[pieces] - at[:-1], size) + np.arange(at[-1])]
        starts = at[ends]
        lead = starts[:-1][starts[:-1] < starts[1:]]
        lead = lead[out[lead] == 32]
        return np.delete(out, lead), starts - np.searchsorted(lead, starts)


def decode(spark: SparkSession, pieces_col: str, model: bytes) -> F.Column:
    """The text that a column of piece ids stands for; null for null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(pieces: pa.Array) -> pa.Array:
        from sentencepiece import SentencePieceProcessor

        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())]).astype(int)
        data, at = PieceTexts(SentencePieceProcessor(model_proto=shared.value)).join(pieces.flatten().to_numpy(), ends)
        texts = pa.StringArray.from_buffers(len(pieces), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data))
        return pc.if_else(pieces.is_valid(), texts, None)
    return text(pieces_col)
