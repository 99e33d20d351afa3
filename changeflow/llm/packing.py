"""Pack the tokens of documents into training sequences of a fixed length, with as little room left as possible.

Documents are dealt evenly into batches of thousands, and each batch is packed by itself in a task; a batch can leave
one sequence partly empty. Best fit, longest first, gives a first solution. If a bound shows that fewer sequences could
do, bin completion looks for them: the longest document left opens a sequence, all fillings of its room that no other
filling dominates are tried, the fullest first, and a branch ends once it has left more room than a better solution
may. The effort of this search is bounded; the best solution found by then stands, and holds every document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.bpe import BLANK, LETTERS, WordEncoder, windows
from changeflow.llm.text import slices
from changeflow.llm.worker import keep_only
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

CAPACITY = 4096
END_ID = 1
BATCH_ROWS = 16384
CACHED = 1 << 19
FILLINGS = 32
PAIRED = 8
TRIES = 4000
#: A word, or all else up to the next white space. No token of a vocabulary without spaces reaches from one to the next.
PIECE = re.compile(f"[{LETTERS}]++(?![^\\x00-\\x7f])|[^{BLANK}]+")
WORD = re.compile(f"[{LETTERS}]+")


class PieceIds(dict):
    """Token ids of each piece seen so far, four bytes each, lowest first."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.word, self.library = WordEncoder(definition), Tokenizer.from_str(definition)

    def __missing__(self, piece: str) -> bytes:
        if len(self) > CACHED:
            self.clear()
        ids = self.word(piece) if WORD.fullmatch(piece) else self.library.encode(piece, add_special_tokens=False).ids
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found

    def of(self, text: str | None) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, PIECE.findall(part))) for part in windows(text or ""))


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, with ``end_id`` after the last, cut every ``capacity`` tokens.

    One row per cut: id, ``piece`` (from 0), ``start`` (tokens before it) and ``ids`` (four bytes each, lowest first).
    A null text is empty and gives ``end_id`` alone. Repeated rows and null ids are documents like any other. Other
    columns aren't read. The tokenizer must drop white space, as those with word ends do.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = keep_only(("piece ids", shared.value), lambda: PieceIds(shared.value))
        for batch in batches:
            for part in slices(batch, "text"):
                rows, starts, ids = [], [], []
                for row, text in enumerate(part.column("text")):
                    whole = known.of(text.as_py()) + end
                    for at in range(0, len(whole), step):
                        rows.append(row), starts.append(at // 4), ids.append(whole[at:at + step])
                start = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                                                  pa.array(start), pa.array(ids, pa.binary())], ["id", "piece", "start", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, piece int, start long, ids binary").withColumnRenamed("id", id_col)


def fewest_possible(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``sizes`` can go below.

    For each k: sizes above capacity - k share with nothing of k or more; other sizes above half never share with each
    other, and what they leave bounds how many more the rest needs.
    """
    s = np.sort(sizes)
    total = np.concatenate([[0], np.cumsum(s)])
    half, k = np.searchsorted(s, capacity // 2, "right"), np.unique(np.concatenate([[0], s[s <= capacity // 2]]))
    low, alone = np.searchsorted(s, k), np.maximum(np.searchsorted(s, capacity - k, "right"), half)
    room = (alone - half) * capacity - (total[alone] - total[half])
    more = np.maximum(0, -(-(total[half] - total[np.minimum(low, half)] - room) // capacity))
    return int((len(s) - half + more).max())


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Each size in turn goes where it leaves the least room."""
    bins, with_room, rooms = [], defaultdict(list), 0  # bit r of rooms: some sequence has room r
    for size in sizes:
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            own, room = len(bins), capacity
            bins.append([])
        bins[own].append(size)
        if room > size:
            with_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins


class Completion:
    """Bin completion over the sizes still left: how many of each, and one bit for each size of which there are any."""

    def __init__(self, sizes: list[int], capacity: int):
        self.capacity, self.total, self.items = capacity, sum(sizes), len(sizes)
        self.left, self.present = Counter(sizes), 0
        for size in self.left:
            self.present |= 1 << size

    def take(self, size: int) -> None:
        self.left[size] -= 1
        if not self.left[size]:
            self.present ^= 1 << size

    def put(self, size: int) -> None:
        if not self.left[size]:
            self.present ^= 1 << size
        self.left[size] += 1

    def _largest(self, most: int) -> int:
        """The largest size left up to ``most``, or 0."""
        return max(0, (self.present & ((2 << most) - 1)).bit_length() - 1)

    def _dominated(self, chosen: tuple[int, ...], room: int) -> bool:
        """Whether one size left can take the place of one or two chosen ones and fill as much or more."""
        return any(self.present >> size + 1 & (1 << room) - 1 for size in chosen) or any(
            self.present >> a + b & (2 << room) - 1 for a, b in combinations(chosen[:PAIRED], 2))

    def _sets(self, room: int, most: int, chosen: tuple[int, ...]) -> Iterator[tuple[bool, int, tuple[int, ...]]]:
        """Sets that start with ``chosen`` and go on with sizes up to ``most``: whether dominated, and the room left."""
        size = self._largest(min(room, most))
        if not size:
            yield self._dominated(chosen[1:], room), room, chosen
        while size:
            self.take(size)
            try:
                yield from self._sets(room - size, size, (*chosen, size))
            finally:  # also when no more sets are asked for
                self.put(size)
            size = self._largest(size - 1)

    def fillings(self) -> list[tuple[int, ...]]:
        """Undominated fillings around the largest size left, the fullest first, from the first few dozen sets."""
        first = self._largest(self.capacity)
        self.take(first)
        sets = self._sets(self.capacity - first, self.capacity, (first,))
        found = sorted(islice(sets, FILLINGS), key=itemgetter(0, 1))
        sets.close()
        self.put(first)
        return [chosen for dominated, _, chosen in found if not dominated] or [found[0][2]]

    def search(self, most: int, tries: int) -> list[tuple[int, ...]] | None:
        """A packing into at most ``most`` sequences, or None if none is found within so many ``tries``."""
        spare, path, open_ = most * self.capacity - self.total, [], [iter(self.fillings())]
        while open_ and tries:
            tries -= 1
            chosen = next(open_[-1], None)
            if chosen is None:
                open_.pop()
                if path:
                    undone = path.pop()
                    spare += self.capacity - sum(undone)
                    self.items += len(undone)
                    for size in undone:
                        self.put(size)
                continue
            if self.capacity - sum(chosen) > spare:
                continue
            path.append(chosen)
            spare -= self.capacity - sum(chosen)
            self.items -= len(chosen)
            for size in chosen:
                self.take(size)
            if not self.items:
                return path
            open_.append(iter(self.fillings()))
        return None


def pack_sizes(sizes: np.ndarray, capacity: int, tries: int = TRIES) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence and offset in it for each of ``sizes`` (1 to ``capacity``)."""
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order].tolist()
    bins, least = best_fit(falling, capacity), fewest_possible(sizes, capacity)
    while len(bins) > least:
        better = Completion(falling, capacity).search(len(bins) - 1, tries + len(bins))
        if better is None:
            break
        bins = better
    flat = np.array([s for b in bins for s in b], np.int64)
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(flat)
    offset = ends - flat
    offset -= offset[np.searchsorted(number, number)]
    # Rows of one size are alike: the first of them takes the first place of that size.
    places = np.argsort(-flat, kind="stable")
    sequence, at = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    sequence[order], at[order] = number[places], offset[places]
    return sequence, at


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity``, without gaps from 0 on.

    Lengths are from 1 to ``capacity``. Columns named like the two new ones are replaced. Sequence numbers aren't
    consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = F.struct(*[pieces[c] for c in pieces.columns]).alias("row")
    fixed = write_and_read(spark, pieces.select(row, F.col(length_col).cast("long").alias("size"), F.monotonically_increasing_id().alias("turn")),
                           run_folder(spark, "packing"))
    batches = -(-fixed.count() // BATCH_ROWS)

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack_sizes(table.column("size").to_numpy(), capacity)
        batch = table.column("batch")[0].as_py()
        return pa.table({"row": table.column("row"), "sequence_id": sequence + (batch << 32), "offset": offset})

    batch = F.pmod(F.xxhash64("turn"), F.lit(max(1, batches)))
    packed = fixed.withColumn("batch", batch).groupBy("batch").applyInArrow(
        place, f"row {fixed.schema['row'].dataType.simpleString()}, sequence_id long, offset long")
    return packed.select("row.*", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as token ids in sequences of at most ``capacity``: the columns of :func:`token_pieces`, ``length``,
    ``sequence_id`` and ``offset``."""
    pieces = token_pieces(spark, docs, tokenizer_file, capacity, end_id, id_col, text_col)
    return pack(spark, pieces.withColumn("length", F.octet_length("ids") / 4), capacity)
