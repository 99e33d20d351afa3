"""Token counts of whole texts, without encoding most words.

Byte-level tokenizers split a text into pieces before they merge, and a piece always has as many tokens. A first pass
finds the most frequent pieces: tasks send only their own most frequent ones, never the pieces of the texts. A table
from each frequent piece to its number of tokens is broadcast; its size is fixed. The second pass adds up the table's
numbers. A piece that isn't in it is encoded once and kept in the worker's cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.bpe import BLANK, PLAIN, WordEncoder, windows
from changeflow.llm.worker import free_memory, keep_only
from changeflow.session import send_small_batches

FREQUENT = 1 << 16
CACHED = 200_000
#: A word with the space before it, or white space that stands alone. No token reaches from one piece to the next.
PIECE = re.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")


class PieceLengths(dict):
    """Number of tokens of each piece seen so far; new ones are encoded."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent, self.encode, self.word = frequent, Tokenizer.from_str(tokenizer).encode, WordEncoder(tokenizer)
        special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHED:
            self.clear()
            self.update(self.frequent)
        word = PLAIN.match(piece)
        if not word:
            n = len(self.encode(piece, add_special_tokens=False))
        elif word.end() == len(piece):
            n = len(self.word(piece))
        else:  # what follows the letters, such as a comma, is a token of its own
            n = self[piece[:word.end()]] + self[piece[word.end():]]
        self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; each special string in it is one token."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECE.findall(w))) for part in parts for w in windows(part))


def frequent_pieces(texts: DataFrame, most: int = FREQUENT) -> list[str]:
    """The most frequent words of column ``text`` with a space before them; at most ``most`` of them."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            words = pc.split_pattern(batch.column("text").drop_null(), " ").flatten()
            counts = words.value_counts()
            part = pa.table({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")})
            part = part.filter(pc.greater(part["n"], 1))
            total = part if total is None else pa.concat_tables([total, part]).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
            if total.num_rows > most:
                total = total.take(pc.select_k_unstable(total, most, [("n", "descending")]))
        if total is not None:
            yield from total.combine_chunks().to_batches()

    counts = texts.select("text").mapInArrow(own, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.where("word <> '' and length(word) < 100").orderBy(F.desc("n"), "word").limit(most).collect()
    return [" " + r.word for r in rows]


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``; a null text is empty.

    Counts are those of the byte-level tokenizer in ``tokenizer_file``, without tokens added around a text.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    send_small_batches(spark)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    pieces = frequent_pieces(texts)
    lengths = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(pieces, add_special_tokens=False)] if pieces else []
    shared = spark.sparkContext.broadcast((definition, {p: n for p, n in zip(pieces, lengths) if len(PIECE.findall(p)) == 1}))

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, frequent = shared.value
        lengths = keep_only(("piece lengths", tokenizer), lambda: PieceLengths(tokenizer, frequent))
        for column in columns:
            free_memory()
            yield pa.array([lengths.count(text.as_py()) for text in column], pa.int64())

    return texts.select(id_col, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
