"""Fast token ids of single words under a byte-pair vocabulary in a tokenizers file.

Encoding a word by itself costs the tokenizers library far more than its merges do. The same merges, as ranks, run
in tiktoken. Only words of plain Latin letters are encoded this way; anything else is left to the library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

#: White space as tokenizers see it.
BLANK = r"\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD_END = "</w>"
_END = "\n"  # stands for the end of a word; no word holds it


def _byte_of() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class WordEncoder:
    """Ids of words made of ``LETTERS``, with a space before them if the vocabulary keeps spaces."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        model = json.loads(definition)["model"]
        self.ends = model.get("end_of_word_suffix") == WORD_END  # such vocabularies hold lower case only
        merged = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        order = {"".join(pair): 1024 + n for n, pair in enumerate(merged)}
        byte, ranks, self.ids = _byte_of(), {_END.encode(): 1023}, {}
        for token, number in model["vocab"].items():
            name = token.removesuffix(WORD_END) if self.ends else token
            if token not in order and len(name) > 1:
                continue  # a special token
            raw = bytes(byte[c] for c in name)
            ended = name != token
            rank = order.get(token, raw[0] + 256 * ended)
            ranks[raw + _END.encode() * ended] = rank
            self.ids[rank] = number
        self.encode = Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, word: str) -> list[int]:
        return [self.ids[rank] for rank in self.encode(word.lower() + _END if self.ends else word)]


#: A word that :class:`WordEncoder` takes, up to its end.
PLAIN = re.compile(f" ?[{LETTERS}]++(?![^\\x00-\\x7f])")
_GAP = re.compile(f"(?<=[^{BLANK}])[{BLANK}]")


def windows(text: str, most: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters that end before white space, so that no word and no gap is cut."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + most) if len(text) - at > most else None
        end = gap.start() if gap else len(text)
        yield text[at:end] if at or end < len(text) else text
        at = end
