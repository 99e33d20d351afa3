"""Text quality, learned from labels of whole documents by attention over their passages.

A passage is 64 words. An encoder turns its make-up (kinds of characters, word lengths, repeated words) into a short
vector. Gated attention weighs a document's passages, and the weighted sum gives the score. Only documents have
labels; which passages matter is learned with the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from changeflow.llm.text import text_slices, word_hashes, word_starts

PASSAGE_WORDS = 64
CODE, GATE = 16, 8
STEPS, RATE = 400, 0.02
# Kinds of bytes: lower case, upper case, digit, not ASCII, space, line end, mark of prose, exclamation mark, other.
_KINDS = np.array([3 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 4 if b == 32
                   else 5 if b in (10, 13) else 6 if chr(b) in ".,;:?'\"()-" else 7 if b == 33 else 8 for b in range(256)])
FEATURES = 9 + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The make-up of every passage, and where each text's passages start. A text has at least one passage."""
    rows, counts = [np.zeros((0, FEATURES))], []
    for data, at in text_slices(texts):
        words, first = word_hashes(data, at)
        n = np.diff(first)
        parts = np.maximum(1, -(-n // PASSAGE_WORDS))
        base = np.cumsum(parts) - parts
        text = np.repeat(np.arange(len(n)), n)
        passage = base[text] + (np.arange(len(words)) - first[text]) // PASSAGE_WORDS
        total = int(parts.sum())
        held = np.bincount(passage, minlength=total)
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
        starts = word_starts(data, at)
        length = np.diff(np.append(starts, len(data)))
        kinds = np.bincount(np.repeat(passage, length) * 9 + _KINDS[data[starts[0]:]], minlength=9 * total) if len(starts) else np.zeros(9 * total)
        kinds = kinds.reshape(total, 9)
        size = np.maximum(kinds.sum(1), 1)
        rows.append(np.column_stack([np.sqrt(kinds / size[:, None]), np.bincount(passage[same], minlength=total) / np.maximum(held, 1),
                                     np.log1p(size / np.maximum(held, 1)), np.log1p(held)]))
        counts.append(parts)
    return np.concatenate(rows), np.concatenate([[0], np.cumsum(np.concatenate([*counts, np.zeros(0, int)]))]).astype(int)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, np.diff(starts)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(code @ w["signal"]), _sigmoid(code @ w["gate"])
        raw = (signal * gate) @ w["attend"]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts[:-1]), n))
        share /= np.repeat(np.add.reduceat(share, starts[:-1]), n)
        whole = np.add.reduceat(code * share[:, None], starts[:-1])
        return {"code": code, "signal": signal, "gate": gate, "share": share, "whole": whole, "p": _sigmoid(whole @ w["out"] + w["out_bias"])}

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1, higher if label 1 is likelier. Null and empty texts count as one passage without words."""
        if not len(texts):
            return np.zeros(0)
        x, starts = passages(texts)
        return self.forward((x - self.mean) / self.spread, starts)["p"]


def fit(sample: pa.Table) -> QualityModel:
    """Fit to ``sample`` (text, label). Without texts of both labels, every score is the same."""
    good = sample.column("label").to_numpy().astype(float)
    draw = np.random.default_rng(5)
    size = {"encode": (FEATURES, CODE), "encode_bias": (CODE,), "signal": (CODE, GATE), "gate": (CODE, GATE), "attend": (GATE,), "out": (CODE,), "out_bias": (1,)}
    w = {k: draw.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in size.items()}
    if not 0 < good.sum() < len(good):
        w["out"] *= 0
        w["out_bias"] += np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), w)
    x, starts = passages(sample.column("text"))
    model = QualityModel(x.mean(0), x.std(0) + 1e-3, w)
    x, n = (x - model.mean) / model.spread, np.diff(starts)
    moments = {k: (np.zeros(s), np.zeros(s)) for k, s in size.items()}
    for step in range(1, STEPS + 1):
        f = model.forward(x, starts)
        error = (f["p"] - good) / len(good)
        d_whole = np.repeat(error[:, None] * w["out"], n, 0)
        d_share = (f["code"] * d_whole).sum(1)
        d_raw = f["share"] * (d_share - np.repeat(np.add.reduceat(f["share"] * d_share, starts[:-1]), n))
        d_both = d_raw[:, None] * w["attend"]
        d_signal = d_both * f["gate"] * (1 - f["signal"] ** 2)
        d_gate = d_both * f["signal"] * f["gate"] * (1 - f["gate"])
        d_code = (f["share"][:, None] * d_whole + d_signal @ w["signal"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        slope = {"encode": x.T @ d_code, "encode_bias": d_code.sum(0), "signal": f["code"].T @ d_signal, "gate": f["code"].T @ d_gate,
                 "attend": (f["signal"] * f["gate"]).T @ d_raw, "out": f["whole"].T @ error, "out_bias": error.sum(keepdims=True)}
        for k, (first, second) in moments.items():
            g = slope[k] + 1e-5 * w[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            w[k] -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model
