"""Toxic texts, found by a small convolutional network over hashed words.

Words fall into hash buckets, each with an embedding. Filters of one, two and three words slide over the whole text;
the largest response of each filter feeds a logistic output. The first embedding value is evidence gathered
beforehand: how much more often the bucket occurs in toxic texts than chance allows. While fitting, a text's own words
don't count towards that evidence. The other values and the filters are trained by gradient descent.

Texts of several languages differ in how high harmless ones score. So each language, told by its most common function
words, has a threshold of its own, and scores are shifted so that all thresholds fall on 0.7.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from changeflow.llm.text import NOT_IN_WORDS, mix, text_slices, word_hashes

THRESHOLD = 0.7
BUCKET_BITS, DEPTH, FILTERS, WIDTHS = 20, 4, 8, (1, 2, 3)
PASSES, BATCH, RATE = 6, 64, 0.01
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with as was be on by this are from",
    "fr": "le la les des est un une du que qui dans pour par sur pas au elle il",
    "de": "der die das und den von zu mit sich des auf ist nicht ein eine dem im",
    "es": "el los las del que en un una por con para se es su al lo como ya",
}


def _hash_words(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


_FUNCTION_HASHES = [_hash_words(w) for w in FUNCTION_WORDS.values()]


def _read(texts: pa.Array):
    """For a few texts at a time: the bucket of every word, with two empty places after each text, where each text
    starts, and its language's number (the last number if there are no function words)."""
    for data, at in text_slices(texts):
        words, first = word_hashes(data, at, NOT_IN_WORDS)
        n = np.diff(first)
        text = np.repeat(np.arange(len(n)), n)
        buckets = np.full(len(words) + 2 * len(n), 1 << BUCKET_BITS)
        buckets[np.arange(len(words)) + 2 * text] = (words >> np.uint64(64 - BUCKET_BITS)).astype(int)
        hits = np.array([np.bincount(text[np.isin(words, own)], minlength=len(n)) for own in _FUNCTION_HASHES])
        language = np.where(hits.max(0) > 0, hits.argmax(0), len(hits))
        yield buckets, first + 2 * np.arange(len(first)), language


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Standard errors, less two, by which a bucket is over- or under-represented in toxic texts."""
    share = (toxic + clean + 1) / (n_toxic + n_clean + 2)
    z = (toxic / max(n_toxic, 1) - clean / max(n_clean, 1)) / np.sqrt(share * (1 - share) * (1 / max(n_toxic, 1) + 1 / max(n_clean, 1)))
    return np.clip(np.sign(z) * np.maximum(np.abs(z) - 2, 0) / 4, -1, 3)


@dataclass
class ToxicityModel:
    words: np.ndarray      # an embedding for each bucket, and zeros for the empty place
    filters: np.ndarray    # widths, places, embedding values, filters
    weights: np.ndarray    # of the filters' largest responses
    bias: float
    shifts: np.ndarray     # logit threshold of each language

    def responses(self, embedded: np.ndarray) -> np.ndarray:
        """Response of every filter at every place."""
        tail = np.concatenate([embedded, np.zeros((2, DEPTH), np.float32)])
        return np.concatenate([sum(tail[j:j + len(embedded)] @ self.filters[w, j] for j in range(width))
                               for w, width in enumerate(WIDTHS)], 1)

    def logits(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        most = np.maximum.reduceat(self.responses(self.words[buckets]), starts[:-1], axis=0)
        return np.maximum(most, 0) @ self.weights + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1, higher if toxic is likelier; 0.7 is the threshold in every language. Null texts count as empty."""
        x = [self.logits(b, s) - self.shifts[lang] for b, s, lang in _read(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*x, np.zeros(0)]) + np.log(THRESHOLD / (1 - THRESHOLD)), -50, 50)))


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, halfway between the two scores beside it."""
    order = np.argsort(-logits)
    right = np.cumsum(toxic[order])
    best = int(np.argmax(2 * right / (np.arange(1, len(right) + 1) + toxic.sum())))
    return float(logits[order[best:best + 2]].mean())


def fit(sample: pa.Table) -> ToxicityModel:
    """Fit to ``sample`` (text, label). Without texts of both labels, every score is the same."""
    toxic = sample.column("label").to_numpy().astype(bool)
    draw = np.random.default_rng(3)
    words = draw.normal(0, 0.1, ((1 << BUCKET_BITS) + 1, DEPTH)).astype(np.float32)
    words[-1] = 0
    filters = draw.normal(0, 0.1, (len(WIDTHS), max(WIDTHS), DEPTH, FILTERS)).astype(np.float32)
    filters[:, :, 0] = np.abs(filters[:, :, 0]) + 0.3
    model = ToxicityModel(words, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0, np.zeros(len(FUNCTION_WORDS) + 1))
    if toxic.all() or not toxic.any():
        model.weights[:] = 0
        return model
    texts, languages = [], []
    for buckets, starts, language in _read(sample.column("text")):
        texts += [buckets[a:b] for a, b in zip(starts[:-1], starts[1:])]
        languages.append(language)
    # Copies share their smallest hash of two neighbouring words nearly always; together they count as one text.
    first_pair = [mix((t[:-1] << BUCKET_BITS | t[1:]).astype(np.uint64)).min(initial=0 if len(t) < 4 else ~np.uint64(0)) for t in texts]
    _, group, copies = np.unique(np.array(first_pair), return_inverse=True, return_counts=True)
    weight = np.where(np.array([len(t) for t in texts]) < 4, 1.0, 1 / copies[group])
    seen = np.zeros((2, len(words)))
    for text, t, share in zip(texts, toxic, weight):
        seen[int(t), np.unique(text)] += share
    n_toxic, n_clean = weight[toxic].sum(), weight[~toxic].sum()
    own = np.array([_evidence(seen[1], np.maximum(seen[0] - 1, 0), n_toxic, n_clean - 1),
                    _evidence(np.maximum(seen[1] - 1, 0), seen[0], n_toxic - 1, n_clean)], np.float32)
    own[:, -1] = 0
    balance = weight * np.where(toxic, n_clean / n_toxic, 1.0) ** 0.5

    def embed(text: np.ndarray, t: bool) -> np.ndarray:
        x = model.words[text]
        x[:, 0] = own[int(t), text]
        return x

    names = ("filters", "weights", "bias")
    moments = {k: [np.zeros_like(getattr(model, k)), np.zeros_like(getattr(model, k))] for k in names}
    step = 0
    for _ in range(PASSES):
        for batch in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // BATCH)):
            slope = {k: np.zeros_like(getattr(model, k)) for k in names}
            for d in batch:
                x = embed(texts[d], toxic[d])
                r = model.responses(x)
                at = r.argmax(0)
                most = r[at, np.arange(r.shape[1])]
                p = 1 / (1 + np.exp(-np.clip(np.maximum(most, 0) @ model.weights + model.bias, -30, 30)))
                error = (p - toxic[d]) * balance[d] / len(batch)
                slope["weights"] += error * np.maximum(most, 0)
                slope["bias"] += error
                back = (error * model.weights * (most > 0)).reshape(len(WIDTHS), FILTERS)
                for w, width in enumerate(WIDTHS):
                    for j in range(width):
                        place = np.minimum(at[w * FILTERS:(w + 1) * FILTERS] + j, len(x) - 1)
                        slope["filters"][w, j] += x[place].T * back[w]
                        change = (model.filters[w, j] * back[w]).T
                        change[:, 0] = 0
                        np.subtract.at(model.words, texts[d][place], RATE * 5 * change)
                model.words[-1] = 0
            step += 1
            for k in names:
                first, second = moments[k]
                first += 0.1 * (slope[k] - first)
                second += 0.001 * (slope[k] ** 2 - second)
                moments[k] = [first, second]
                setattr(model, k, getattr(model, k) - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
    logits = np.array([np.maximum(model.responses(embed(x, t)).max(0), 0) @ model.weights + model.bias for x, t in zip(texts, toxic)])
    language = np.concatenate(languages)
    model.shifts[:] = _threshold(logits, toxic)
    for k in range(len(FUNCTION_WORDS)):
        mine = language == k
        if toxic[mine].sum() >= 30:
            model.shifts[k] = _threshold(logits[mine], toxic[mine])
    model.words[:, 0] = _evidence(seen[1], seen[0], n_toxic, n_clean)
    model.words[-1] = 0
    return model
