"""Toxicity classifier: a bidirectional GRU with attention pooling over word and character inputs.

Each word enters as a few numbers: how much oftener toxic documents hold the
word, and the same for its character n-grams, which also speaks for words that
training never met. A word too long for that, such as a text in a script without
spaces, enters in pieces. The network reads overlapping windows that cover the whole
text; the document's score is the calibrated score of its worst window. All of
it is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import TERM_BYTES, balanced_sample, text_groups, texts_of

TRAINING_ROWS = 3000  # of each label, at most
WINDOW, STEP = 48, 32  # words of a window, and from one window to the next
HIDDEN = 8
GRAM_BUCKETS = 1 << 16
REMEMBERED = 1_000_000
BATCH_WINDOWS = 1024
PIECE_GRAMS = 64  # character n-grams of one input; a word with more is cut


def words_of(text: str | None) -> list[bytes]:
    """Words, the long ones as pieces that overlap by three bytes, so that each n-gram is in one piece."""
    words = (text or "").encode().translate(TERM_BYTES).split()
    if max(map(len, words), default=0) <= PIECE_GRAMS + 1:
        return words
    return [piece for word in words for piece in ([word] if len(word) <= PIECE_GRAMS + 1 else pieces(word))]


def pieces(word: bytes) -> list[bytes]:
    marked = b"^" + word + b"$"
    return [marked[k:k + PIECE_GRAMS + 3] for k in range(0, len(marked) - 3, PIECE_GRAMS)]


def char_grams(word: bytes) -> list[int]:
    """Hashed runs of four bytes of a word with its ends marked. Pieces of a long word have their marks."""
    marked = word if len(word) > PIECE_GRAMS + 1 or word.endswith(b"$") else b"^" + word + b"$"
    return [zlib.crc32(marked[k:k + 4]) % GRAM_BUCKETS for k in range(max(1, len(marked) - 3))]


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, weight: float = 4.0) -> np.ndarray:
    """How much oftener toxic documents hold something, drawn towards 0 where little was seen."""
    share = n_toxic / (n_toxic + n_clean)
    return np.log((toxic + weight * share) / (clean + weight * (1 - share)) * (1 - share) / share)


class WordInputs:
    """The numbers that stand for a word."""

    SIZE = 5

    def __init__(self, docs: list[list[bytes]], y: np.ndarray):
        sets = [Counter(), Counter()]
        grams = np.zeros((2, GRAM_BUCKETS))
        for words, label in zip(docs, y):
            own = set(words)
            sets[label].update(own)
            for g in {g for w in own for g in char_grams(w)}:
                grams[label, g] += 1
        n = [int((y == 0).sum()), int((y == 1).sum())]
        known = [w for w in sets[0] | sets[1] if sets[0][w] + sets[1][w] > 1]
        odds = log_odds(np.array([sets[1][w] for w in known], float), np.array([sets[0][w] for w in known], float),
                        n[1], n[0])
        self.words = dict(zip(known, odds.tolist()))
        self.grams = log_odds(grams[1], grams[0], n[1], n[0]).tolist()

    def row(self, word: bytes) -> tuple:
        own = [self.grams[g] for g in char_grams(word)]
        odds = self.words.get(word)
        return odds or 0.0, max(0.0, (odds or 0.0) - 1), float(odds is None), max(own), sum(own) / len(own)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BiGru:
    """Two GRUs (forward, backward), attention over their states, and a logistic output."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 3):
        draw = np.random.default_rng(seed).normal
        self.h = hidden
        self.p = {}
        for d in "fb":
            self.p["W" + d] = draw(0, 0.5 / np.sqrt(inputs), (inputs, 3 * hidden))
            self.p["U" + d] = draw(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden))
            self.p["c" + d] = np.zeros(3 * hidden)
        self.p |= {"att": draw(0, 0.3, 2 * hidden), "out": draw(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x, mask, d, keep):
        """Hidden states (time, hidden, rows) of one direction; ``x`` is (time, inputs, rows)."""
        h, n = self.h, len(x)
        into = self.p["W" + d].T @ x + self.p["c" + d][:, None]
        u, state = np.ascontiguousarray(self.p["U" + d].T), np.zeros((h, x.shape[2]), x.dtype)
        states, cache = np.empty((n, h, x.shape[2]), x.dtype), {}
        for t in range(n) if d == "f" else range(n - 1, -1, -1):
            back = u @ state
            gates = sigmoid(into[t, :2 * h] + back[:2 * h])
            z, r = gates[:h], gates[h:]
            new = np.tanh(into[t, 2 * h:] + r * back[2 * h:])
            if keep:
                cache[t] = state, z, r, new, back[2 * h:]
            state = state + mask[t] * (1 - z) * (new - state)
            states[t] = state
        return states, cache

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logit of each row of ``x`` (rows, time, inputs); ``mask`` is 1 where there is a word."""
        x, mask = np.ascontiguousarray(x.transpose(1, 2, 0)), np.ascontiguousarray(mask.T)
        sides = [self._run(x, mask, d, keep) for d in "fb"]
        states = np.concatenate([s for s, _ in sides], axis=1)
        weight = self.p["att"] @ states - 1e4 * (1 - mask)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, None] * states).sum(axis=0)
        logit = self.p["out"] @ pooled + self.p["bias"]
        return (logit, (x, mask, sides, states, weight, pooled)) if keep else logit

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        logit, (x, mask, sides, states, weight, pooled) = self.forward(x, mask, keep=True)
        error = ((sigmoid(logit) - y) / len(y)).astype(x.dtype)
        g = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
        d_weight = error * (self.p["out"] @ states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["att"] = np.einsum("tb,thb->h", d_score, states)
        d_states = (weight * error)[:, None] * self.p["out"][:, None] + d_score[:, None] * self.p["att"][:, None]
        h = self.h
        for k, d in enumerate("fb"):
            own, cache, u = d_states[:, k * h:(k + 1) * h], sides[k][1], self.p["U" + d]
            g["U" + d], d_into = np.zeros_like(u), np.empty((len(x), 3 * h, x.shape[2]), x.dtype)
            carry = np.zeros_like(own[0])
            for t in range(len(x) - 1, -1, -1) if d == "f" else range(len(x)):
                before, z, r, new, back = cache[t]
                total = own[t] + carry
                d_new = total * mask[t] * (1 - z) * (1 - new * new)
                d_z = total * mask[t] * (before - new) * z * (1 - z)
                d_r = d_new * back * r * (1 - r)
                d_into[t] = np.concatenate([d_z, d_r, d_new])
                through = np.concatenate([d_z, d_r, d_new * r])
                g["U" + d] += before @ through.T
                carry = total * (1 - mask[t] * (1 - z)) + u @ through
            g["W" + d] = (x @ d_into.transpose(0, 2, 1)).sum(axis=0)
            g["c" + d] = d_into.sum(axis=(0, 2))
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, epochs: int = 10, rate: float = 0.02,
              size: int = 256, seed: int = 5) -> None:
        """Adam on the logistic loss."""
        first, second, step = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2)), None, 0
        first, second = first
        random = np.random.default_rng(seed)
        for _ in range(epochs):
            order = random.permutation(len(y))
            for at in range(0, len(y), size):
                rows, step = order[at:at + size], step + 1
                for k, v in self.gradients(x[rows], mask[rows], y[rows]).items():
                    first[k] += 0.1 * (v - first[k])
                    second[k] += 0.01 * (v * v - second[k])
                    self.p[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)


class ToxicityModel:
    """Fitted on texts and labels (1 is toxic); ``share`` is the toxic share among all documents."""

    def __init__(self, texts: list[str], y: np.ndarray, share: float):
        seen = {}  # equal words of all documents share one object, which keeps the sample small
        docs = [[seen.setdefault(w, w) for w in words_of(t)] for t in texts]
        part = np.arange(len(docs)) % 4  # two quarters for the word inputs, one for the network, one to calibrate
        if min((y[part == k] == c).sum() for k in range(4) for c in (0, 1)) == 0:
            part[:] = -1
        own = {k: np.flatnonzero((part == k) | (part == -1)) for k in range(4)}
        of = np.concatenate([own[0], own[1]])
        self.inputs = WordInputs([docs[i] for i in of], y[of])
        self.table, self.places = np.zeros((1, WordInputs.SIZE), np.float32), {}
        self.network = BiGru(WordInputs.SIZE)
        x, mask, owner = self._windows([docs[i] for i in own[2]])
        label = y[own[2]][owner].astype(np.float32)
        # A toxic document's worst window stands for it; all windows of clean documents are clean.
        strength = np.maximum(x[:, :, 0], x[:, :, 3]).max(axis=1)
        worst = np.zeros(len(own[2]), np.float32)
        np.maximum.at(worst, owner, strength)
        kept = (label == 0) | (strength == worst[owner])
        random = np.random.default_rng(1).random(len(owner)) < 2 * max(1, (y == 1).sum()) / max(1, (label == 0).sum())
        kept &= (label == 1) | random | (strength == worst[owner])
        self.network.train(x[kept], mask[kept], label[kept])
        self.slope, self.offset = 1.0, 0.0
        z, target = self.logits([docs[i] for i in own[3]]), y[own[3]]
        weight = np.where(target == 1, share / max(1, (target == 1).sum()), (1 - share) / max(1, (target == 0).sum()))
        for _ in range(300):  # Newton steps of a two-parameter logistic fit, slightly regularised
            p = sigmoid(self.slope * z + self.offset)
            e, v = weight * (p - target), weight * p * (1 - p) + 1e-9
            grad = np.array([e @ z + 1e-3 * (self.slope - 1), e.sum()])
            hess = np.array([[v @ (z * z) + 1e-3, v @ z], [v @ z, v.sum() + 1e-6]])
            move = np.clip(np.linalg.solve(hess, grad), -0.5, 0.5)
            self.slope, self.offset = self.slope - move[0], self.offset - move[1]
        self.table, self.places = self.table[:1].copy(), {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": self.table[:1], "places": {}}

    def _windows(self, docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs and masks of all windows of the documents, and the document each belongs to."""
        if len(self.places) > REMEMBERED:
            self.places, self.table = {}, self.table[:1]
        words = [w for d in docs for w in d]
        flat = np.fromiter(map(self.places.get, words, repeat(0)), np.int64, len(words))
        missing = np.flatnonzero(flat == 0)
        if len(missing):
            new = list({words[i] for i in missing})
            self.places.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, np.array([self.inputs.row(w) for w in new], np.float32)])
            flat[missing] = [self.places[words[i]] for i in missing]
        at = 0
        ids, owner = [], []
        for k, words in enumerate(docs):
            own, at = flat[at:at + len(words)], at + len(words)
            n = max(1, -(-(len(own) - WINDOW) // STEP) + 1)
            padded = np.zeros((n - 1) * STEP + WINDOW, np.int64)
            padded[:len(own)] = own
            ids.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP])
            owner.append(np.full(n, k))
        ids = np.concatenate(ids) if ids else np.zeros((0, WINDOW), np.int64)
        return self.table[ids], (ids > 0).astype(np.float32), np.concatenate(owner) if owner else np.zeros(0, int)

    def logits(self, docs: list[list[bytes]]) -> np.ndarray:
        worst = np.full(len(docs), -np.inf)
        x, mask, owner = self._windows(docs)
        for at in range(0, len(owner), BATCH_WINDOWS):
            rows = slice(at, at + BATCH_WINDOWS)
            np.maximum.at(worst, owner[rows], self.network.forward(x[rows], mask[rows]))
        return worst

    def score(self, texts: list[str | None]) -> np.ndarray:
        texts, out = [t or "" for t in texts], np.zeros(len(texts))
        for part in text_groups(texts, BATCH_WINDOWS * STEP * 6):
            docs = [words_of(t) for t in texts[part]]
            found = sigmoid(self.slope * self.logits(docs) + self.offset)
            out[part] = np.where([bool(d) for d in docs], found, 0.0)
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_each: int = TRAINING_ROWS,
                 label: str = "toxic") -> ToxicityModel | None:
    """Fit on at most ``rows_each`` documents of each label; None without documents of both."""
    rows = texts_of(docs, balanced_sample(labels, label, rows_each)).select("doc_id", "text", label).toPandas()
    rows = rows.sort_values([label, "doc_id"])  # the bounded sample, in a fixed order
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    y = rows[label].to_numpy().astype(int)
    if not len(y) or len(set(y)) < 2:
        return None
    return ToxicityModel(rows["text"].tolist(), y, counts[1] / (counts[0] + counts[1]))


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; 0 for a text without words or without a model."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()) if model else np.zeros(len(texts)))

    return F.pandas_udf(run, "double")(text)
