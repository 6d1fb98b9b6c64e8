"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import balanced_sample, texts_of

TRAINING_ROWS = 600  # of each language, at most
ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
PIECE = 1 << 20  # characters of a very long text that are counted at once
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text's lower-cased characters, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), PIECE):
        part, keys = codes[at:at + PIECE + max(ORDERS) - 1], []
        for n in ORDERS:
            size = max(0, min(PIECE, len(codes) - at, len(part) - n + 1))
            key = np.full(size, n, np.uint64)
            for k in range(n):
                key = key * np.uint64(0x9E3779B97F4A7C15) + part[k:k + size]
            keys.append(key)
        total += np.bincount((np.concatenate(keys) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).view(np.int64),
                             minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


class LanguageModel:
    """TF-IDF weights and class weights; trained with FTRL-proximal and calibrated by a temperature."""

    def __init__(self, texts: list[str], langs: list[str], epochs: int = 3, alpha: float = 2.0,
                 l1: float = 0.02, l2: float = 0.01, seed: int = 7):
        self.langs = sorted(set(langs))
        docs = [ngram_counts(t) for t in texts]
        seen = np.zeros(BUCKETS)
        for found, _ in docs:
            seen[found] += 1
        self.idf = np.log((1 + len(docs)) / (1 + seen)) + 1
        y = np.array([self.langs.index(x) for x in langs])
        order = np.random.default_rng(seed).permutation(len(docs))
        check, train = order[:len(docs) // 5], order[len(docs) // 5:]
        if not len(check):
            check = train
        self.temperature = 1.0
        z, n = np.zeros((BUCKETS, len(self.langs))), np.zeros((BUCKETS, len(self.langs)))

        def weights(i):
            return np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((1 + np.sqrt(n[i])) / alpha + l2))

        for _ in range(epochs):
            for k in train:
                i, x = self._vector(*docs[k])
                w = weights(i)
                p = _softmax(x @ w)
                p[y[k]] -= 1
                g = np.outer(x, p)
                z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
                n[i] += g * g
        self.weights = weights(np.arange(BUCKETS)).astype(np.float32)
        logits = np.array([self._logits(*docs[k]) for k in check])
        losses = {t: -np.log(np.maximum(1e-12, [_softmax(row / t)[c] for row, c in zip(logits, y[check])])).mean()
                  for t in np.geomspace(0.05, 20, 49)}
        self.temperature = min(losses, key=losses.get)

    def _vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = (1 + np.log(counts)) * self.idf[found]
        return found, x / max(1e-12, np.sqrt(x @ x))

    def _logits(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        found, x = self._vector(found, counts)
        return x @ self.weights[found]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(self._logits(*ngram_counts(text)) / self.temperature)
        return self.langs[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_languages(docs: DataFrame, rows_each: int = TRAINING_ROWS, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from at most ``rows_each`` documents of each language; None if no row has a language."""
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"))
    rows = texts_of(docs, balanced_sample(labelled, "lang", rows_each), id_col, text_col).select(
        "text", "lang").toPandas()  # the bounded sample
    rows = rows[[any(map(str.isalpha, t)) for t in rows["text"]]] if len(rows) else rows
    return LanguageModel(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def predicted_language(model: LanguageModel | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); a text without letters, null or empty is ``und``."""
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = [model.predict(t) if model else (UNKNOWN, 0.0) for t in texts]
        return pd.DataFrame(rows, columns=["lang", "score"])

    return F.pandas_udf(run, "lang string, score double")(text)
