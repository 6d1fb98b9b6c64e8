"""Quality classifier: a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import balanced_sample, texts_of

TRAINING_ROWS = 10_000  # of each label, at most
_BYTE_KINDS = np.full(256, 5)  # other symbols
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b" \t\r\f\v", b"\n")):
    _BYTE_KINDS[list(_bytes)] = _kind
_BYTE_KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = 6
_BYTE_KINDS[0x80:] = 6


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; an empty or null text has a defined row too."""
    raw = (text or "").encode()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    size, n, n_lines = max(1, len(raw)), max(1, len(words)), max(1, len(lines))
    kinds = np.bincount(_BYTE_KINDS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 7) / size
    upper, digit, mark, blank, line, symbol, letter = kinds.tolist()
    distinct = len(set(words))
    return [
        math.log1p(len(words)),
        math.sqrt(upper), math.sqrt(digit), math.sqrt(mark), math.sqrt(symbol), letter,
        math.log(size / n),
        math.log(max(1, distinct)) / math.log(n + 1.0) if n > 1 else 1.0,
        math.sqrt(1 - len(set(lines)) / n_lines),
        math.log1p(n / n_lines),
        math.sqrt(sum(map(len, set(lines))) / size),
        math.sqrt(blank + line),
    ]


class QuadraticDiscriminant:
    """Two Gaussian classes whose covariances shrink towards the pooled one and the identity."""

    def __init__(self, x: np.ndarray, y: np.ndarray, prior: float, shrink: float = 0.1, floor: float = 0.02):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = (x - self.mean) / self.scale
        pooled = np.cov(np.concatenate([z[y == k] - z[y == k].mean(axis=0) for k in (0, 1)]).T)
        self.classes = []
        for k, share in ((0, 1 - prior), (1, prior)):
            own = z[y == k]
            cov = (1 - shrink) * np.cov(own.T) + shrink * pooled + floor * np.eye(z.shape[1])
            root = np.linalg.cholesky(cov)
            self.classes.append((own.mean(axis=0), np.linalg.inv(root),
                                 math.log(share) - np.log(np.diag(root)).sum()))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        bad, good = (const - 0.5 * (((z - mean) @ inverse.T) ** 2).sum(axis=1)
                     for mean, inverse, const in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_each: int = TRAINING_ROWS,
                label: str = "quality") -> QuadraticDiscriminant | None:
    """Fit on the statistics of at most ``rows_each`` documents of each label (1 is good).

    The classes' shares come from all labels. Without documents of both labels
    there is nothing to tell apart and the result is None.
    """
    stats = F.pandas_udf(lambda t: pd.Series([statistics(x) for x in t]), "array<double>")
    sample = texts_of(docs, balanced_sample(labels, label, rows_each))
    rows = sample.select(stats("text").alias("x"), label).toPandas()  # the bounded sample
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    y = rows[label].to_numpy()
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        return None
    return QuadraticDiscriminant(np.stack(rows["x"]), y, counts[1] / (counts[0] + counts[1]))


def quality_score(model: QuadraticDiscriminant | None, text: Column) -> Column:
    """Probability (0 to 1) that a text is good; 1 for every text if there is no model."""
    def run(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.ones(len(texts)))
        return pd.Series(model.score(np.array([statistics(t) for t in texts])))

    return F.pandas_udf(run, "double")(text)
