"""Probability that a text is of good quality, learnt from labelled documents.

A text is described by a few statistics of its words, characters and lines.
Random Fourier features of these approximate a Gaussian kernel, so ridge
regression on them separates classes that no straight line does.  The normal
equations are sums over rows, which every task adds up for its own rows.  An
isotonic fit turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlens.llm.compression import SYMBOLS, word_counts
from claimlens.operators.sums import summed

UPPER, DIGITS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?"
N_STATISTICS = 16
N_BINS = 1000


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_at: np.ndarray
    probability_at: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant, one row for each text."""
        waves = np.cos((statistics - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights


def text_statistics(text: Column) -> Column:
    """The statistics of each text as an array of doubles; a null text is like an empty one."""

    @arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        import zstandard

        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([describe(t.as_py() or b"", compress) for t in texts], pa.list_(pa.float64()))

    return described(text.cast("binary"))


def describe(body: bytes, compress) -> list[float]:
    """The statistics of one UTF-8 text: shares lie between 0 and 1, sizes are logarithms."""
    words, counts = body.split(), word_counts(body)
    size, n = max(1, len(body)), max(1, len(words))
    share = lambda characters: (len(body) - len(body.translate(None, characters))) / size
    lines = body.count(b"\n") + 1
    return [
        np.log1p(len(body)),
        np.log(size / n),
        len(compress(body)) / size,
        counts["n_repeat_words"] / n,
        counts["n_dup_lines"] / lines,
        np.log(n / lines),
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        counts["n_symbols"] / n,
        share(UPPER),
        share(DIGITS),
        share(MARKS),
        share(b".,;:"),
        share(b"|"),
        share(SYMBOLS),
        1 - counts["word_chars"] / max(1, len(b"".join(words))),
    ]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS)


def learn(
    labelled: DataFrame,
    statistics_col: str = "statistics",
    label_col: str = "quality",
    n_features: int = 256,
    width: float = 6.0,
    ridge: float = 1e-3,
    seed: int = 7,
) -> QualityModel | None:
    """A model of rows with statistics and a label of 0 or 1; None where no row has both."""
    rows = labelled.select(statistics_col, F.col(label_col).cast("double")).dropna()

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(0))
        return np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])

    n, *totals = summed(rows, moments, 1 + 2 * N_STATISTICS)
    if not n:
        return None
    mean, square = np.array(totals).reshape(2, -1) / n
    random = np.random.default_rng(seed)
    size = n_features + 1
    model = QualityModel(
        mean,
        np.sqrt(np.maximum(square - mean**2, 1e-6)),
        random.normal(size=(N_STATISTICS, n_features)) / width,
        random.uniform(0, 2 * np.pi, n_features),
        np.zeros(size),
        np.array([0.0, 1.0]),
        np.array([0.0, 1.0]),
    )

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        x, y = model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()
        return np.concatenate([(x.T @ x).ravel(), x.T @ y])

    both = summed(rows, equations, size * size + size)
    squares, products = both[:-size].reshape(size, size), both[-size:]
    model.weights = np.linalg.solve(squares + ridge * n / size * np.eye(size), products)

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        bins = _bins(model.raw(_matrix(batch.column(0))))
        return np.concatenate([np.bincount(bins, w, N_BINS) for w in (None, batch.column(1).to_numpy())])

    count, good = summed(rows, histogram, 2 * N_BINS).reshape(2, -1)
    full = np.flatnonzero(count)
    points = [(float(b), float(good[b] / count[b]), float(count[b])) for b in full]
    table = labelled.sparkSession.createDataFrame(points, "raw double, share double, n double")
    fitted = IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="n").fit(table)
    model.raw_at, model.probability_at = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def _bins(raw: np.ndarray) -> np.ndarray:
    """Raw scores from -0.5 to 1.5 in equal bins; those beyond lie in the outer bins."""
    return np.clip((raw + 0.5) / 2 * N_BINS, 0, N_BINS - 1).astype(np.int64)


def score(statistics: Column, model: QualityModel | None) -> Column:
    """Probability of label 1 for each array of statistics; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @arrow_udf("double")
    def scored(statistics: pa.Array) -> pa.Array:
        return pa.array(np.interp(_bins(model.raw(_matrix(statistics))), model.raw_at, model.probability_at))

    return scored(statistics)
