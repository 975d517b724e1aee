"""A quality classifier that compares how well a text compresses with two dictionaries.

One zstandard dictionary comes from texts labelled good, one from texts
labelled bad.  A text like the good ones shrinks further with the first.  The
difference of both sizes, normalised by their sum, becomes a probability by a
logistic curve fitted on other labelled texts; that curve also sees how far
the text shrinks at all, since endless repetition suits every dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.session import stored

DICTIONARY_BYTES = 112 * 1024
PIECE = 1000
PIECES = 8
FRAME_BYTES = 2048
SAMPLE_ROWS = 12_000


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the coefficients of the logistic curve."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that each whole text is good; null and empty texts are scored alike."""
        return F.pandas_udf(self._scores, "double")(text)

    def _scores(self, texts: pd.Series) -> pd.Series:
        return pd.Series(self.probabilities(sizes(texts, self.good, self.bad)), dtype="float64")

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(_with_constant((features - self.centre) / self.scale) @ self.coefficients)


def sizes(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """What the logistic curve sees of each text, all of it from compressed sizes.

    Long texts are compressed in short frames, each with a fresh dictionary;
    otherwise they would soon lean on their own beginning instead.
    """
    compressors = [zstandard.ZstdCompressor(level=3, dict_data=_dictionary(d)) if d else
                   zstandard.ZstdCompressor(level=3) for d in (good, bad)]
    rows = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = memoryview((text or "").encode("utf-8", "replace"))
        frames = [data[j:j + FRAME_BYTES] for j in range(0, max(1, len(data)), FRAME_BYTES)]
        n_good, n_bad = (sum(len(c.compress(frame)) for frame in frames) for c in compressors)
        rows[i] = (n_bad - n_good) / (n_bad + n_good), n_good / max(100, len(data)), n_bad / max(100, len(data))
    return np.hstack([rows, rows ** 2])


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """The texts of at most ``sample_rows`` labelled documents, written once: doc_id, text and good.

    The ids are chosen first, those with the smallest hashes, so only their
    texts are fetched and no text is shuffled on the way.  Of an id's several
    texts or labels the least counts.
    """
    known = labels.filter(F.col("good").isNotNull()).groupBy("doc_id").agg(F.min("good").cast("int").alias("good"))
    chosen = stored(known.join(documents.select("doc_id"), "doc_id", "left_semi")
                    .orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(sample_rows), "sampled-labels")
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good")
                  .agg(F.min("text").alias("text")), "sampled-texts")


def fit_classifier(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CompressionClassifier:
    """Learn from ``documents`` (doc_id, text) as far as ``labels`` (doc_id, good: 1 or 0) covers them.

    At most ``sample_rows`` documents are used: one half for the dictionaries, up to ``PIECES`` pieces of
    ``PIECE`` characters spread over each text, and the other half, whole, for
    the curve.  Only pieces and sizes reach the driver.  Without labels every
    score is 0.5; with labels of one kind it is close to that kind's.
    """
    sample = labelled_sample(documents, labels, sample_rows)
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(2)) == 1
    text = F.coalesce("text", F.lit(""))
    step = F.greatest(F.lit(PIECE), F.ceil(F.length(text) / PIECES).cast("int"))
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text)), step),
                         lambda at: F.substring(text, at, F.lit(PIECE)))
    found = sample.filter(~for_curve).select("good", F.explode(pieces).alias("piece")).toPandas()
    good, bad = (train_dictionary(sorted(found["piece"][found["good"] == kind])) for kind in (1, 0))

    def measure(batches):
        for batch in batches:
            features = sizes(batch["text"], good, bad)
            yield pd.DataFrame({"good": batch["good"], "features": list(features)})

    seen = sample.filter(for_curve).select("good", "text").mapInPandas(measure, "good int, features array<double>").toPandas()
    if seen.empty:
        return CompressionClassifier(good, bad, np.zeros(6), np.ones(6), np.zeros(7))
    features, is_good = np.array(seen["features"].tolist()), seen["good"].to_numpy(float)
    order = np.lexsort((*features.T, is_good))
    features, is_good = features[order], is_good[order]
    centre, scale = features.mean(0), features.std(0) + 1e-9
    return CompressionClassifier(good, bad, centre, scale, _fit((features - centre) / scale, is_good))


def train_dictionary(pieces: list[str]) -> bytes:
    """A zstandard dictionary from samples; too few to train on serve as the dictionary themselves."""
    data = [piece.encode("utf-8", "replace") for piece in pieces if piece]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(data)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def _with_constant(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _fit(features: np.ndarray, target: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Penalised logistic regression by Newton steps, halved until they improve the fit."""
    x = _with_constant(features)
    penalty = np.full(x.shape[1], ridge)

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float(np.logaddexp(0, z).sum() - target @ z + 0.5 * penalty @ (b * b))

    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = _logistic(x @ b)
        gradient = x.T @ (p - target) + penalty * b
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty), gradient)
        size = 1.0
        while size > 1e-6 and loss(b - size * step) > loss(b):
            size /= 2
        b = b - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return b
