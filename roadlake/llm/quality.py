"""Quality of texts by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text is compressed with both; the one that knows its kind
makes it smaller.  The difference of the two sizes per byte of text, with the
better of both sizes per byte to tell text that compresses with anything, is
turned into a probability by logistic regression on labelled documents that the
dictionaries have not seen.

Texts are compressed in pieces of a fixed size, so that a long text is judged by
the dictionaries throughout and not by its own beginning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.common import excerpt, map_batches

PIECE = 1024


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


class Compressors:
    """Compressed size per byte of a text under the good and the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        self.both = []
        for data in (good, bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=level)
            self.both.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))

    def measure(self, text: str | None) -> tuple[float, float]:
        """(good size less bad size, smaller of both) per byte; zeros for an empty text."""
        pieces = _pieces(text)
        if not pieces:
            return 0.0, 0.0
        size = sum(map(len, pieces))
        good, bad = (sum(len(c.compress(x)) for x in pieces) for c in self.both)
        return (good - bad) / size, min(good, bad) / size


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the weights of (difference, size, 1)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        compressors = Compressors(self.good, self.bad)
        return _logistic(np.array([(*compressors.measure(x), 1.0) for x in texts]).reshape(-1, 3) @ np.array(self.weights))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull of the weights to zero."""
    w, pull = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        slope = x.T @ (weight * (p - y)) + pull @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-size:].rjust(8)


def train(good: list[str], bad: list[str], rates: tuple[float, float] = (1.0, 1.0), dictionary_bytes: int = 1 << 15, pieces_per_doc: int = 8) -> QualityModel:
    """Fit dictionaries to every other text and the calibration to the rest.

    ``rates`` are the shares of all good and all bad documents that were
    sampled; they weigh the samples so that scores match the labels' true mix.
    """
    spread = lambda text: (p := _pieces(text))[:: max(1, -(-len(p) // pieces_per_doc))]
    dictionaries = [_dictionary([x for text in texts[::2] for x in spread(text)], dictionary_bytes) for texts in (good, bad)]
    compressors = Compressors(*dictionaries)
    rest = [(compressors.measure(t), label, 1 / rate) for texts, label, rate in ((good, 1, rates[0]), (bad, 0, rates[1])) for t in texts[1::2] or texts]
    x = np.array([(*measured, 1.0) for measured, _, _ in rest])
    weights = _calibrate(x, np.array([r[1] for r in rest]), np.array([r[2] for r in rest]))
    return QualityModel(*dictionaries, tuple(weights.tolist()))


def fit_quality_model(docs: DataFrame, labels: DataFrame, docs_per_label: int = 1500, most_chars: int = 1 << 16, seed: int = 0) -> QualityModel | None:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    About ``docs_per_label`` documents of each label, chosen by hash, come to
    the driver, long ones with ``most_chars`` characters from all their parts.  None unless both
    labels occur.  A document with both labels counts as bad; of rows that share
    a ``doc_id`` the smallest text counts.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    rates = {q: min(1.0, docs_per_label / n) for q, n in counts.items()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(place < F.when(F.col("quality") == 1, rates[1]).otherwise(rates[0]))
    # the chosen labels are few at any size of the corpus: they go to the texts, which stay where they are read
    texts = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min(excerpt("text", most_chars)).alias("text"))
    rows = sorted((r["doc_id"], r["text"], r["quality"]) for r in texts.collect())
    good, bad = ([text for _, text, q in rows if q == label] for label in (1, 0))
    return train(good, bad, (rates[1], rates[0])) if good and bad else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text of the row is good.

    Empty and NULL texts are scored like others, from a difference of 0.
    Without a model every score is 1, so nothing is rejected.  An existing
    column named ``score`` is replaced, all others pass through.
    """
    docs = docs.drop("score")
    columns = docs.columns

    def score(batch: pa.RecordBatch) -> dict:
        scores = model.scores(batch["text"].to_pylist()) if model else np.ones(len(batch))
        return {c: batch[c] for c in columns} | {"score": scores}

    return map_batches(docs, score, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
