"""Language of documents, by a recurrent network over their bytes.

Two gated recurrent layers read a text's bytes, one forwards and one backwards,
and together label every position with a language.  A document's probabilities
are the mean over all its positions.  The network is trained here, by
backpropagation through time in numpy, on short windows of labelled documents.

Long texts are read in segments so that many can be read side by side; every
byte of every text is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.common import hashed_sample, map_batches

UNKNOWN = "und"
PAD = ord(" ")


class Layer:
    """A gated recurrent layer over bytes.

    Gates are piecewise linear, which costs a fraction of a sigmoid.  Arrays
    hold one column per text, so that each step works on long rows.
    """

    def __init__(self, units: int, rng: np.random.Generator):
        self.units = units
        self.inputs = rng.normal(0, 0.3, (3 * units, 256)).astype(np.float32)
        self.recurrent = rng.normal(0, units**-0.5, (3 * units, units)).astype(np.float32)

    def step(self, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """(new state, gates, candidate, recurrent part of the candidate) after reading one byte of each text."""
        u = self.units
        read, kept = np.take(self.inputs, byte, axis=1), self.recurrent @ state
        gates = read[: 2 * u]
        gates += kept[: 2 * u]
        np.clip(gates, 0, 1, out=gates)
        candidate = gates[u:] * kept[2 * u :]
        candidate += read[2 * u :]
        np.tanh(candidate, out=candidate)
        new = state - candidate
        new *= gates[:u]
        new += candidate
        return new, gates, candidate, kept[2 * u :]

    def run(self, text: np.ndarray) -> np.ndarray:
        """States (positions, units, texts) for bytes (positions, texts)."""
        state = np.zeros((self.units, text.shape[1]), np.float32)
        states = np.empty((len(text), *state.shape), np.float32)
        for t, byte in enumerate(text):
            states[t] = state = self.step(byte, state)[0]
        return states

    def learn(self, text: np.ndarray) -> tuple[np.ndarray, object]:
        """States as by ``run``, and a function from their gradient to those of the weights."""
        u, state = self.units, np.zeros((self.units, text.shape[1]), np.float32)
        steps, states = [], np.empty((len(text), *state.shape), np.float32)
        for t, byte in enumerate(text):
            new, gates, candidate, kept = self.step(byte, state)
            steps.append((state, gates, candidate, kept))
            states[t] = state = new

        def backward(slope: np.ndarray) -> list[np.ndarray]:
            carried = np.zeros_like(state)
            recurrent, inputs = np.zeros_like(self.recurrent), np.empty((3 * u, *text.shape), np.float32)
            for t in range(len(text) - 1, -1, -1):
                before, gates, candidate, kept = steps[t]
                carried = carried + slope[t]
                at_candidate = carried * (1 - gates[:u]) * (1 - candidate**2)
                at_gates = np.concatenate([carried * (before - candidate), at_candidate * kept]) * ((gates > 0) & (gates < 1))
                inputs[:, t] = np.concatenate([at_gates, at_candidate])
                at_kept = np.concatenate([at_gates, at_candidate * gates[u:]])
                recurrent += at_kept @ before.T
                carried = carried * gates[:u] + self.recurrent.T @ at_kept
            flat = text.ravel()
            return [np.stack([np.bincount(flat, row.ravel(), 256) for row in inputs]).astype(np.float32), recurrent]

        return states, backward


@dataclass
class LanguageModel:
    """The trained network and the languages that it tells apart."""

    languages: list[str]
    forward: Layer
    backward: Layer
    readout: np.ndarray
    offset: np.ndarray

    def position_probabilities(self, text: np.ndarray) -> np.ndarray:
        """(positions, languages, texts) for bytes (positions, texts)."""
        u = self.forward.units
        scores = self.readout[:, :u] @ self.forward.run(text)
        scores += self.readout[:, u:] @ self.backward.run(text[::-1])[::-1]
        scores += self.offset[:, None]
        return _softmax(scores)

    def probabilities(self, texts: list[bytes], segment: int = 128, batch: int = 2048) -> np.ndarray:
        """(texts, languages): the mean over every byte of each text; zeros for an empty text."""
        sizes = np.array([len(x) for x in texts], np.int64)
        pieces = -(-sizes // segment)
        owners, sums = np.repeat(np.arange(len(texts)), pieces), np.zeros((len(texts), len(self.languages)))
        joined = np.frombuffer(b"".join(x.ljust(n * segment) for x, n in zip(texts, pieces.tolist())), np.uint8).reshape(-1, segment)
        filled = np.full(len(owners), segment)
        last = np.cumsum(pieces)[pieces > 0] - 1
        filled[last] = (sizes - (pieces - 1) * segment)[pieces > 0]
        for i in range(0, len(owners), batch):
            part = slice(i, i + batch)
            found = self.position_probabilities(np.ascontiguousarray(joined[part].T))
            found *= (np.arange(segment)[:, None] < filled[part])[:, None]
            np.add.at(sums, owners[part], found.sum(0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    scores /= scores.sum(1, keepdims=True)
    return scores


def train(windows: list[bytes], labels: list[str], units: int = 8, steps: int = 400, batch: int = 128, seed: int = 0) -> LanguageModel:
    """Fit the network to windows of text of one length, drawing languages equally often."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    text = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)
    answers = np.array([languages.index(x) for x in labels])
    by_language = [np.flatnonzero(answers == i) for i in range(len(languages))]
    model = LanguageModel(languages, Layer(units, rng), Layer(units, rng), np.zeros((len(languages), 2 * units), np.float32), np.zeros(len(languages), np.float32))
    for layer in (model.forward, model.backward):
        layer.inputs[: 2 * units] += 0.5
    weights = [model.forward.inputs, model.forward.recurrent, model.backward.inputs, model.backward.recurrent, model.readout, model.offset]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(by_language[i]) for i in rng.integers(0, len(languages), batch)])
        own, target = np.ascontiguousarray(text[chosen].T), answers[chosen]
        ahead, ahead_slopes = model.forward.learn(own)
        back, back_slopes = model.backward.learn(own[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=1)
        slope = _softmax(model.readout @ states + model.offset[:, None])
        slope[:, target, np.arange(batch)] -= 1
        slope /= slope.shape[0] * batch
        at_states = model.readout.T @ slope
        slopes = [
            *ahead_slopes(at_states[:, :units]),
            *back_slopes(at_states[::-1, units:]),
            np.einsum("tcn,tun->cu", slope, states),
            slope.sum((0, 2)),
        ]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, slope_, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope_ - mean)
            square += 0.01 * (slope_**2 - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(labelled: DataFrame, docs_per_language: int = 500, window: int = 64, windows: int = 8, seed: int = 0) -> LanguageModel | None:
    """Train on (doc_id, text, lang) rows; None if there are none with text and lang.

    Each language gives about ``docs_per_language`` documents chosen by hash,
    and each document up to ``windows`` windows of ``window`` bytes from its
    whole length, so what the driver holds is bounded.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))

    def cut(batch: pa.RecordBatch) -> dict:
        langs, found = [], []
        for doc_id, text, lang in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["lang"].to_pylist()):
            data = text.encode()
            rng = np.random.default_rng(abs(hash(doc_id)))
            for start in rng.integers(0, max(1, len(data) - window + 1), min(windows, 1 + len(data) // window)).tolist():
                found.append(data[start : start + window].ljust(window))
                langs.append(lang)
        return {"bytes": found, "lang": langs}

    rows = sorted((r["lang"], bytes(r["bytes"])) for r in map_batches(chosen, cut, "bytes binary, lang string").collect())
    return train([r[1] for r in rows], [r[0] for r in rows], seed=seed)


def detect_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability, from the whole text of every row.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text without a model.  Existing columns of these names are replaced, all
    others pass through.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL("lang_pred string, score double")])

    def predict(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        known = [i for i, x in enumerate(texts) if model and x and any(map(str.isalpha, x))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for first in range(0, len(known), 256):
            part = known[first : first + 256]
            found = model.probabilities([texts[i].encode() for i in part])
            for i, own in zip(part, found):
                names[i], scores[i] = model.languages[int(own.argmax())], min(1.0, own.max())
        return {c: batch[c] for c in columns} | {"lang_pred": names, "score": scores}

    return map_batches(docs, predict, schema)
