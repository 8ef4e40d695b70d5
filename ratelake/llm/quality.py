"""Document quality by attention-based multiple-instance learning.

A text is a bag of passages. Every passage is encoded as a vector of its make-up: kinds of
characters, which kinds follow each other, word lengths and repetition. A gated attention network
learns, from labels of whole documents only, which passages matter; the attention-weighted mean of
the passages is then scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.sampling import binary, labelled_sample

PASSAGE_BYTES = 1024
# Labelled documents that the network is fitted on, with all their passages.
TRAINING_DOCS = 4_000
HIDDEN = 16
EPOCHS = 60

# Kinds of bytes: other, lower case, upper case, digit, space, line break, sentence mark, symbol,
# part of a character beyond ASCII.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))), 1):
    _KINDS[list(_bytes)] = _kind
_N = 9
FEATURES = _N * _N + 5


def encode_passages(text: bytes) -> np.ndarray:
    """One row of features per passage of PASSAGE_BYTES; an empty text has one empty passage."""
    data = np.frombuffer(text, np.uint8)
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    out = np.zeros((n, FEATURES), np.float32)
    if not len(data):
        return out
    kinds = _KINDS[data].astype(np.int32)
    passage = np.arange(len(data) - 1, dtype=np.int32) // PASSAGE_BYTES
    pairs = np.bincount(passage * (_N * _N) + kinds[:-1] * _N + kinds[1:], minlength=n * _N * _N).reshape(n, -1)
    out[:, : _N * _N] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    for i in range(n):
        words = text[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES].split()
        if words:
            distinct = len(set(words))
            following = len(set(zip(words, words[1:])))
            out[i, _N * _N :] = (
                distinct / len(words), following / len(words), min(1, len(words) / 200),
                min(2.0, PASSAGE_BYTES / len(words) / 10), 1,
            )
    return out


def _bags(each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(each), np.cumsum([0, *map(len, each)])[:-1]


class AttentionModel:
    """score = sigmoid(w . z + b), z = sum of a_i h_i over the passages i of a document, with
    h = tanh(x H) and attention a = softmax(u . (tanh(h V) * sigmoid(h G)))."""

    def __init__(self, weights: dict[str, np.ndarray], prior: float):
        self.weights, self.prior = weights, prior

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ w["H"])
        v, g = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["G"])))
        e = (v * g) @ w["u"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        a = e / np.add.reduceat(e, starts)[doc]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"doc": doc, "h": h, "v": v, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["w"] + w["b"], -30, 30)))}

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(starts), self.prior)
        return self._forward(x, starts)["p"]

    @classmethod
    def fit(cls, each: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Adam on the log loss, with both labels weighted alike. With one label only, or none, the
        model always gives the share of label 1 (0.5 without rows)."""
        prior = float(labels.mean()) if len(labels) else 0.5
        if prior in (0.0, 1.0) or not len(labels):
            return cls({}, prior)
        rng = np.random.default_rng(seed)
        shape = {"H": (FEATURES, HIDDEN), "V": (HIDDEN, HIDDEN), "G": (HIDDEN, HIDDEN), "u": (HIDDEN,), "w": (HIDDEN,), "b": (1,)}
        model = cls({k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shape.items()}, prior)
        moments = {k: [np.zeros(s), np.zeros(s)] for k, s in shape.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(each))
            for i in range(0, len(order), 128):
                picked = order[i : i + 128]
                x, starts = _bags([each[j] for j in picked])
                step += 1
                for k, grad in model._gradients(x, starts, labels[picked], prior).items():
                    m, s = moments[k]
                    m += 0.1 * (grad - m)
                    s += 0.01 * (grad**2 - s)
                    change = 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
                    model.weights[k] -= change.astype(np.float32)
        return model

    def _gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, prior: float) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, starts)
        doc, h, v, g, a = f["doc"], f["h"], f["v"], f["g"], f["a"]
        error = (f["p"] - y) * np.where(y == 1, 0.5 / prior, 0.5 / (1 - prior)) / len(y)
        dz = error[:, None] * w["w"]
        da = (dz[doc] * h).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, starts)[doc])
        dv = de[:, None] * w["u"] * g * (1 - v**2)
        dg = de[:, None] * w["u"] * v * g * (1 - g)
        dh = (a[:, None] * dz[doc] + dv @ w["V"].T + dg @ w["G"].T) * (1 - h**2)
        return {"H": x.T @ dh, "V": h.T @ dv, "G": h.T @ dg, "u": (v * g).T @ de, "w": f["z"].T @ error, "b": np.array([error.sum()])}


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> AttentionModel:
    """Fit on a random sample of about TRAINING_DOCS labelled documents. The passages
    are encoded where the rows are; only their features reach the driver."""

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages(t or b"").tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    sample = labelled_sample(docs, binary(labels, label_column), id_column, text_column, label_column, TRAINING_DOCS)
    found = sample.select("label", features("text").alias("x")).collect()
    each = [np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in found]
    return AttentionModel.fit(each, np.array([r.label for r in found], float))


def score(model, text: Column) -> Column:
    """Likelihood of label 1 of each whole text, from 0 to 1. Null counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        each = [encode_passages(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.value.score(*_bags(each)).astype(float) if each else np.zeros(0))

    return of(text)
