"""Toxicity of texts whose authors hide words.

Writers disguise words with digits and symbols (``1d10t``), spaces (``i d i o t``) and repeated
letters (``idiiiot``). Such a stretch is a lattice of the letters and word breaks it may stand for.
A Viterbi search finds the likeliest words in it under a character language model of the whole
corpus. The restored text is then scored by logistic regression over all its words and word beginnings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.sampling import binary, labelled_sample

TRAINING_DOCS = 12_000
EPOCHS = 5
# Share of a text's features that each pass learns from, chosen at random. So a word that mostly stands
# beside a stronger one gets a weight too.
KEPT = 0.5
# Of the harmless texts learned from, at most this share scores ALARM or more.
ALARM, FALSE_ALARMS = 0.7, 0.005
# Evidence that a feature must gather before it gets a weight. With one toxic text in ten, it has to
# tell about four of them apart, so the words that two or three copies of one text share get none.
LEAST_EVIDENCE = 10.0
STEMS = (4, 5, 6)

# Letters that digits and symbols stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_LETTER = r"[^\W\d_]"
_SYMBOL = r"[0-9@$!|+]"
_ANY = r"(?:[^\W_]|[@$!|+])"
_REPEATED = re.compile(rf"({_LETTER})\1\1")


def _hidden(*signs: str) -> re.Pattern:
    """Finds stretches that are s p a c e d out, or begin with one of the signs of a disguise."""
    return re.compile(rf"(?<![^\W_@$!|+])(?:{_ANY}(?:[ .*_-]{_ANY}(?![^\W_])){{2,}}|(?={'|'.join(signs)}){_ANY}++)")


_WITH_SYMBOL = rf"{_LETTER}*+{_SYMBOL}"  # d1sgu1$ed
_HIDDEN = _hidden(_WITH_SYMBOL)
# Slower, so only for texts that have a repeaaated letter.
_HIDDEN_OR_REPEATED = _hidden(_WITH_SYMBOL, rf"{_ANY}*?({_LETTER})\1\1")
_HAS_LETTER = re.compile(_LETTER)
_RUN = re.compile(r"(.)\1\1+", re.DOTALL)
# Costs, in nats, of reading a symbol as a letter, and of skipping a separator or repeated letter.
_READ, _SKIP = 0.5, 0.1
# And of a word break at a symbol that seldom follows a word without a space.
_GLUED = dict.fromkeys("01345789@$", 2.0)
_ORDER = 32  # letters of the model: 0 word border, 1-26 a-z, 27 any other
_GRAM = 4  # letters that the model sees at once
_CHUNK = 1 << 20  # bytes counted at once
_CACHED_CHARS = 64  # longer stretches hardly ever occur twice


def _code(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27


_CODES = np.full(256, 0, np.uint8)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27


def count_grams(text: bytes) -> np.ndarray:
    """How often each letter or word border follows the letters before it in its word."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    c = _CODES[data[(data & 0xC0) != 0x80]]  # a character beyond ASCII counts once
    c = c[np.r_[True, (c[1:] | c[:-1]) != 0]].astype(np.int32)  # and so does a run of borders
    gram, inside = c[1:].copy(), np.ones(len(c) - 1, bool)
    for back in range(1, _GRAM):
        before = np.r_[np.zeros(back - 1, np.int32), c[: len(c) - back]][: len(gram)]
        inside &= before != 0
        gram += before * inside * _ORDER**back
    return np.bincount(gram, minlength=_ORDER**_GRAM)


def gram_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """``count_grams`` of all texts, as a table of fixed size. Letters beyond a-z are one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_ORDER**_GRAM, np.int64)
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for t in batch.column(0).cast(pa.binary()).to_pylist():
                held.append(t or b"")
                size += len(held[-1])
                if size >= _CHUNK:
                    total += count_grams(b" ".join(held))
                    held, size = [], 0
        total += count_grams(b" ".join(held))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["gram", "n"])

    rows = texts.select(text_column).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(_ORDER**_GRAM)
    table[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return table


class Deobfuscator:
    """Restores disguised words under a character model."""

    def __init__(self, counts: np.ndarray):
        likely = np.full(_ORDER, 1 / _ORDER)
        for n in range(1, _GRAM + 1):
            seen = counts.reshape(-1, _ORDER**n).sum(axis=0).reshape(-1, _ORDER)
            # Where little was seen, the model with one letter less decides.
            shorter = np.tile(likely.reshape(-1, _ORDER), (len(seen) // max(1, likely.size // _ORDER), 1))
            likely = (seen + 5 * shorter) / (seen.sum(axis=1, keepdims=True) + 5)
        self.cost = -np.log(likely).astype(np.float32).reshape(-1)

    def restore_word(self, hidden: str) -> str:
        """The likeliest words of a lattice. A symbol or separator that is read as a word break
        stays as it is. Of equal readings the one found first counts."""
        cost, whole = self.cost, _ORDER ** (_GRAM - 1)
        # By the letters before in the word, and the last one: cost, and the characters read so far,
        # each linked to the one before.
        paths: dict = {(0, ""): (0.0, None)}
        for c in hidden:
            letter = c.isalpha()
            options = LOOKALIKES.get(c) or (c if letter else "")
            extra = 0.0 if letter else _READ
            after: dict = {}
            for (context, last), (total, read) in paths.items():
                at = context * _ORDER
                steps = [((at + _code(o)) % whole, o, total + extra + cost.item(at + _code(o)), (read, o)) for o in options]
                if last and (not options or last in options):
                    steps.append((context, last, total + _SKIP, read))
                if not letter:
                    steps.append((0, "", total + (cost.item(at) + _GLUED.get(c, 0.0) if last else 0.0), (read, c)))
                for context_after, o, t, r in steps:
                    state = context_after, o
                    if state not in after or t < after[state][0]:
                        after[state] = t, r
            paths = after
        read = min(((t + (cost.item(context * _ORDER) if last else 0.0), r) for (context, last), (t, r) in paths.items()), key=lambda x: x[0])[1]
        word = []
        while read:
            read, c = read
            word.append(c)
        return "".join(reversed(word))

    def restore(self, text: str) -> str:
        """A text in lower case with its disguised words restored."""
        if not hasattr(self, "_known"):
            self._known = lru_cache(100_000)(self.restore_word)
        text = text.lower()
        return (_HIDDEN_OR_REPEATED if _REPEATED.search(text) else _HIDDEN).sub(self._restored, text)

    def _restored(self, found: re.Match) -> str:
        if not _HAS_LETTER.search(found[0]):
            return found[0]
        # A letter stands twice in a row at most.
        hidden = _RUN.sub(r"\1\1", found[0])
        return self._known(hidden) if len(hidden) <= _CACHED_CHARS else self.restore_word(hidden)

    def __getstate__(self) -> dict:
        return {"cost": self.cost}


_BREAK = re.compile(r"[\W\d_]+")


@lru_cache(200_000)
def word_features(word: str) -> tuple[int, ...]:
    """A word (`` word ``) and its beginnings (`` wor``), hashed."""
    return crc32(f" {word} ".encode()), *(crc32(f" {word[:n]}".encode()) for n in STEMS if len(word) >= n)


def text_features(text: str) -> np.ndarray:
    """The distinct features of a text in lower case."""
    words = set(_BREAK.split(text)) - {""}
    return np.fromiter(set(chain.from_iterable(map(word_features, words))), np.uint32)


def fit_weights(texts: list[np.ndarray], labels: np.ndarray) -> tuple[dict[int, float], float]:
    """Weights by feature, and the bias, of a logistic regression in which both labels weigh alike.

    Features are learned text by text, each at a pace that slows with what it has learned, and stay at
    zero until they have gathered LEAST_EVIDENCE (the FTRL-proximal method). No weight is negative, as
    harmless words around an insult do not excuse it. With one label only, or none, just the bias
    tells."""
    toxic, clean = int((labels == 1).sum()), int((labels == 0).sum())
    if not toxic or not clean:
        return {}, math.log((toxic + 0.5) / (clean + 0.5))
    names = np.unique(np.concatenate(texts))
    each = [np.searchsorted(names, t).astype(np.int32) for t in texts]
    part = np.where(labels == 1, len(labels) / toxic, len(labels) / clean) / 2
    evidence, squares = np.zeros(len(names)), np.zeros(len(names))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.maximum(0, evidence[at] - LEAST_EVIDENCE) / (0.1 + np.sqrt(squares[at]))

    bias, bias_squares = 0.0, 1e-8
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(each)):
            at = each[i][rng.random(len(each[i])) < KEPT]
            now = weights(at)
            error = (_sigmoid(now.sum() + bias) - labels[i]) * part[i]
            before = squares[at]
            squares[at] = before + error**2
            evidence[at] += (np.sqrt(squares[at]) - np.sqrt(before)) * now - error
            bias_squares += error**2
            bias -= 0.1 * error / math.sqrt(bias_squares)
    found = weights(slice(None))
    # Whole texts have more features than those learned from, so harmless ones may score too high.
    harmless = np.array([found[at].sum() for at, y in zip(each, labels) if not y])
    bias = min(bias, math.log(ALARM / (1 - ALARM)) - float(np.quantile(harmless, 1 - FALSE_ALARMS)) - 0.01)
    return {int(names[i]): float(found[i]) for i in np.flatnonzero(found)}, bias


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-min(30.0, max(-30.0, x))))


class ToxicityModel:
    """Restores a text and adds up the weights of its distinct features. Features without a weight,
    and so an empty text too, leave the score at the bias."""

    def __init__(self, restorer: Deobfuscator, weights: dict[int, float], bias: float):
        self.restorer, self.weights, self.bias = restorer, weights, bias

    def _weighted(self, word: str) -> tuple[int, ...]:
        return tuple(f for f in word_features.__wrapped__(word) if f in self.weights)

    def score(self, text: str) -> float:
        if not hasattr(self, "_known"):
            self._known = lru_cache(200_000)(self._weighted)
        words = set(_BREAK.split(self.restorer.restore(text))) - {""}
        found = set(chain.from_iterable(map(self._known, words)))
        return _sigmoid(self.bias + math.fsum(self.weights[f] for f in found))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_known"}


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Character counts come from all documents, weights from about TRAINING_DOCS labelled ones. Their
    texts are restored where the rows are; only hashed features reach the driver."""
    restorer = Deobfuscator(gram_counts(docs, text_column))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(restorer.restore(t)).tobytes() for t in texts.to_pylist()], pa.binary())

    sample = labelled_sample(docs, binary(labels, label_column), id_column, text_column, label_column, TRAINING_DOCS)
    found = sample.select("label", features("text").alias("features")).collect()
    weights = fit_weights([np.frombuffer(r.features, np.uint32) for r in found], np.array([r.label for r in found], float))
    return ToxicityModel(restorer, *weights)


def score(model, text: Column) -> Column:
    """Likelihood of label 1 of each whole text, from 0 to 1. Null counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t or "") for t in texts.to_pylist()], pa.float64())

    return of(text)
