"""Mixing documents so that domains reach target weights.

A document may belong to several domains. A classifier, learned from a table of labels, gives its
share in each. Every document then gets a rate: how often it should occur in the mix. The rates
are the least-squares solution, within bounds, for which the expected tokens per domain meet the
targets.

A document's tokens are those of the tokenizer that the mix is made for, as languages differ in how
many tokens a word takes. The classifier reads words.

The solver is projected gradient descent with steps scaled by how the totals answer to them. One step
needs only token totals per domain and pair of domains, sums over all documents. As each document's rate
follows from its shares and one number per domain, no state is kept per document, and a lost executor
costs nothing but its share of one sum.
"""

from __future__ import annotations

import math
import warnings
from functools import reduce
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.sampling import labelled_sample

TRAINING_DOCS = 4_000
BUCKETS = 1 << 14
EPOCHS = 12
STEPS = 30
TOLERANCE = 1e-4
AT_BOUND = 0.01
# How far off its target, as a share of it, a domain is reported.
MISSED = 0.01


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of a text, each with its share of the text."""
    words, n = np.unique(np.fromiter(map(crc32, text.lower().split()), np.uint32) % BUCKETS, return_counts=True)
    return words, n / max(1, n.sum())


class DomainModel:
    """Softmax over the mean of word weights. Words are hashed; a text without words gets the
    domains' shares of the labelled documents."""

    def __init__(self, domains: list[str], weights: np.ndarray, bias: np.ndarray):
        self.domains, self.weights, self.bias = domains, weights, bias

    def shares(self, text: bytes) -> np.ndarray:
        """Share in each domain."""
        words, part = _words(text)
        logits = self.bias + part @ self.weights[words]
        shares = np.exp(logits - logits.max(initial=-math.inf))
        return shares / shares.sum()

    @classmethod
    def fit(cls, words: list[tuple[np.ndarray, np.ndarray]], labels: list[str], sizes: dict[str, int]) -> DomainModel:
        """``sizes`` is how many documents have each label, of which those with ``words`` are a sample.
        Without any there are no domains."""
        domains = sorted(set(labels))
        if not domains:
            return cls([], np.zeros((BUCKETS, 0)), np.zeros(0))
        y = np.array([domains.index(x) for x in labels])
        bias = np.log(np.bincount(y) / len(y))
        model = cls(domains, np.zeros((BUCKETS, len(domains))), bias)
        rng = np.random.default_rng(0)
        squares = np.full((BUCKETS, 1), 1e-8)
        for _ in range(EPOCHS):
            for i in rng.permutation(len(words)):
                at, part = words[i]
                if len(at):
                    logits = bias + part @ model.weights[at]
                    error = np.exp(logits - logits.max())
                    error /= error.sum()
                    error[y[i]] -= 1
                    step = part[:, None] * error
                    squares[at] += (step**2).sum(axis=1, keepdims=True)
                    model.weights[at] -= step / np.sqrt(squares[at])
        # The sample holds scarce domains more often than the documents do.
        known = np.array([sizes[d] for d in domains])
        model.bias = np.log(known / known.sum())
        return model


def learn_domains(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text") -> DomainModel:
    """Learn from about TRAINING_DOCS random rows of the table of labels, equally many per domain. Texts
    become hashed words where the rows are; only these reach the driver."""

    @F.arrow_udf("struct<word:array<int>,part:array<double>>")
    def words(texts: pa.Array) -> pa.Array:
        each = [_words(t) for t in texts.cast(pa.binary()).to_pylist()]
        fields = pa.struct([("word", pa.list_(pa.int32())), ("part", pa.list_(pa.float64()))])
        return pa.array([{"word": w.astype(np.int32), "part": n} for w, n in each], fields)

    named = labels.withColumn(label_column, F.col(label_column).cast("string"))
    known = named.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label_column).count().collect()}
    rows = labelled_sample(docs, named, id_column, text_column, label_column, TRAINING_DOCS, sizes)
    found = rows.select("label", words("text").alias("words")).collect()
    return DomainModel.fit([(np.array(r.words.word, np.int64), np.array(r.words.part)) for r in found], [r.label for r in found], sizes)


class Mix:
    """Rates for documents, by their shares in the domains. Each domain pulls at its documents with one
    number; a document's rate is 1 plus the pulls by its shares, moved to the nearest bound if it lies
    outside. ``missed`` has the domains off their target, with the expected tokens and the target."""

    def __init__(self, domains: list[str], least: float, most: float):
        self.domains, self.least, self.most = domains, least, most
        self.pulls = np.zeros(len(domains))
        self.missed: dict[str, tuple[float, float]] = {}

    def pulled(self, shares: Column) -> Column:
        """The rate before it is moved to a bound."""
        return reduce(add, [F.get(shares, F.lit(i)) * float(p) for i, p in enumerate(self.pulls)], F.lit(1.0))

    def rate(self, shares: Column) -> Column:
        return F.greatest(F.lit(float(self.least)), F.least(F.lit(float(self.most)), self.pulled(shares)))


def profile(docs: DataFrame, model: DomainModel, bpe, text_column: str = "text") -> DataFrame:
    """The documents with ``profile``: their tokens, and their share in each domain. Null text has no
    tokens. ``solve`` reads the profiles many times, so store them first."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = pa.struct([("tokens", pa.int64()), ("shares", pa.list_(pa.float64()))])

    @F.arrow_udf("struct<tokens:bigint,shares:array<double>>")
    def of(texts: pa.Array) -> pa.Array:
        each = [t or "" for t in texts.to_pylist()]
        return pa.array([{"tokens": len(bpe.value.encode(t)), "shares": sent.value.shares(t.encode())} for t in each], fields)

    return docs.withColumn("profile", of(F.col(text_column)))


def solve(docs: DataFrame, model: DomainModel, targets: dict[str, float], total_tokens: float | None = None, least: float = 0.0, most: float = math.inf) -> Mix:
    """For documents with profiles, find the rates, between ``least`` and ``most``, whose expected
    tokens per domain are ``targets`` (weights of any scale; a domain left out gets none) times
    ``total_tokens``.
    Without a total, it is that of the documents; with ``least`` 1, the smallest total at which no
    domain has to shrink. Where the bounds leave no exact solution, the nearest one is found, with
    a warning that names the targets missed. Without domains every rate is 1, or the bound next to it."""
    unknown = set(targets) - set(model.domains)
    if unknown or (model.domains and not sum(targets.values()) > 0):
        raise ValueError(f"targets need a positive weight, and domains with labels; unknown: {sorted(unknown)}")
    k = len(model.domains)
    mix = Mix(model.domains, least, most)
    if not k:
        return mix
    known = docs.select("profile.*")

    shares = F.col("shares")
    share = [F.get(shares, F.lit(i)) for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]

    def totals(mix: Mix) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens per domain, and by how much they change with each pull. Documents at a
        bound do not answer to small changes; a little of them counts, so that none is lost for good."""
        pulled = mix.pulled(shares)
        answers = F.when((pulled >= least) & (pulled <= most), 1.0).otherwise(AT_BOUND)
        sums = [F.sum(F.col("tokens") * mix.rate(shares) * a) for a in share]
        changes = [F.sum(F.col("tokens") * answers * share[i] * share[j]) for i, j in pairs]
        found = [x or 0.0 for x in known.agg(*sums, *changes).first()]
        change = np.zeros((k, k))
        for (i, j), x in zip(pairs, found[k:]):
            change[i, j] = change[j, i] = x
        return np.array(found[:k]), change

    held = np.array([x or 0.0 for x in known.agg(*[F.sum(F.col("tokens") * a) for a in share]).first()])
    weights = np.array([targets.get(d, 0.0) for d in model.domains]) / sum(targets.values())
    if total_tokens is None:
        total_tokens = held.sum()
        if least >= 1:
            total_tokens = max((h / w for h, w in zip(held, weights) if w > 0), default=0.0)
    if not held.sum():
        return mix
    wanted = total_tokens * weights
    # A domain without a target is measured by the total.
    scale = np.where(wanted > 0, wanted, total_tokens)
    before = None
    for step in range(STEPS + 1):
        sums, change = totals(mix)
        off = np.abs(wanted - sums) / scale
        # Where all that could help is at a bound, further steps hardly change the totals.
        stuck = before is not None and (np.abs(sums - before) / scale).max() <= TOLERANCE
        if off.max() <= TOLERANCE or stuck or step == STEPS:
            break
        before = sums
        mix.pulls = mix.pulls + np.linalg.pinv(change, rcond=1e-9) @ (wanted - sums)
    mix.missed = {d: (s, w) for d, s, w, o in zip(model.domains, sums.tolist(), wanted.tolist(), off) if o > MISSED}
    if mix.missed:
        warnings.warn("targets missed: " + ", ".join(f"{d} has {s:.0f} tokens, not {w:.0f}" for d, (s, w) in mix.missed.items()), stacklevel=2)
    return mix


def apply_mix(docs: DataFrame, mix: Mix, id_column: str = "doc_id") -> DataFrame:
    """Documents with profiles, and with ``mix``: tokens, shares by domain, rate, and copies, the
    whole number of times to take the document. Copies are the rate, rounded up or down by a hash of
    the id so that they meet it on average."""
    chance = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 20)) / F.lit(1 << 20)
    shares = F.map_from_arrays(F.array(*map(F.lit, mix.domains)).cast("array<string>"), F.col("profile.shares"))
    rated = docs.withColumn("__rate", mix.rate(F.col("profile.shares")))
    copies = F.floor(F.col("__rate") + chance).cast("int")
    mixed = F.struct(F.col("profile.tokens").alias("tokens"), shares.alias("shares"), F.col("__rate").alias("rate"), copies.alias("copies"))
    return rated.withColumn("mix", mixed).drop("__rate", "profile")
