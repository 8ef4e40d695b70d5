"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import numpy as np
import pytest

from ratelake.llm import near_dedup
from ratelake.llm.components import components
from tests.llm.conftest import ODD_TEXTS


def expected(rows, words, threshold=0.8):
    sets = {}
    for i, t in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split()
        n = min(words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 100 * threshold * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def edited(text, share, chance):
    words = text.split()
    for i in chance.sample(range(len(words)), int(share * len(words))):
        words[i] = f"e{chance.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words", [2, 5])
def test_against_all_pairs(spark, words, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4_000)
    chance = random.Random(words)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for base in range(6):
        text = " ".join(f"w{chance.randrange(500)}" for _ in range(150))
        rows += [(len(rows) + k, edited(text, chance.choice([0, 0.01, 0.03, 0.06, 0.1]), chance)) for k in range(30)]
    chance.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words).collect()}
    assert got == expected(rows, words)


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_dedup.near_duplicates(docs, 2).collect()), key=str)
    assert got == [(2, 2, 2, True), (2, 2, 2, True), (3, 0, 3, True), (None, 2, None, True)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_estimates():
    chance = np.random.default_rng(1)
    errors = []
    for j in (0.3, 0.5, 0.8, 0.9):
        for n in (50, 800):
            both, rest = int(n * j), (n - int(n * j)) // 2
            items = chance.integers(0, 2**63, both + 2 * rest).astype(np.uint64)
            a, b = items[: both + rest], np.r_[items[:both], items[both + rest :]]
            x, y = near_dedup.registers(a), near_dedup.registers(b)
            assert (near_dedup.registers(items) == np.maximum(x, y)).all()
            counts = [np.array([f(x, y).sum()]) for f in (np.equal, np.greater, np.less)]
            errors.append(near_dedup.likeliest_similarity(*counts, np.array([len(a)]), np.array([len(b)]))[0] - both / len(items))
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.05


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)}
