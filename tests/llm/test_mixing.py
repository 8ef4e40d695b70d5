"""Mixing: expected tokens per domain meet the targets, within the rates' bounds."""

import numpy as np
import pytest

from ratelake.llm import byte_bpe, mixing
from ratelake.llm.tables import stored
from tests.llm.conftest import ODD_TEXTS, RANKS
from tests.llm.test_language_id import made_up


@pytest.fixture(scope="session")
def mixed_docs(spark):
    """Made up: 90 English texts, 30 German ones, and 30 that are half and half."""
    rows = [(i, made_up("en", i), "en") for i in range(90)] + [(100 + i, made_up("de", i), "de") for i in range(30)]
    rows += [(200 + i, made_up("de", i) + " " + made_up("en", i), None) for i in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def bpe(spark):
    return byte_bpe.load_bpe(spark, str(RANKS))


def sums(frame):
    rows = frame.select("mix.*").collect()
    assert all(abs(r.copies - r.rate) < 1 for r in rows)
    return {d: sum(r.tokens * r.rate * r.shares[d] for r in rows) for d in ("en", "de")}, rows


def test_targets_are_met(mixed_docs, bpe):
    model = mixing.learn_domains(mixed_docs, mixed_docs, "lang")
    profiles = stored(mixing.profile(mixed_docs, model, bpe))
    for targets in ({"en": 1, "de": 1}, {"en": 1, "de": 4}, {"en": 99, "de": 1}):
        mix = mixing.solve(profiles, model, targets)
        got, rows = sums(mixing.apply_mix(profiles, mix))
        total = sum(r.tokens for r in rows)
        if targets["en"] < 99:
            for d, w in targets.items():
                assert got[d] == pytest.approx(total * w / sum(targets.values()), rel=1e-3)
        assert all(0 <= r.rate <= 8 for r in rows)


def test_tokens_are_those_of_the_tokenizer(spark, mixed_docs, odd_docs, bpe):
    model = mixing.learn_domains(mixed_docs, mixed_docs, "lang")
    profiles = stored(mixing.profile(odd_docs, model, bpe))
    rows = mixing.apply_mix(profiles, mixing.solve(profiles, model, {"en": 1})).select("text", "mix.tokens").collect()
    assert [r.tokens for r in rows] == [len(bpe.value.encode(r.text or "")) for r in rows]


def test_nothing_shrinks_with_least_one(mixed_docs, bpe):
    model = mixing.learn_domains(mixed_docs, mixed_docs, "lang")
    profiles = stored(mixing.profile(mixed_docs, model, bpe))
    got, rows = sums(mixing.apply_mix(profiles, mixing.solve(profiles, model, {"en": 1, "de": 1}, least=1.0)))
    assert min(r.copies for r in rows) >= 1
    assert got["de"] == pytest.approx(got["en"], rel=0.02)


def test_scarce_domains_reach_their_target(spark, bpe, monkeypatch):
    """Made up: 4 German texts beside 600 English ones, and a sample much smaller than the labels."""
    monkeypatch.setattr(mixing, "TRAINING_DOCS", 60)
    rows = [(i, made_up("en", i), "en") for i in range(600)] + [(1000 + i, made_up("de", i), "de") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = mixing.learn_domains(docs, docs, "lang")
    assert model.domains == ["de", "en"]
    profiles = stored(mixing.profile(docs, model, bpe))
    mix = mixing.solve(profiles, model, {"en": 1, "de": 1})
    got, _ = sums(mixing.apply_mix(profiles, mix))
    assert got["de"] == pytest.approx(got["en"], rel=0.01) and not mix.missed
    with pytest.warns(UserWarning, match="de has"):
        assert "de" in mixing.solve(profiles, model, {"en": 1, "de": 1}, most=8.0).missed


def test_odd_and_empty(spark, mixed_docs, odd_docs, bpe):
    model = mixing.learn_domains(mixed_docs, mixed_docs, "lang")
    odd_docs = stored(mixing.profile(odd_docs, model, bpe))
    rows = mixing.apply_mix(odd_docs, mixing.solve(odd_docs, model, {"en": 1})).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(np.isclose(sum(r.mix.shares.values()), 1) for r in rows)
    assert mixing.apply_mix(odd_docs.limit(0), mixing.solve(odd_docs.limit(0), model, {"en": 1})).count() == 0
    with pytest.raises(ValueError):
        mixing.solve(odd_docs, model, {"xx": 1})
    nothing = mixing.learn_domains(mixed_docs.limit(0), mixed_docs.limit(0), "lang")
    unlabelled = stored(mixing.profile(mixed_docs, nothing, bpe))
    assert {r.mix.rate for r in mixing.apply_mix(unlabelled, mixing.solve(unlabelled, nothing, {})).collect()} == {1.0}


def test_rates_equal_the_nearest_solution(mixed_docs, bpe):
    """Within the bounds, the rates are those nearest to 1 that meet the targets: no shift between
    documents that keeps both totals brings them nearer."""
    model = mixing.learn_domains(mixed_docs, mixed_docs, "lang")
    profiles = stored(mixing.profile(mixed_docs, model, bpe))
    mix = mixing.solve(profiles, model, {"en": 1, "de": 1})
    _, rows = sums(mixing.apply_mix(profiles, mix))
    tokens = np.array([r.tokens for r in rows], float)
    shares = np.array([[r.shares[d] for d in mix.domains] for r in rows])
    rates = np.array([r.rate for r in rows])
    assert ((rates > 0) & (rates < 8)).all()
    # Plain least squares over all documents at once.
    a = (shares * tokens[:, None]).T / np.sqrt(tokens)
    exact = 1 + np.linalg.lstsq(a, tokens.sum() / 2 - (shares * tokens[:, None]).sum(axis=0), rcond=None)[0] / np.sqrt(tokens)
    assert rates == pytest.approx(exact, abs=1e-3)
