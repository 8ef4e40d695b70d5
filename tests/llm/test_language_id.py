"""Cross-parsing against a plain greedy parse, and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from ratelake.llm import language_id
from tests.llm.conftest import ODD_TEXTS


def test_automaton_accepts_exactly_the_substrings():
    chance = random.Random(1)
    for _ in range(30):
        text = [chance.randrange(3) for _ in range(25)]
        # Some letters lie in the table, the others in the sorted list.
        text = [c * 60 for c in text]
        automaton = language_id.SuffixAutomaton(text)
        parts = {tuple(text[i:j]) for i in range(26) for j in range(i, 26)}
        for _ in range(200):
            word, state = [60 * chance.randrange(3) for _ in range(chance.randrange(1, 7))], 0
            for c in word:
                state = automaton.step(np.array([state]), np.array([c]))[0] if state >= 0 else -1
            assert (state >= 0) == (tuple(word) in parts)


def test_phrases_equal_greedy_parse():
    model = language_id.LanguageModel({"x": "the cat sat on the mat", "y": "der hund und die katze"})
    for text in ["the hund sat", "zzz the", "cat", "the cat 123 sat!! on the mat" * 3]:
        codes = model.codes(text).tolist()
        for k, reference in enumerate(("the cat sat on the mat", "der hund und die katze")):
            known = model.codes(reference).tolist()
            n, at = 0, 0
            while at < len(codes):
                end = at + 1
                while end < len(codes) and any(known[i : i + end + 1 - at] == codes[at : end + 1] for i in range(len(known))):
                    end += 1
                n, at = n + 1, end
            assert model.phrases([text, "the"])[0, k] == n


def made_up(language, i):
    """A made-up text of words from one language."""
    words = {"en": "the of and house water with from have this they would", "de": "der und die haus wasser mit von haben dies sie würden"}[language].split()
    return " ".join(random.Random(i).choices(words, k=30))


def test_held_out_accuracy_and_odd_texts(spark, odd_docs):
    docs = spark.createDataFrame([(i, made_up(k, i), k) for i in range(60) for k in ("en", "de")], "doc_id long, text string, lang string")
    model = spark.sparkContext.broadcast(language_id.learn(docs.where("doc_id < 30")))
    found = docs.where("doc_id >= 30").select("lang", language_id.identify(model, F.col("text")).alias("f")).collect()
    assert np.mean([r.f.lang == r.lang for r in found]) == 1
    odd = odd_docs.select("text", language_id.identify(model, F.col("text")).alias("f")).collect()
    assert len(odd) == len(ODD_TEXTS)
    for r in odd:
        assert (r.f.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.f.score <= 1


def test_no_labels(spark, odd_docs):
    model = spark.sparkContext.broadcast(language_id.learn(odd_docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r.f.lang for r in odd_docs.select(language_id.identify(model, F.col("text")).alias("f")).collect()} == {"und"}


def test_large_scripts_are_told_apart():
    """Made up: two languages of 900 letters each, all of them in one script."""
    letters = [chr(0x4E00 + i) for i in range(1800)]
    chance = random.Random(2)
    write = lambda some: "".join(chance.choices(some, k=4000))
    model = language_id.LanguageModel({"a": write(letters[:900]), "b": write(letters[900:])})
    assert model.predict([write(letters[:900]), write(letters[900:])])[0] == ["a", "b"]


def test_signs_are_no_letters():
    model = language_id.LanguageModel({"a": "some text"})
    assert model.predict(["½ ²", "12 !", "ª"])[0] == ["und", "und", "a"]
    # With a single language, the other texts of a batch do not matter.
    assert model.predict(["some tex"])[1][0] == model.predict(["some tex", "zzz " * 100])[1][0] > 0.5


def test_references_come_from_the_whole_text(spark):
    """Made up: a text whose beginning is in the other language, and copies that would fill all places."""
    rows = [(i, "der " * 300 + "water house " * 200, "en") for i in range(80)] + [(100, "with from have " * 300, "en"), (101, "und das haus " * 100, "de")]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(["water house", "with from have", "das haus"])[0] == ["en", "en", "de"]
