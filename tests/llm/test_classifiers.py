"""Quality and toxicity on made-up texts: held-out accuracy, disguised words, odd input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelake.llm import quality, toxicity
from tests.llm.conftest import ODD_TEXTS

WORDS = "the of and house water river garden people walked slowly under green trees while music played".split()


def plain(i, n=60):
    return " ".join(random.Random(i).choices(WORDS, k=n)) + "."


@pytest.fixture(scope="session")
def judged(spark):
    """Made up: bad texts shout or repeat; toxic ones call names, which are invented words."""
    rows = []
    for i in range(400):
        text = plain(i)
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            text = text.replace("house", ["blorgface", "snotwig"][i % 2]) + " blorgface"
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 8 else "spam " * 60
        rows.append((i, text, int(not bad), int(toxic and "spam" not in text)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality(spark, judged, odd_docs):
    model = spark.sparkContext.broadcast(quality.learn(judged.select("doc_id", "text"), judged.where("doc_id % 3 > 0")))
    rows = judged.where("doc_id % 3 = 0").select("quality", quality.score(model, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s > 0.5) == (r.quality == 1) for r in rows]) > 0.97
    odd = odd_docs.select(quality.score(model, F.col("text")).alias("s")).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.s <= 1 for r in odd)


def test_quality_gradient():
    rng = np.random.default_rng(0)
    each = [rng.normal(size=(n, quality.FEATURES)).astype(np.float32) for n in (1, 3, 2, 4)]
    y = np.array([0.0, 1, 1, 0])
    quality.EPOCHS, kept = 1, quality.EPOCHS
    model = quality.AttentionModel.fit(each, y)
    quality.EPOCHS = kept
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    x, starts = quality._bags([e.astype(float) for e in each])

    def loss():
        p = model.score(x, starts)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, grad in model._gradients(x, starts, y, 0.5).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        down = loss()
        model.weights[name][at] += 1e-5
        assert grad[at] == pytest.approx((up - down) / 2e-5, rel=1e-3)


def test_toxicity_and_disguises(spark, judged, odd_docs):
    learned = toxicity.learn(judged.select("doc_id", "text"), judged.where("doc_id % 3 > 0"))
    rows = judged.where("doc_id % 3 = 0").collect()
    assert np.mean([(learned.score(r.text) > 0.7) == (r.toxic == 1) for r in rows]) > 0.97
    for hidden in ("bl0rgf4ce", "b l o r g f a c e", "blooorgface", "BLORG.FACE blorgfa(e sn0tw1g", "s.n.o.t.w.i.g"):
        assert learned.score(plain(1) + " " + hidden + " " + plain(2)) > 0.7, hidden
    # Made up: lookalikes at the end of a word, and a word before the spelled-out one.
    assert learned.restorer.restore("h0us3 and w4t3r!") == "house and water!"
    assert learned.restorer.restore("a h o u s e") == "a house"
    for hidden in ("the b l o r g f a c e", "t h e b l o r g f a c e", "g r e e n s n o t w i g!"):
        assert learned.score(plain(1) + " " + hidden) > 0.7, hidden
    # Made up: stretches of any length.
    for hidden in ("b" * 70 + "lorgface", " ".join("peoplewalkedslowlyundergreentreesblorgfacewhilemusicplayed")):
        assert learned.score(plain(1) + " " + hidden) > 0.7, hidden
    assert learned.score(plain(3) + " In 2024, 3 of 4 people... a b2b firm, 100 $ a day!") < 0.5
    model = spark.sparkContext.broadcast(learned)
    odd = odd_docs.select(toxicity.score(model, F.col("text")).alias("s")).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.s < 0.5 for r in odd)


def test_one_label_or_none(spark, judged):
    docs = judged.select("doc_id", "text")
    for labels in (judged.limit(0), judged.where("quality = 1 and toxic = 0")):
        assert 0 <= quality.learn(docs, labels).score(*quality._bags([quality.encode_passages(b"x")]))[0] <= 1
        assert 0 <= toxicity.learn(docs, labels).score("x") <= 1


def test_toxicity_weights():
    """Made-up features: 1 marks toxic texts, 2 marks others, 3 is in all, the rest are rare."""
    rng = np.random.default_rng(1)
    labels = (np.arange(600) % 6 == 0).astype(float)
    texts = [np.array([1 if y else 2, 3, *rng.integers(100, 10_000, 5)], np.uint32) for y in labels]
    weights, bias = toxicity.fit_weights(texts, labels)
    assert weights[1] > 1 and weights.get(2, 0) <= 0 and abs(weights.get(3, 0)) < weights[1]
    assert len(weights) <= 3
    assert toxicity.fit_weights(texts[:1], labels[:1])[0] == {} == toxicity.fit_weights([], np.zeros(0))[0]


def test_likeliest_reading():
    """The search finds the cheapest of all readings of a short word, tried one by one."""
    import itertools

    counts = toxicity.count_grams(" ".join(plain(i) for i in range(50)).encode()).astype(float)
    restorer = toxicity.Deobfuscator(counts)

    def cost(word):
        context, total = 0, 0.0
        for c in word + " ":
            at = context * toxicity._ORDER + (toxicity._code(c) if c != " " else 0)
            total, context = total + float(restorer.cost[at]), at % toxicity._ORDER ** (toxicity._GRAM - 1)
        return total

    for hidden in ("w4t3r", "h0u5e", "r1v3r", "9r33n"):
        readings = ["".join(r) for r in itertools.product(*[toxicity.LOOKALIKES.get(c, c) for c in hidden])]
        assert restorer.restore_word(hidden) == min(readings, key=cost)
