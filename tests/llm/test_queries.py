"""The named corpus queries over whole tables, against plain-Python statements of what they return."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from ratelake.llm import queries
from ratelake.llm.byte_bpe import ByteBpe
from tests.llm.conftest import RANKS

BLANK = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(frame):
    found = frame.collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, folder, texts):
    plain = {i: (t or "").translate(dict.fromkeys(map(ord, BLANK))) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    found = rows(queries.exact_duplicates(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        group = groups[plain[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(group), i == keep, digest(plain[i]))


def test_near_duplicates(spark, folder, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and top(a) != top(b):
            component[max(top(a), top(b))] = min(top(a), top(b))
    found = rows(queries.near_duplicates(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), top(i), top(i) == i)


def test_repeated_lines(spark, folder, texts):
    key = lambda line: line.strip(BLANK).translate(UPPER)
    first, holders = {}, Counter()
    for i in sorted(texts):
        for k in {key(x) for x in (texts[i] or "").split("\n")}:
            first.setdefault(k, i)
            holders[k] += 1
    found = rows(queries.repeated_lines(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holders[key(x)] < 2 or first[key(x)] == i]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), digest("\n".join(kept)))


def test_encoded_documents(spark, folder, texts):
    encoding = ByteBpe(RANKS.read_bytes()).encoding
    found = rows(queries.encode_documents(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        ids = encoding.encode_ordinary(texts[i] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), digest(texts[i] or ""))


def test_tokens_per_line(spark, folder, texts):
    encoding = ByteBpe(RANKS.read_bytes()).encoding
    found = Counter()
    for r in queries.tokens_per_line(spark, folder).collect():
        found[r.doc_id] += r.n_tokens
    assert all(found[i] == len(encoding.encode_ordinary(t or "")) for i, t in texts.items())


def test_license_places(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = rows(queries.license_places(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[i] or "").translate(UPPER))
        places = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        labels = {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_languages(spark, folder, texts):
    known = {r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if crc32(str(r.doc_id).encode()) % 3 != 1}
    found = rows(queries.languages(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in known - {None} if any(map(str.isalpha, texts[i] or "")) else r.lang_pred == "und"


@pytest.mark.parametrize("query, folds, held_out, threshold", [(queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3)])
def test_scores(spark, folder, texts, query, folds, held_out, threshold):
    found = rows(query(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (crc32(str(i).encode()) % folds == held_out)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_mixed_sources(spark, folder, texts):
    found = rows(queries.mixed_sources(spark, folder))
    assert found.keys() == texts.keys()
    totals = Counter()
    for r in found.values():
        for domain, share in r.shares.items():
            totals[domain] += r.tokens * r.rate * share
    assert max(totals.values()) == pytest.approx(min(totals.values()), rel=0.02)


def test_empty_tables(spark, folder, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for query in (
        queries.exact_duplicates, queries.near_duplicates, queries.repeated_lines, queries.encode_documents, queries.tokens_per_line,
        queries.license_places, queries.languages, queries.toxicity_scores, queries.quality_scores, queries.mixed_sources,
    ):
        assert query(spark, scratch).count() == 0
