"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text accepts every string that occurs in it. A
new text is cut into the longest phrases that the automaton accepts. Text of the same language
falls into few, long phrases; the language whose phrases, weighted by the length of their
reference, are fewest per character wins.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Labelled text per language: so many characters, in pieces from all over the text, of so many distinct
# texts, picked by a hash. The size of the automata is proportional to it.
REFERENCE_TEXTS = 40
REFERENCE_CHARS = 600
PIECES = 3
# Steps by the most frequent letters lie in a table, those by others in a sorted list.
LETTERS = 63
# Texts are parsed in strips of this length side by side; a phrase ends at the end of its strip.
STRIP = 512


class SuffixAutomaton:
    """Accepts the substrings of a text. State 0 is the start; a step to -1 means that there is no such
    substring."""

    def __init__(self, codes: list[int]):
        states = suffix_steps(codes)
        steps = [(state, c, to) for state, each in enumerate(states) for c, to in each.items()]
        state, c, to = np.array(steps, np.int64).reshape(-1, 3).T
        self.table = np.full(len(states) * LETTERS, -1, np.int32)
        common = c < LETTERS
        self.table[state[common] * LETTERS + c[common]] = to[common]
        rare = (state[~common] << 32) + c[~common]
        order = np.argsort(rare)
        # The last entry is no step; it answers searches past the end.
        self.rare, self.rare_to = np.append(rare[order], -1), np.append(to[~common][order], -1).astype(np.int32)

    def step(self, state: np.ndarray, c: np.ndarray) -> np.ndarray:
        to = self.table[state * LETTERS + np.minimum(c, LETTERS - 1)]
        other = np.flatnonzero(c >= LETTERS)
        if len(other):
            wanted = (state[other].astype(np.int64) << 32) + c[other]
            at = np.searchsorted(self.rare[:-1], wanted)
            to[other] = np.where(self.rare[at] == wanted, self.rare_to[at], -1)
        return to


def suffix_steps(codes: list[int]) -> list[dict[int, int]]:
    """The steps from each state of a text's suffix automaton, by letter."""
    following, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at != -1:
            target = following[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and following[at].get(c) == target:
                    following[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return following


class LanguageModel:
    """Automata of all languages over a common alphabet: 0 for anything that is no letter, 1 for
    letters that the references lack."""

    def __init__(self, references: dict[str, str]):
        seen = Counter(c for t in references.values() for c in t.lower() if c.isalpha())
        self.letters = {c: i + 2 for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0])))}
        self.languages = sorted(references)
        codes = [self.codes(references[k]) for k in self.languages]
        self.automata = [SuffixAutomaton(c.tolist()) for c in codes]
        self.weights = np.array([np.log2(max(2, len(c))) for c in codes])

    def codes(self, text: str) -> np.ndarray:
        if not hasattr(self, "_lookup"):
            self._lookup = np.zeros(0x110000, np.int32)
            for c in range(0x110000):
                if chr(c).isalpha():
                    self._lookup[c] = 1
            for c, i in self.letters.items():
                self._lookup[ord(c)] = i
        codes = self._lookup[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        # Runs of other characters count as one.
        return codes[(codes != 0) | np.r_[True, codes[:-1] != 0]] if len(codes) else codes

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_lookup"}

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text and language, and characters per text in the last column."""
        codes = [self.codes(t) for t in texts]
        lengths = np.array([len(c) for c in codes])
        strips = -(-lengths // STRIP)
        owner = np.repeat(np.arange(len(texts)), strips)
        grid = np.full((len(owner), STRIP), -1, np.int32)
        at = 0
        for c, n in zip(codes, strips):
            grid[at : at + n].reshape(-1)[: len(c)] = c
            at += n
        order = np.argsort((grid >= 0).sum(axis=1), kind="stable")[::-1]
        owner, grid = owner[order], grid[order].T.copy()
        alive = (grid >= 0).sum(axis=1)
        out = np.zeros((len(texts), len(self.automata) + 1))
        out[:, -1] = lengths
        for k, automaton in enumerate(self.automata):
            state = np.zeros(len(owner), np.int32)
            count = np.zeros(len(owner), np.int32)
            for column, n in zip(grid, alive):
                if not n:
                    break
                c = column[:n]
                to = automaton.step(state[:n], c)
                ended = to < 0
                count[:n] += ended | (state[:n] == 0)
                # The character that did not fit begins the next phrase; an unknown one is a phrase.
                to[ended] = np.maximum(automaton.step(np.zeros(ended.sum(), np.int32), c[ended]), 0)
                state[:n] = to
            out[:, k] = np.bincount(owner, count, len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score per text. The score is 0 where two languages do equally well, and
        nears 1 the more phrases the second best needs. Ties go to the first by name. A single language
        is compared with one that knows single letters only."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not known or not self.automata:
            return languages, scores
        found = self.phrases([texts[i] for i in known])
        costs = found[:, :-1] * self.weights
        best = costs.argmin(axis=1)
        ranked = np.sort(costs if len(self.automata) > 1 else found[:, ::-1] * self.weights, axis=1)
        for i, b, s in zip(known, best, 1 - ranked[:, 0] / ranked[:, 1]):
            languages[i], scores[i] = self.languages[b], s
        return languages, scores


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from a bounded part of the labelled rows: REFERENCE_TEXTS texts of each language. Rows
    without a text or label are left out; without any row every text is ``und``."""
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(language_column).cast("string").alias("language"), F.xxhash64(text_column).alias("hash"), F.col(text_column).alias("text")
    )
    # Spark keeps the first hashes of each language in every task, so few rows are shuffled.
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    picked = rows.select("language", "hash").distinct().withColumn("place", place).where(F.col("place") <= REFERENCE_TEXTS)
    piece, length = REFERENCE_CHARS // PIECES, F.length("text")
    starts = [F.floor((length - piece) * i / (PIECES - 1)).cast("int") + 1 for i in range(PIECES)]
    spread = F.concat_ws(" ", *[F.substring("text", at, F.lit(piece)) for at in starts])
    part = F.when(length <= REFERENCE_CHARS, F.col("text")).otherwise(spread)
    texts = rows.join(F.broadcast(picked), ["language", "hash"]).groupBy("language", "hash").agg(F.min(part).alias("text"))
    references: dict[str, str] = {}
    for r in texts.orderBy("language", "hash").collect():
        references[r.language] = references.get(r.language, "") + " " + r.text
    return LanguageModel(references)


def identify(model, text: Column) -> Column:
    """``struct<lang, score>`` of each whole text, with ``und`` for null and for no letters."""
    fields = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def of(texts: pa.Array) -> pa.Array:
        languages, scores = model.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], fields=list(fields))

    return of(text)
