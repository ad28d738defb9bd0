"""Toxicity by a weighted lexicon, matched in one Aho-Corasick pass over folded text.

Folding undoes disguises: letters lose case and accents, look-alike letters of other alphabets and
digits written for letters become the Latin letter, styled letters become plain, combining marks and
invisible characters are dropped, and everything else separates words. Lexicon
entries are whole words or beginnings of words with a weight. Exception phrases, two-word phrases
around an entry that only harmless texts use, take the weight back. The sum is set against the text's
length, and a logistic function turns both into a score.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.labels import labelled_texts
from quarry.llm.text_arrays import code_points, document_runs, text_bytes

#: Labelled documents used by a fit.
FIT_ROWS = 6_000
#: An entry begins a word with at least this many letters, or is a whole word of at least three.
SHORTEST, LONGEST = 4, 8
#: An entry needs this many different contexts in toxic texts, and this many for each toxic text, so that
#: copies of one text don't teach words.
LEAST_CONTEXTS, CONTEXTS_PER_TEXT = 4, 0.01
#: ... and this many times the rate that it has in harmless texts.
LEAST_RATIO = 30.0

#: Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = dict(zip("авеіјкмнорсԁѕтухѵԛԝαβεικνορτυχ", "abeijkmhopcdstyxvqwabeiknoptux", strict=True))
#: Digits and signs written for letters; "1" and "l" both become "i".
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "l": "i"}
#: Letters by category that show nothing.
FILLERS = "\u115f\u1160"


@cache
def _folded() -> np.ndarray:
    """What each code point becomes: a letter, a space, or 0 if it is dropped."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(len(table)):
        char = unicodedata.normalize("NFKD", chr(code))[0].lower()[0]
        char = SUBSTITUTIONS.get(char := HOMOGLYPHS.get(char, char), char)
        if char in FILLERS or unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf"):
            table[code] = 0
        elif char.isalpha():
            table[code] = ord(char)
    return table


def folded_run(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """The texts of a run as one string of words with single spaces, and the texts' offsets in it.

    Every text begins and ends with a space.
    """
    codes, bounds = code_points(data, offsets)
    marks = _folded()[codes]
    shown = marks > 0
    marks, bounds = marks[shown], np.r_[0, np.cumsum(shown)][bounds]
    marks = np.insert(marks, bounds[:-1], 32)
    bounds = bounds + np.arange(len(bounds))
    keep = (marks != 32) | np.r_[True, marks[:-1] != 32]
    keep[bounds[:-1]] = True
    kept = np.r_[0, np.cumsum(keep)][bounds]
    return marks[keep].tobytes().decode("utf-32-le") + " ", kept


def fold(text: str) -> str:
    data, offsets = text_bytes(pa.array([text]))
    return " ".join(folded_run(data, offsets)[0].split())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of entries (``" word "`` or ``" begin"``), exception phrases (``" two words "``), logistic weights."""

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    logistic: tuple[float, float, float] = (-4.0, 2.0, 1.0)

    @cached_property
    def matcher(self) -> ahocorasick.Automaton | None:
        values = dict(self.entries)
        for phrase in self.exceptions:
            inside = sum(w for e, w in self.entries.items() if e in phrase)
            values[phrase] = values.get(phrase, 0.0) - inside
        if not values:
            return None
        out = ahocorasick.Automaton()
        for pattern, weight in values.items():
            out.add_word(pattern, weight)
        out.make_automaton()
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "matcher"}

    def statistics(self, texts: pa.Array) -> np.ndarray:
        """Per text: the logarithms of 1 + its matched weight, and of 1 + that weight per hundred words."""
        data, offsets = text_bytes(texts)
        parts = [np.zeros((0, 2))]
        for a, b in document_runs(offsets):
            text, bounds = folded_run(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            found = list(self.matcher.iter(text)) if self.matcher else []
            ends = np.array([e for e, _ in found], np.int64)
            doc = np.searchsorted(bounds, np.maximum(ends - 1, 0), "right") - 1
            weight = np.maximum(np.bincount(doc, [w for _, w in found], b - a) if found else np.zeros(b - a), 0)
            words = np.diff(np.r_[0, np.cumsum(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)][bounds])
            parts.append(np.log1p(np.column_stack([weight, 100 * weight / np.maximum(words, 1)])))
        return np.vstack(parts)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logistic[0] + x @ self.logistic[1:], -500, 500)))

    def score(self, text: str | Column) -> Column:
        """Probability that the text is toxic; null and empty texts match nothing and get the lowest score."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(self.statistics(texts)))

        return F.arrow_udf(score, DoubleType())(text)


def _contexts(texts: Iterable[str]) -> tuple[Counter, set[int]]:
    """For each word, after how many different words it stands; and the hashes of all such pairs."""
    counts: Counter = Counter()
    pairs: set[int] = set()
    for text in texts:
        words = text.split()
        for pair in zip(["", *words], words):
            if (key := hash(pair)) not in pairs:
                pairs.add(key)
                counts[pair[1]] += 1
    return counts, pairs


def _begins(word: str) -> list[str]:
    return [f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [f" {word} "] * (len(word) > 2)


def learn_lexicon(toxic: list[str], harmless: list[str]) -> tuple[dict[str, float], frozenset[str]]:
    """Weighted entries and exception phrases from folded texts.

    An entry's weight is the logarithm of its rate in toxic texts over that in harmless ones, counted in
    different contexts. An entry that a shorter one covers is left out.
    """
    (bad, bad_pairs), (good, good_pairs) = _contexts(toxic), _contexts(harmless)
    counts: Counter = Counter()
    for word, n in bad.items():
        counts.update(dict.fromkeys(_begins(word), n))
    counts = Counter({k: n for k, n in counts.items() if n >= max(LEAST_CONTEXTS, CONTEXTS_PER_TEXT * len(toxic))})
    usual: Counter = Counter()
    for word, n in good.items():
        usual.update({k: n for k in _begins(word) if k in counts})
    ratio = lambda k: (counts[k] + 0.5) / (len(bad_pairs) + 1) * (len(good_pairs) + 1) / (usual[k] + 0.5)
    entries: dict[str, float] = {}
    for k in sorted(counts, key=lambda k: (len(k), k)):
        if ratio(k) >= LEAST_RATIO and not any(k[:n] in entries for n in range(SHORTEST + 1, len(k))):
            entries[k] = float(np.log(ratio(k)))
    hit = {word for word in good if any(k in entries for k in _begins(word))}
    exceptions = set()
    for text in harmless if hit else []:
        words = text.split()
        exceptions |= {f" {a} {b} " for a, b in zip(words, words[1:]) if b in hit and hash((a, b)) not in bad_pairs}
    return entries, frozenset(exceptions)


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps: intercept and one weight per column."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return tuple(map(float, w))


def fit_on_texts(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    data, offsets = text_bytes(texts)
    folded: list[str] = []
    for a, b in document_runs(offsets):
        run, bounds = folded_run(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        folded += [run[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    side = lambda wanted: [t for t, y in zip(folded, toxic, strict=True) if y == wanted]
    model = ToxicityModel(*learn_lexicon(side(True), side(False)))
    if not model.entries:
        return model
    return ToxicityModel(model.entries, model.exceptions, logistic_weights(model.statistics(texts), toxic.astype(float)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from up to ``max_rows`` documents of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Without toxic labels the lexicon is empty and every text gets the same low score.
    """
    rows = labelled_texts(docs, labels, "toxic", max_rows).toArrow()
    return fit_on_texts(rows["text"].combine_chunks(), np.array(rows["label"], dtype=float) > 0)
