"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds its letters' vectors,
each rotated by its place, by multiplication. A text is the bundle (sum) of its n-grams' vectors, and a
language the bundle of its texts. A text gets the language whose prototype has the largest cosine.
That only compares the languages with each other; whether a text is in one of them at all shows in its
cosine with the whole bundle, set against what that language's texts of the same length have.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quarry.llm.text_arrays import code_points, document_runs, text_bytes

#: Length of the vectors.
DIMENSIONS = 512
#: Letters in an n-gram.
ORDER = 3
#: Distinct symbols: 0 for everything between words, a-z, and the other letters dealt over the rest.
SYMBOLS = 64
#: How sharply the score tells the best language from the others.
SHARPNESS = 30.0
UNDETERMINED = "und"
#: A text is foreign to its best language below this share of the median cosine of that language's texts.
LEAST_LIKENESS = 0.4
#: Classes of text length; each holds texts of up to twice as many letters as the one before.
LENGTHS = 40


@cache
def _symbol_of() -> np.ndarray:
    """Symbol of each code point, in either case; 0 if it isn't a letter."""
    table = np.zeros(sys.maxunicode + 1, np.int8)
    for code in range(len(table)):
        char = chr(code).lower()[0]
        if unicodedata.category(char)[0] == "L":
            table[code] = ord(char) - 96 if "a" <= char <= "z" else 27 + ord(char) * 40_503 % 65_537 % (SYMBOLS - 27)
    return table


@cache
def _letter_vectors() -> np.ndarray:
    """Random signs per symbol, rotated for each place of an n-gram: [place, symbol, dimension]."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(signs, place, axis=1) for place in range(ORDER)])


def _run_vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, bounds = code_points(data, offsets)
    symbols = _symbol_of()[codes]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    letters = np.bincount(doc[symbols > 0], minlength=len(offsets) - 1)
    # A gap before and after each text, and one gap for any run of other characters.
    symbols = np.insert(symbols, bounds[:-1], 0)
    doc = np.insert(doc, bounds[:-1], np.arange(len(offsets) - 1))
    keep = (symbols > 0) | np.r_[True, symbols[:-1] > 0]
    symbols, doc = np.r_[symbols[keep], np.zeros(ORDER, np.int64)], doc[keep]
    grams = np.zeros(len(doc), np.int64)
    for place in range(ORDER):
        grams = grams * SYMBOLS + symbols[place : place + len(doc)]
    full = symbols[1 : len(doc) + 1] > 0  # the middle letter; leaves out n-grams that span two words or texts
    grams, doc = grams[full], doc[full]
    seen = np.flatnonzero(np.bincount(grams, minlength=1))
    place_of = np.zeros(SYMBOLS**ORDER, np.int64)
    place_of[seen] = np.arange(len(seen))
    counts = np.bincount(doc * len(seen) + place_of[grams], minlength=(len(offsets) - 1) * len(seen)).reshape(len(offsets) - 1, -1)
    bound = np.ones((len(seen), DIMENSIONS), np.int8)
    for place, vectors in enumerate(_letter_vectors()):
        bound *= vectors[seen // SYMBOLS ** (ORDER - 1 - place) % SYMBOLS]
    return counts.astype(np.float32) @ bound.astype(np.float32), letters


def vector_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors of the texts and their numbers of letters, for one run of texts after another.

    A text without n-grams has a zero vector. Vectors are as large as the texts, so keep only what is made of them.
    """
    data, offsets = text_bytes(texts)
    for a, b in document_runs(offsets, 1 << 19):
        vectors, letters = _run_vectors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        yield vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), letters


def text_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All vectors and numbers of letters of :func:`vector_runs` together."""
    parts = [(np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, np.int64)), *vector_runs(texts)]
    return np.vstack([v for v, _ in parts]), np.concatenate([n for _, n in parts])


def _cosines(texts: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of the texts with unit ``rows``, and the texts' numbers of letters."""
    across = rows.T.astype(np.float32)
    parts = [(np.zeros((0, len(rows)), np.float32), np.zeros(0, np.int64)), *((vectors @ across, letters) for vectors, letters in vector_runs(texts))]
    return np.vstack([c for c, _ in parts]), np.concatenate([n for _, n in parts])


def _language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language of a task's texts: the sum of their vectors."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names, of = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
        for vectors, _ in vector_runs(batch["text"]):
            own, of = of[: len(vectors)], of[len(vectors) :]
            for i in np.unique(own):
                sums[names[i]] = sums.get(names[i], 0.0) + vectors[own == i].sum(axis=0, dtype=float)
    values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), values], ["lang", "values"])


PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their prototypes (unit rows) less what all languages share, and their whole bundles (unit rows)."""

    languages: list[str]
    prototypes: np.ndarray
    bundles: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        vectors, letters = text_vectors(texts)
        if not self.languages:
            return [UNDETERMINED] * len(vectors), np.zeros(len(vectors))
        cosines = vectors @ self.prototypes.T.astype(np.float32)
        best = cosines.argmax(axis=1)
        weight = np.exp(SHARPNESS * (cosines - cosines.max(axis=1, keepdims=True)).astype(float))
        names = [self.languages[i] if n else UNDETERMINED for i, n in zip(best, letters, strict=True)]
        return names, np.where(letters > 0, 1 / weight.sum(axis=1), 0.0)

    def identify(self, text: str | Column) -> Column:
        """Struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 if the text is null or has no letter."""

        def identify(texts: pa.Array) -> pa.Array:
            names, scores = self.predict(texts)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return F.arrow_udf(identify, PREDICTION)(text)

    def likeness(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each text's best language (-1 without letters), class of its length, and cosine with that language's bundle."""
        cosines, letters = _cosines(texts, np.vstack([self.prototypes, self.bundles]))
        lengths = np.minimum(np.log2(letters + 1).astype(np.int64), LENGTHS - 1)
        if not self.languages:
            return np.full(len(letters), -1), lengths, np.zeros(len(letters))
        best = cosines[:, : len(self.languages)].argmax(axis=1)
        cosines = cosines[np.arange(len(best)), len(self.languages) + best]
        return np.where(letters > 0, best, -1), lengths, cosines.astype(float)


@dataclass(frozen=True)
class KnownLanguages:
    """A model and the least likeness of a text to its best language: [language, class of length]."""

    model: LanguageModel
    limits: np.ndarray

    def include(self, text: str | Column) -> Column:
        """Whether the text is in one of the languages; false if it is null or has no letter."""

        def include(texts: pa.Array) -> pa.Array:
            best, lengths, cosines = self.model.likeness(texts)
            found = best >= 0
            found[found] = cosines[found] >= self.limits[best[found], lengths[found]]
            return pa.array(found)

        return F.arrow_udf(include, BooleanType())(text)


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.select("text", "lang").filter("text is not null and lang is not null")


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Prototypes from all ``docs`` with ``text`` and ``lang``.

    Texts become vectors and are summed by language on the executors; the driver gets one vector a language.
    """
    places = _labelled(docs).mapInArrow(_language_sums, "lang string, values array<double>").select("lang", F.posexplode("values").alias("place", "value"))
    sums = places.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    if not len(sums):
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros((0, DIMENSIONS)))
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    return LanguageModel(list(table.index), centred(table.to_numpy()), _unit(table.to_numpy()))


def _own_likeness(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``best``, ``length`` and ``cosine`` of the texts that ``model`` was learned from, without those that have no letter.

    Not a function in a column: Spark would compute it once for the filter and again for the result.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, model.likeness(batch["text"]))), ["best", "length", "cosine"])

    return _labelled(docs).select("text").mapInArrow(measure, "best long, length long, cosine double").filter("best >= 0")


def fit_known_languages(docs: DataFrame) -> KnownLanguages:
    """Fit the languages, then measure how like them their own texts are, by length.

    Lengths without texts lie between their neighbours; texts shorter than all that were learned from are not judged.
    """
    model = fit_languages(docs)
    medians = _own_likeness(docs, model).groupBy("best", "length").agg(F.percentile_approx("cosine", 0.5).alias("cosine")).orderBy("length").toPandas()
    limits = np.zeros((len(model.languages), LENGTHS))
    for best, rows in medians.groupby("best"):
        limits[best] = LEAST_LIKENESS * np.interp(np.arange(LENGTHS), rows["length"], rows["cosine"], left=0.0)
    return KnownLanguages(model, limits)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def centred(sums: np.ndarray) -> np.ndarray:
    """Unit prototypes from summed vectors; with several languages, their mean is taken off first."""
    prototypes = _unit(sums)
    return _unit(prototypes - prototypes.mean(axis=0)) if len(prototypes) > 1 else prototypes
