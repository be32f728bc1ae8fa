"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three characters, words padded with a blank), most frequent first. A document
gets the same kind of list from its whole text. Its distance to a language is the
sum, over its n-grams, of how far each stands from its place in the language's
list; an n-gram missing there counts as the full length of the list. The nearest
language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNDETERMINED = "und"
PROFILE_SIZE = 400
DOCUMENTS_PER_LANGUAGE = 2000
_BITS = np.uint64(21)  # a code point fits in 21 bits, so three fit in one number
_BLANK = 32


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngrams(text: str) -> np.ndarray:
    """Every n-gram of a text as a number, repeats included; none if the text has
    no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = np.zeros(len(points) + 2, bool)
    letter[1:-1] = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    padded = np.full(len(points) + 2, _BLANK, np.uint64)
    padded[1:-1][letter[1:-1]] = points[letter[1:-1]]
    kept = letter.copy()
    kept[0] = True
    kept[1:] |= letter[:-1]
    chars, letter = padded[kept], letter[kept]
    pairs = (chars[:-1] << _BITS) | chars[1:]
    triples = (pairs[:-1] << _BITS) | chars[2:]
    return np.concatenate([chars[letter], pairs, triples[letter[1:-1]]])


def _ranked(ngrams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by value."""
    values, counts = np.unique(ngrams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class LanguageProfiles:
    """Learned profiles: ``places[i, j]`` is the place of n-gram ``ngrams[i]`` in
    the list of ``languages[j]``, or the length of the lists if it is not there."""

    languages: list[str]
    ngrams: np.ndarray
    places: np.ndarray
    size: int

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Per text the nearest language and a score from 0 to 1: how much nearer
        it is than the second nearest, as a share of the latter's distance. Ties go
        to the first language by name, with score 0. ``und``, with score 0, for a
        null text, one without letters, or when no language was learned."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            ngrams = _ngrams(text) if text and self.languages else ()
            if not len(ngrams):
                continue
            ranked = _ranked(ngrams, self.size)
            at = np.minimum(np.searchsorted(self.ngrams, ranked), len(self.ngrams) - 1)
            known = self.ngrams[at] == ranked
            moved = np.abs(self.places[at[known]] - np.flatnonzero(known)[:, None])
            moved[self.places[at[known]] == self.size] = self.size
            distance = moved.sum(axis=0) + self.size * np.count_nonzero(~known)
            best = int(np.argmin(distance))
            found[i] = self.languages[best]
            others = np.delete(distance, best)
            scores[i] = 1 - distance[best] / max(others.min(), 1) if len(others) else 1.0
        return found, scores


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, languages = (column.to_pylist() for column in batch.columns)
        for language in sorted(set(languages)):
            found = [_ngrams(t) for t, of in zip(texts, languages, strict=True) if of == language]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts)],
                ["language", "ngram", "n"],
            )


def learn_profiles(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    size: int = PROFILE_SIZE,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageProfiles:
    """Learn a profile for each language of ``labelled``, from a random sample of
    about ``documents_per_language`` whole texts of it. Rows whose text or language
    is null are not used. Only the finished profiles reach the driver."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageProfiles([], np.empty(0, np.uint64), np.empty((0, 0), np.int64), size)
    sample = rows.sampleBy("language", {k: min(1.0, documents_per_language / n) for k, n in sizes.items()}, seed=1)
    counts = (
        sample.mapInArrow(_count_ngrams, "language string, ngram bigint, n bigint")
        .groupBy("language", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    by_frequency = Window.partitionBy("language").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("place", F.row_number().over(by_frequency) - 1).where(F.col("place") < size).collect()
    languages = sorted({r["language"] for r in top})
    ngrams = np.unique(np.array([r["ngram"] for r in top], np.uint64))
    places = np.full((len(ngrams), len(languages)), size, np.int64)
    for r in top:
        places[np.searchsorted(ngrams, np.uint64(r["ngram"])), languages.index(r["language"])] = r["place"]
    return LanguageProfiles(languages, ngrams, places, size)


def identify_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text; see
    `LanguageProfiles.predict` for nulls, texts without letters and ties."""

    def predict(texts: pa.Array) -> pa.Array:
        found, scores = profiles.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang", "score"])

    return arrow_udf(predict, "lang string, score double")(text)
