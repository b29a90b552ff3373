"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random +1/-1 vector.  A letter trigram is bound into one
vector by multiplying the letters' vectors after rotating them by their
position; a text's profile is the bundle (sum) of its trigrams, a language's
prototype the bundle of all trigrams of its learning texts.  A text gets the
language whose prototype has the largest cosine with its profile.

Texts without a letter, and all texts when nothing could be learned, get
``und`` with score 0.  Equal cosines go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.llm.texts import per_text, remainder
from recordqa.sources.tables import read_table

DIMENSIONS = 512
SYMBOLS = 64
TRIGRAMS = SYMBOLS ** 3
CHUNK_CHARS = 2_000_000
UNDETERMINED = "und"


def _letter_codes() -> np.ndarray:
    """Per code point: 0 for what is no letter, else a symbol from 1 to 63."""
    codes = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    codes[letters] = np.where(letters < 128, letters % 32, 27 + letters % 37)
    return codes


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about CHUNK_CHARS characters, with the first one's position."""
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        text = (text or "").lower()
        if part and size + len(text) > CHUNK_CHARS:
            yield start, part
            start, size, part = i, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield start, part


def count_trigrams(part: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text position, trigram and count of each distinct trigram of each text.

    A run of other characters is one word boundary, which may start or end a
    trigram but not be its middle.
    """
    points = np.frombuffer("".join(f" {t} " for t in part).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(part), dtype=np.int64), [len(t) + 2 for t in part])
    symbols = codes[points].astype(np.int64)
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    symbols, owner = symbols[keep], owner[keep]
    grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    whole = (symbols[1:-1] > 0) & (owner[:-2] == owner[2:])
    keys, counts = np.unique(owner[:-2][whole] * TRIGRAMS + grams[whole], return_counts=True)
    return keys // TRIGRAMS, keys % TRIGRAMS, counts


class TrigramVectors:
    """Bound vectors of trigrams, made when first asked for."""

    def __init__(self) -> None:
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.turned = [np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters]
        self.place = np.full(TRIGRAMS, -1, np.int64)
        self.rows = np.empty((1024, DIMENSIONS), np.float32)
        self.used = 0

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        new = np.unique(grams[self.place[grams] < 0])
        if len(new):
            while self.used + len(new) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
            first, second, third = self.turned
            self.rows[self.used:self.used + len(new)] = (
                first[new // SYMBOLS ** 2] * second[new // SYMBOLS % SYMBOLS] * third[new % SYMBOLS])
            self.place[new] = np.arange(self.used, self.used + len(new))
            self.used += len(new)
        return self.rows[self.place[grams]]


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype vector per language from the columns text and lang.

    Trigram counts are summed per language in Spark; what reaches the driver is
    bounded by the languages times the 64^3 possible trigrams.
    """
    def count(batches):
        codes = _letter_codes()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(TRIGRAMS, np.int64)
                for _, part in _chunks(texts):
                    _, grams, counts = count_trigrams(part, codes)
                    total += np.bincount(grams, counts, TRIGRAMS).astype(np.int64)
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": found, "n": total[found]})

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = (known.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    vectors, prototypes = TrigramVectors(), {}
    for lang, rows in sorted(counts.groupby("lang"), key=lambda x: x[0]):
        bundle = rows["n"].to_numpy(np.float64) @ vectors(rows["gram"].to_numpy()).astype(np.float64)
        prototypes[lang] = bundle / max(np.linalg.norm(bundle), 1e-12)
    return prototypes


def language_column(prototypes: dict[str, np.ndarray]):
    """Column function: a text's language and the cosine behind it."""
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS).T

    def make():
        codes, vectors = _letter_codes(), TrigramVectors()

        def work(texts: pd.Series) -> pd.DataFrame:
            best = np.full(len(texts), len(names) - 1)
            score = np.zeros(len(texts))
            for start, part in _chunks(texts) if len(names) > 1 else ():
                owner, grams, counts = count_trigrams(part, codes)
                ends = np.flatnonzero(np.diff(owner, append=-1)) + 1
                for begin, end in zip(np.append(0, ends[:-1]), ends):
                    profile = counts[begin:end].astype(np.float32) @ vectors(grams[begin:end])
                    cosines = profile @ matrix / max(np.linalg.norm(profile), 1e-12)
                    row = start + owner[begin]
                    best[row] = cosines.argmax()
                    score[row] = np.clip(cosines.max(), 0, 1)
            return pd.DataFrame({"lang_pred": names[best], "score": score})
        return work

    return per_text(make, "lang_pred string, score double")


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (doc_id, text)."""
    return (docs.select("doc_id", language_column(prototypes)("text").alias("found"))
            .select("doc_id", "found.lang_pred", "found.score"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents")
    prototypes = learn_prototypes(docs.where(remainder("doc_id", 5) != 0))
    found = identify_languages(docs, prototypes)
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
