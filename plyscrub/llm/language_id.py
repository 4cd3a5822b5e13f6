"""Identify languages with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is the product of its
letters' vectors, each rotated by its place; a text is the sum of its trigrams, and a
language the sum of its labelled texts. A text gets the language with the highest
cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .buffers import characters, map_batches, schema_with, text_slices
from .token_counts import LETTER, character_classes

DIMENSIONS = 1024
#: Letters share this many vectors by code point; 0 stands for everything between words.
SYMBOLS = 1021
UNKNOWN = "und"


@lru_cache(1)
def _symbols() -> np.ndarray:
    """Symbol of every code point; both cases of a letter have the same."""
    lower = np.fromiter((ord(c) if len(c := chr(k).lower()) == 1 else k for k in range(0x110000)), np.int32)
    return np.where(character_classes() == LETTER, 1 + lower % (SYMBOLS - 1), 0).astype(np.int16)


@lru_cache(1)
def _letter_vectors() -> list[np.ndarray]:
    """Vectors of all symbols, rotated for the first, second and third place of a trigram."""
    plain = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return [np.roll(plain, 2 - place, axis=1) for place in range(3)]


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and rows of the letter trigrams of each text; runs of other characters count as one symbol."""
    codes, _, edges = characters(data, offsets)
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges) + 2)  # each text between two separators
    symbol = np.zeros(len(row), np.int64)
    places = np.arange(len(codes)) + 1 + 2 * np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    symbol[places] = _symbols()[codes]
    keep = np.ones(len(symbol), bool)
    keep[1:] = (symbol[1:] != 0) | (symbol[:-1] != 0) | (row[1:] != row[:-1])
    symbol, row = symbol[keep], row[keep]
    inside = row[2:] == row[:-2]
    return ((symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:])[inside], row[2:][inside]


def bundle(codes: np.ndarray) -> np.ndarray:
    """Sum of the vectors of all trigrams."""
    total = np.zeros(DIMENSIONS)
    grams, times = np.unique(codes, return_counts=True)
    first, second, third = _letter_vectors()
    for k in range(0, len(grams), 1024):
        part = grams[k:k + 1024]
        bound = first[part // SYMBOLS**2] * second[part // SYMBOLS % SYMBOLS] * third[part % SYMBOLS]
        total += times[k:k + 1024].astype(np.float32) @ bound.astype(np.float32)
    return total


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector of each language from all rows of ``labelled`` (text, lang).

    The driver gets one vector for each distinct ``lang``, summed on the executors.
    Rows without a text or language add nothing.
    """
    def add(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                codes, row = trigrams(data, offsets)
                langs = part.column("lang").dictionary_encode()
                of = langs.indices.to_numpy(zero_copy_only=False)[row]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    sums[lang] = sums.get(lang, 0) + bundle(codes[of == k])
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32),
                                              "value": np.rint(total).astype(np.int64)})

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    found = map_batches(rows, add, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for lang, place, value in found.collect():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in sorted(profiles.items())}


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the cosine, at least 0) to ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as are all texts
    without any profile. Of languages at the same cosine the first in order wins.
    Columns of these names are replaced; every row is judged by its text alone.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names, langs = docs.columns, list(profiles)
    matrix = np.array([profiles[lang] for lang in langs]).reshape(-1, DIMENSIONS)

    def judge(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                codes, row = trigrams(data, offsets)
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                found, score = [UNKNOWN] * len(part), np.zeros(len(part))
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if langs and b > a and codes[a:b].any():
                        vector = bundle(codes[a:b])
                        cosine = matrix @ vector / (np.linalg.norm(vector) or 1)
                        best = int(cosine.argmax())
                        found[k], score[k] = langs[best], min(1.0, max(0.0, cosine[best]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(score)],
                                                 [*names, "lang_pred", "lang_score"])

    return map_batches(docs, judge, schema_with(docs, "lang_pred string, lang_score double"))


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document is kept from training: its id's checksum falls in ``fold``. Null ids never are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    profiles = language_profiles(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
