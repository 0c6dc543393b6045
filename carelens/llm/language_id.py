"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram is bound by
multiplying the vectors of its letters, each rotated by its position, and a
text is the sum of its trigrams' vectors. Summing all training texts of a
language gives its prototype; a text has the language of the prototype with
the largest cosine.

Training sums whole-number vectors per partition and then per language, so it
reads every labelled text and sends one vector per language and task. The
model, one vector per language, is small enough to travel with each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.workers import tidy

DIMENSIONS = 512
#: Letters a-z have codes of their own, all other letters share the rest; 0 is
#: whatever stands between words.
CODES = 40
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of every Unicode character."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 7 % (CODES - 27)
    return codes


@lru_cache(maxsize=1)
def _trigram_vectors() -> np.ndarray:
    """The bound vector of every possible trigram of letter codes."""
    letters = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    pairs = (first[:, None, :] * second[None, :, :]).reshape(-1, 1, DIMENSIONS)
    return (pairs * letters[None, :, :]).reshape(-1, DIMENSIONS)


def encode(text: str | None) -> np.ndarray | None:
    """The vector of a text, or None if it is null or has no letter."""
    if not text:
        return None
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([0], _letter_codes()[points], [0])).astype(np.int32)
    codes = codes[np.concatenate(([True], (codes[1:] | codes[:-1]) != 0))]  # one gap between words
    if len(codes) < 3:
        return None
    grams = (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]
    if len(grams) < 4000:
        found, counts = np.unique(grams, return_counts=True)
    else:
        counts = np.bincount(grams, minlength=CODES ** 3)
        found = np.flatnonzero(counts)
        counts = counts[found]
    return counts.astype(np.float32) @ _trigram_vectors()[found].astype(np.float32)


def train_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype vector of each language found in ``labelled``; null labels are skipped."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                vector = encode(text.as_py())
                if vector is not None:
                    total[lang] = total.get(lang, 0) + np.rint(vector).astype(np.int64)
        for lang, vector in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                 pa.array(vector)], ["lang", "at", "value"])

    rows = (labelled.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
            .mapInArrow(tidy(sums), "lang string, at int, value long")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).collect())  # a vector per language
    profiles: dict[str, np.ndarray] = {}
    for lang, at, value in rows:
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    return {lang: profiles[lang] / (np.linalg.norm(profiles[lang]) or 1) for lang in sorted(profiles)}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` for a column of texts.

    ``score`` is the cosine, at least 0. A null text, one without letters and
    any text when there are no profiles are ``und`` with score 0. Ties go to
    the language that sorts first.
    """
    langs = list(profiles)
    matrix = np.array([profiles[lang] for lang in langs], np.float32).reshape(len(langs), -1)

    def judge(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            vector = encode(text.as_py()) if langs else None
            if vector is None:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            cosine = matrix @ vector / (float(np.linalg.norm(vector)) or 1.0)
            best = int(np.argmax(cosine))
            names.append(langs[best])
            scores.append(min(1.0, max(0.0, float(cosine[best]))))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return F.arrow_udf(judge, "lang string, score double")(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    profiles = train_profiles(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
