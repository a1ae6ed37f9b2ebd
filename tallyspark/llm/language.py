"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (1 to 3 letters, with word ends) in order
of frequency. A text is compared with each profile by the out-of-place distance: how far each
of the text's own most frequent n-grams lies from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, read_documents

PROFILE = 300  # n-grams in a profile; also the distance of an n-gram that a profile lacks
UNKNOWN = "und"
SPACE = 32
CHUNK = 1_000_000  # characters counted at once


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of 1 to 3 letters; everything but letters parts words. 21 bits a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.concatenate(([SPACE], np.where(_letters()[points], points, SPACE), [SPACE])).astype(np.int64)
    points = points[np.append(True, (points[1:] != SPACE) | (points[:-1] != SPACE))]
    letter = points != SPACE
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[letter[1:-1]]
    return np.concatenate((points[letter], pairs, triples)) if letter.any() else np.empty(0, np.int64)


def _most_frequent(grams: np.ndarray) -> np.ndarray:
    found, times = np.unique(grams, return_counts=True)
    return found[np.lexsort((found, -times))[:PROFILE]]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, chunk in texts.groupby(texts.str.len().cumsum() // CHUNK):
                grams, times = np.unique(np.concatenate([ngrams(t) for t in chunk]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "times": times})


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The profile of each language in ``labelled`` (text, lang), counted over every whole text.

    Rows with a null text or lang are left out. A profile has at most 300 n-grams, so what
    reaches the driver is bounded by the number of languages.
    """
    counted = labelled.where("text is not null and lang is not null").select("lang", "text").mapInPandas(
        _count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct (lang, score) of a text column: the nearest profile, ties to the first by name, and
    1 minus its distance as a share of the largest possible. Texts that are null or have no
    letter, and all texts if there are no profiles, are ``und`` with score 0."""
    languages = sorted(profiles)
    known = np.array(sorted({g for p in profiles.values() for g in p}), np.int64)
    ranks = np.full((len(known) + 1, len(languages)), -1)
    for i, lang in enumerate(languages):
        ranks[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        grams = _most_frequent(ngrams(text)) if text and languages else ()
        if not len(grams):
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        there = ranks[np.where(np.append(known, -1)[at] == grams, at, len(known))]
        away = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(grams))[:, None])).sum(0)
        return languages[away.argmin()], 1 - away.min() / (PROFILE * len(grams))

    @F.pandas_udf("lang string, score double")
    def compare(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return compare(text)


def with_known_language(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The documents written in a language at all: rows found ``und`` go, columns stay. Without
    profiles, texts that have a letter count as written in one."""
    if not profiles:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(documents, "_language")
    return documents.withColumn(found, identify(F.col("text"), profiles)).where(
        F.col(found)["lang"] != UNKNOWN).drop(found)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter, by the CRC-32 of its id. Null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles of those that are not held out."""
    documents = read_documents(spark, data_dir)
    profiles = learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            identify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
