"""Licence scans by a trained paragraph classifier.

A multinomial logistic regression over word pairs and triples tells which licence family a
paragraph belongs to, or none. It is trained on notices of each family, written into paragraphs
of the corpus, against paragraphs without. A prediction counts from a probability calibrated on
paragraphs held back from training, and only if the paragraph resembles a notice of that family;
otherwise the licence is reported as unknown.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import fit_softmax, read_documents, sampled_texts, softmax

#: Common notices of each licence family.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is distributed under the Apache License 2.0."),
    "BSD": (
        "Released under the BSD License.",
        "This software is licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GPL, version 2 or later."),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL, version 2.1 or later."),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0."),
}
#: Sentences that speak of rights or licences but grant none of these.
OTHERS = (
    "All rights reserved.", "A driving license is required.", "The license was revoked by the court.",
    "He worked under the general manager of the public library.", "This version is free of charge.",
    "You may not use this road without permission.", "The software is available under a separate agreement.")
UNKNOWN = "unknown"
FAMILIES = sorted(NOTICES)
SAMPLE = 4000  # paragraphs of the corpus used for training and calibration
PARAGRAPH = re.compile(r"[^\n]+")
WORD = re.compile(r"\w+")
FALSE_ALARMS = 0.001  # share of ordinary paragraphs that may pass the calibrated probability
ALIKE = 0.5  # share of a notice's word triples that confirm a prediction


def word_ngrams(text: str) -> set[str]:
    """A paragraph's distinct word pairs and triples, in lower case."""
    words = WORD.findall(text.lower())
    pairs = list(map(" ".join, zip(words, words[1:])))
    return {*pairs, *map(" ".join, zip(pairs, words[2:]))}


@dataclass(frozen=True)
class Classifier:
    """Weights of every n-gram for no licence (0) and each family, and the probability needed."""

    weights: dict[str, np.ndarray]
    needed: float

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and likeness to its closest notice; None without a licence."""
        grams = word_ngrams(paragraph)
        known = [self.weights[g] for g in grams if g in self.weights]
        if not known:
            return None
        chances = softmax(np.sum(known, 0) + self.weights[""])
        if chances[0] >= 1 - self.needed:
            return None
        best = int(chances[1:].argmax())
        alike = max(len(grams & g) / len(g) for g in _notice_grams()[FAMILIES[best]])
        sure = chances[best + 1] >= self.needed and alike >= ALIKE
        return FAMILIES[best] if sure else UNKNOWN, float(chances[best + 1]), alike


def _notice_grams() -> dict[str, list[set[str]]]:
    if not _NOTICE_GRAMS:
        _NOTICE_GRAMS.update({family: [word_ngrams(n) for n in notices] for family, notices in NOTICES.items()})
    return _NOTICE_GRAMS


_NOTICE_GRAMS: dict[str, list[set[str]]] = {}


def train(paragraphs: list[str]) -> Classifier:
    """Fit and calibrate the classifier on ordinary ``paragraphs``; those that mention a licence are
    left out. One in four is held back for calibration."""
    ordinary = [p for p in paragraphs if not re.search("licen[cs]e|gpl|copyright", p, re.I)]
    learned = [p for i, p in enumerate(ordinary) if i % 4] + list(OTHERS) * 5
    examples, labels = [word_ngrams(p) for p in learned], [0] * len(learned)
    for label, family in enumerate(FAMILIES, 1):
        for i, notice in enumerate(NOTICES[family] * 10):
            around = learned[(i * len(FAMILIES) + label) % len(learned)].split()[:12] if i % 2 else []
            examples.append(word_ngrams(" ".join((*around[:6], notice, *around[6:]))))
            labels.append(label)
    names = sorted({g for notices in _notice_grams().values() for n in notices for g in n})
    column = {name: i for i, name in enumerate(names)}
    rows = np.zeros((len(examples), len(names) + 1))
    rows[:, -1] = 1
    for row, grams in zip(rows, examples):
        row[[column[g] for g in grams if g in column]] = 1
    # Most ordinary paragraphs have no known n-gram at all: equal rows are fitted once.
    different, at = np.unique(np.column_stack((rows, labels)), axis=0, return_index=True)
    weights = fit_softmax(different[:, :-1], np.array(labels)[at], len(FAMILIES) + 1, ridge=1e-4)
    fitted = Classifier({**dict(zip(names, weights)), "": weights[-1]}, 0.0)
    held = [softmax(np.sum([fitted.weights[g] for g in ("", *word_ngrams(p)) if g in fitted.weights], 0)) for p in ordinary[::4]]
    alarm = float(np.quantile([1 - h[0] for h in held], 1 - FALSE_ALARMS)) if held else 0.0
    return Classifier(fitted.weights, max(0.5, alarm))


def train_on(documents: DataFrame) -> Classifier:
    """Train with at most 4000 different paragraphs of up to 2000 characters, chosen by a hash of their text."""
    paragraph = documents.select(F.explode(F.split("text", "\n")).alias("paragraph")).where("length(paragraph) between 1 and 2000")
    return train(sampled_texts(paragraph, "paragraph", SAMPLE))


@cache
def _known_grams() -> set[str]:
    return set().union(*(n for notices in _notice_grams().values() for n in notices))


def _gains(together: set[str], *alone: set[str]) -> bool:
    """Whether parts cover at least two n-grams more of some notice together than each alone."""
    return any(len(together & n) >= 2 + max(len(a & n) for a in alone) for notices in _notice_grams().values() for n in notices)


def paragraphs(text: str) -> list[tuple[int, int]]:
    """Where paragraphs start and end: single lines, but the lines over which a notice is wrapped are
    one. Marks of comments don't count as words, and a line without words ends a notice."""
    known = _known_grams()
    found: list[tuple[int, int]] = []
    held: set[str] = set()  # known n-grams of the last paragraph
    for line in PARAGRAPH.finditer(text):
        start, end = line.span()
        grams = word_ngrams(line[0]) & known
        if held and start == found[-1][1] + 1 and WORD.search(line[0]):
            last = " ".join(WORD.findall(text, max(found[-1][0], found[-1][1] - 200), found[-1][1])[-2:])
            first = " ".join(WORD.findall(text, start, min(end, start + 200))[:2])
            together = held | grams | word_ngrams(f"{last} {first}") & known
            if _gains(together, held, grams):
                found[-1], held = (found[-1][0], end), together
                continue
        found.append((start, end))
        held = grams
    return found


def find_licences(text: Column, classifier: Classifier) -> Column:
    """Array of (family, start, end, probability, likeness), one for each paragraph of the text that
    states a licence. Positions count code points. Null and empty texts have none."""

    def licences(text: str | None) -> list[tuple]:
        found = ((classifier.classify(text[start:end]), (start, end)) for start, end in paragraphs(text or ""))
        return [(c[0], *span, *c[1:]) for c, span in found if c]

    @F.pandas_udf("array<struct<family:string,start:long,end:long,probability:double,likeness:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([licences(t) for t in texts])

    return scan(text)


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states: families, comma-joined in order of appearance, where
    they stand, and the lowest probability and likeness among them."""
    documents = read_documents(spark, data_dir)
    rows = documents.select("doc_id", find_licences(F.col("text"), train_on(documents)).alias("found"))
    return rows.select(
        "doc_id", F.size("found").cast("long").alias("n_licences"),
        F.array_join(F.array_distinct("found.family"), ",").alias("families"),
        F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["family"], s["start"], s["end"])), ",").alias("spans"),
        F.array_min("found.probability").alias("probability"), F.array_min("found.likeness").alias("likeness"))
