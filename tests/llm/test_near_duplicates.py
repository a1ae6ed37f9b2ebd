import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tallyspark.llm.near_duplicates import (
    _alike_in_groups, near_duplicate_classes, shingles, signature, similarity, sketch, without_near_duplicates)

from .rows import distinct_prose, documents, odd_rows, with_clashing_columns


def expected(rows: list[tuple]) -> dict[int, int]:
    """Smallest id of each class, by comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"\w+", (text or "").lower())
        sets[doc_id] = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else text or ""
    found = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            x, y = sets[a], sets[b]
            alike = x == y if isinstance(x, str) or isinstance(y, str) else (x & y).total() >= 0.8 * (x | y).total()
            if a < b and alike and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return found


def edited(words: list[str], seed: int, changes: int) -> str:
    pick, words = random.Random(seed), list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    rows = []
    for group in range(12):
        base = distinct_prose(group, 300)
        rows += [(100 * group + i, edited(base, 1000 * group + i, changes), None, None) for i, changes in enumerate((0, 1, 2, 4, 20, 40))]
    passage = " ".join(distinct_prose(77, 200))  # shared by texts that are otherwise different
    rows += [(5000 + i, f"{passage} {' '.join(distinct_prose(500 + i, 150))}", None, None) for i in range(40)]
    rows += [(6000, None, None, None), (6001, "", None, None), (6002, "?!", None, None), (6003, "One two", None, None), (6004, "one TWO.", None, None)]
    found = dict(map(tuple, near_duplicate_classes(documents(spark, rows)).collect()))
    assert found == expected(rows)


def test_variants_of_one_text_stay_together(spark):
    """Each variant is near the original, but hardly any two variants are near each other."""
    base = distinct_prose(5, 400)
    rows = [(i, edited(base, i, 7), None, None) for i in range(1, 400)] + [(400, " ".join(base), None, None)]
    found = dict(map(tuple, near_duplicate_classes(documents(spark, rows)).collect()))
    assert found == expected(rows)


def test_similar_pages_on_one_template_are_linked(spark):
    """All pages are 74 % alike, and each is near one other only."""
    template, rows = distinct_prose(9, 850), []
    for pair in range(120):
        shared = distinct_prose(10_000 + pair, 50)
        rows += [(2 * pair + i, " ".join(template + shared + distinct_prose(20_000 + 2 * pair + i, 100)), None, None) for i in (0, 1)]
    found = dict(map(tuple, near_duplicate_classes(documents(spark, rows)).collect()))
    assert found == {i: i - i % 2 for i in range(240)}


def test_chains_of_versions_stay_together(spark):
    """Each version is near the one before and after it only."""
    rows = []
    for chain in range(10):
        words = distinct_prose(30_000 + chain, 40 * 30 + 300)
        rows += [(100 * chain + i, " ".join(words[30 * i:30 * i + 300]), None, None) for i in range(41)]
    found = dict(map(tuple, near_duplicate_classes(documents(spark, rows)).collect()))
    assert found == {i: i - i % 100 for i in found} and len(found) == len(rows)


def test_texts_that_meet_in_many_groups_are_one_pair():
    texts = {bytes([i]): sketch(edited(distinct_prose(3, 400), i, 2)) for i in range(4)}
    rows = [(key, group, key, drawn, [1, 2, 3]) for group in (1, 2, 3) for key, drawn in texts.items()]
    found = pd.concat(_alike_in_groups(0.8)([pd.DataFrame(rows, columns=["key", "bucket", "label", "sketch", "buckets"])]))
    assert len(found) == 6 and len({frozenset(pair) for pair in found.itertuples(index=False)}) == 6


def test_signatures_estimate_weighted_similarity():
    a, b = (shingles(" ".join(w)) for w in (distinct_prose(1, 500) + ["x"] * 80, distinct_prose(1, 500)[:350] + ["x"] * 40))
    size = 4000
    agree = float(np.mean(signature(a, size) == signature(b, size)))
    assert abs(agree - similarity(a, b)) < 0.04


def test_one_document_of_each_class_stays_with_its_columns(spark):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    kept = without_near_duplicates(rows)
    assert kept.columns == rows.columns
    # empty texts, the long text of 6 and 7, and one each of the rest
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 9, 10]
    assert near_duplicate_classes(rows).count() == len(odd_rows())
    assert near_duplicate_classes(rows.limit(0)).count() == 0 and without_near_duplicates(rows.limit(0)).count() == 0
    classes = defaultdict(set)
    for doc_id, class_id in near_duplicate_classes(rows).collect():
        classes[class_id].add(doc_id)
    assert classes[6] == {6, 7} and classes[1] == {1, 2, None}
