import math
import random

import pytest

from tallyspark.llm.ranked_search import TERM, ranked_search

from .rows import WORDS, documents, odd_rows, prose, with_clashing_columns


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(rows: list[tuple], queries: list[tuple[int, str]], k: int = 10) -> list[tuple]:
    """Every document scored for every query."""
    bags = [(doc_id, terms(text)) for doc_id, text, *_ in rows]
    count = sum(1 for _, bag in bags if bag)
    length = sum(len(bag) for _, bag in bags)
    result = []
    for item_id, text in queries:
        scored = []
        for doc_id, bag in bags:
            norm = 10 + 90 * len(bag) * count // length
            score = 0
            for term in set(terms(text)):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in b for _, b in bags) + 1)))
                score += weight * (1_000_000_000 * bag.count(term) // (1000 * bag.count(term) + 8 * norm))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        result += [(item_id, i, None if none else doc_id, -score) for i, (score, none, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def queries():
    pick = random.Random(4)
    return [(i, " ".join(pick.sample(WORDS["en"] + WORDS["de"], 6))) for i in range(8)] + [(100, "Rivière TAL, être-ö"), (101, "nowhere to be found"), (102, "")]


def test_ranking_equals_that_of_all_scores(spark, queries):
    pick = random.Random(3)
    rows = [(i, prose(i % 90, pick.choice((5, 20, 90)), "de" if i % 3 else "en"), None, None) for i in range(160)]
    rows += [(1000 - i, "the river and the Tal", None, None) for i in range(40)]  # one bag with more members than a ranking has
    rows += [(2000, "Rivière", None, None), (2001, "rivière ÊTRE", None, None)]
    found = ranked_search(documents(spark, rows), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, queries)


def test_queries_in_parts_give_the_same_ranking(spark, queries):
    rows = documents(spark, [(i, prose(i, 30), None, None) for i in range(50)])
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert set(ranked_search(rows, asked, 3).collect()) == set(ranked_search(rows, asked, 3, query_chars=100).collect())


def test_odd_rows_and_empty_tables(spark, queries):
    asked = spark.createDataFrame([*queries, (103, None)], "item_id long, text string")
    rows = with_clashing_columns(documents(spark, odd_rows()))
    assert sorted(map(tuple, ranked_search(rows, asked).collect()), key=str) == expected(odd_rows(), queries)
    assert ranked_search(rows.limit(0), asked).count() == 0 and ranked_search(rows, asked.limit(0)).count() == 0
