import hashlib
import re

import pytest

from tallyspark.llm.decontamination import contamination, find_passages, without_benchmark_passages

from .rows import distinct_prose, documents, odd_rows, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts: list[str | None], items: list[tuple[int, str]]) -> list[tuple]:
    """Words, hit words and items of each text, by comparing every window with every place."""
    result = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(10, len(item))
            windows = [item[i:i + size] for i in range(len(item) - size + 1)] if item else []
            for at in range(len(words)):
                if words[at:at + size] in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
        result.append((len(words), len(hit), sorted(found)))
    return result


@pytest.fixture(scope="module")
def items():
    long, other = distinct_prose(1, 30), distinct_prose(2, 12)
    return [(1, " ".join(long)), (2, " ".join(other)), (10, "Straße nach Zürich, É 5"), (3, "?!"), (4, None), (5, " ".join(long[5:20]))]


def test_hits_equal_those_of_every_window(spark, items):
    long, other = items[0][1].split(), items[1][1].split()
    texts = [
        " ".join(distinct_prose(7, 40) + long[3:17] + distinct_prose(8, 9) + long[:10] + other[:9]),
        "  ".join(w.upper() for w in long), " ".join(long[:9]), "STRASSE nach ZüRICH é 5", "nach straße NACH zürich É-5 5", " ".join(other * 3),
        " ".join(long[:12] + long[2:14]), None, "", "?!"]
    rows = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = contamination(with_clashing_columns(rows), spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    got = [(r["n_words"], sum(p["end"] - p["start"] for p in r["passages"]), r["items"]) for r in found]
    assert got == expected(texts, items)


def test_windows_beyond_the_broadcast_size_are_found_in_more_passes(spark, items):
    rows = documents(spark, [(1, items[0][1], None, None), (2, items[1][1], None, None)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    digest = lambda df: hashlib.sha1(repr(sorted(map(repr, df.collect()))).encode()).hexdigest()
    assert digest(find_passages(rows, benchmark)) == digest(find_passages(rows, benchmark, broadcast=5))


def test_passages_or_documents_are_removed(spark, items):
    passage = items[0][1]
    rows = with_clashing_columns(documents(spark, [
        (1, f"- Before, {passage}; after it.", None, "a"), (2, "Clean text.", None, "b"), (3, None, None, None), (4, passage, None, None)]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cleaned = without_benchmark_passages(rows, benchmark)
    assert cleaned.columns == rows.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: "- Before, after it.", 2: "Clean text.", 3: None, 4: ""}
    assert sorted(r["doc_id"] for r in without_benchmark_passages(rows, benchmark, whole=True).collect()) == [2, 3]


def test_odd_rows_and_empty_tables(spark, items):
    benchmark = spark.createDataFrame([*items, (None, "0" * 3000)], "item_id long, text string")
    rows = with_clashing_columns(documents(spark, odd_rows() + [(20, f"{items[0][1]} " * 4000, None, None)]))
    found = contamination(rows, benchmark).collect()
    assert len(found) == len(odd_rows()) + 1
    by_id = {r["doc_id"]: r for r in found}
    assert [tuple(p) for p in by_id[20]["passages"]] == [(0, 120_000)] and by_id[20]["items"] == ["1", "5"]
    assert len(by_id[9]["passages"]) == 1 and by_id[9]["items"] == []
    assert contamination(rows.limit(0), benchmark).count() == 0
    assert contamination(rows, benchmark.limit(0)).where("size(passages) > 0").count() == 0
