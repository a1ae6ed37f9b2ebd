import random
import re
import zlib
from collections import Counter

import pytest

from tallyspark.llm import spelling_variants as V

from .rows import documents, odd_rows, with_clashing_columns


def expected(rows: list[tuple]) -> set[tuple]:
    """All words compared with each other by writing out every edit."""
    counted = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drawn % 97 == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            counted[word] += 1
    words = {w: n for w, n in counted.items() if len(w) >= 5 and n >= 3}
    letters = sorted(set("".join(words)))
    near = {w: set() for w in words}
    for word in words:
        cut = [word[:i] + word[i + 1:] for i in range(len(word))]
        replaced = [word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters if c != word[i]]
        for other in {*cut, *replaced} & words.keys():
            near[word].add(other)
            near[other].add(word)
    form = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_words(seed: int, count: int) -> list[str]:
    """Words of few syllables, so that many are near each other."""
    pick = random.Random(seed)
    return ["".join(pick.choices(("an", "er", "th", "o", "é", "ß", "in", "A", "b"), k=pick.randint(3, 6))) for _ in range(count)]


@pytest.mark.parametrize("cell", [20_000, 30])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(V, "CELL", cell)  # small cells cut deep trees, with many visits
    rows = [(i, " ".join(made_up_words(i % 150, 60)), None, None) for i in range(400)]
    found = V.spelling_variants(documents(spark, rows)).collect()
    assert len(found) > 500 and set(map(tuple, found)) == expected(rows)


def test_odd_rows_and_empty_tables(spark):
    rows = [*odd_rows(), (30, f"{'a' * 3000} " * 3 + f"{'a' * 3001} " * 9, None, None), *[(31, "ÀÉÎÕÜ ÀÉÎÕ÷", None, None)] * 3]
    table = with_clashing_columns(documents(spark, rows))
    assert set(map(tuple, V.spelling_variants(table).collect())) == expected(rows)
    assert V.spelling_variants(table.limit(0)).count() == 0
