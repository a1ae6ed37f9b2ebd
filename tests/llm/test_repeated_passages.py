import random

import pandas as pd
import zstandard

from tallyspark.llm.repeated_passages import LEVELS, Bucket, remove_repeated_passages

from .rows import distinct_prose, documents, odd_rows, with_clashing_columns


def expected(rows: list[tuple]) -> list[tuple]:
    """Kept bytes and removed runs, with all 50-byte strings of earlier documents in a set."""
    found, seen, waiting, last = [], set(), set(), object()
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        if doc_id != last:
            seen, waiting, last = seen | waiting, set(), doc_id
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = [False] * len(data)
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = [True] * 50
        waiting.update(windows)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc_id, len(data), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(found, key=str)


def found(rows, **how) -> list[tuple]:
    return sorted(((r["doc_id"], r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in remove_repeated_passages(rows, **how).collect()), key=str)


def test_equals_brute_force_over_many_buckets(spark):
    pick = random.Random(2)
    passages = [" ".join(distinct_prose(i, pick.randrange(5, 60))) for i in range(12)]
    passages += ["ab" * 200, "z" * 333, "é😀" * 40, "x" * 49, "y" * 50]
    rows = []
    for i in range(150):
        parts = [" ".join(distinct_prose(1000 + i, pick.randrange(0, 40)))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            at = pick.randrange(len(passage) // 2)
            parts += [passage[at:at + pick.randrange(30, 400)], " ".join(distinct_prose(pick.random(), pick.randrange(9)))]
        rows.append((i, "".join(parts), None, None))
    rows += [(200 + i, rows[i][1], None, None) for i in range(20)]
    assert found(documents(spark, rows), bucket_bytes=9000) == expected(rows)
    assert found(documents(spark, rows)) == expected(rows)


def test_odd_rows_and_empty_tables(spark):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    assert found(rows) == expected(odd_rows())
    assert found(rows.limit(0)) == []


def test_single_windows_are_told_apart_by_two_hashes():
    text = " ".join(distinct_prose(3, 200)).encode()
    bucket = Bucket(pd.DataFrame({"doc_id": [1], "packed": [zstandard.compress(text)]}))
    bucket._cut(bucket.low >= 0, LEVELS[-1])
    names, contexts = bucket.names(len(LEVELS) - 1)
    assert len(names) == len(text) - 49 and not (names == contexts).any()
