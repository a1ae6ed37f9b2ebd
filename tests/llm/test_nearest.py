import numpy as np

from tallyspark.llm import nearest
from tallyspark.llm.nearest import nearest_vectors


def expected(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    whole = lambda x: np.floor(256 * np.array(x, np.float32).astype(float)).astype(int)
    usable = lambda rows: [(i, whole(x)) for i, x in rows if i is not None and x and all(c is not None and np.isfinite(c) for c in x)]
    found = []
    for query, x in usable(queries):
        best = sorted((-int(x @ y), i) for i, y in usable(vectors) if i != query and len(x) == len(y))[:k]
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


def test_equals_brute_force_with_many_tiles_and_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE", 40)
    monkeypatch.setattr(nearest, "FAN_IN", 3)
    pick = np.random.default_rng(1)
    rows = [(i, [float(x) for x in pick.integers(-2, 3, 6) / 7]) for i in range(900)]
    rows += [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1050, [float("inf")] * 6), (None, [1.0] * 6), (1004, []), (1100, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "kept", 1) for r in rows], "vec_id long, embedding array<float>, tile string, score int")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == expected(rows, [r for r in rows if r[0] is not None and r[0] % 50 == 0], 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [0.5]), (1, [-0.3]), (2, [0.1])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest_vectors(table, table.where("vec_id = 0")).collect())) == [(0, 1, 2, 128 * 25), (0, 2, 1, 128 * -77)]
    assert nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0
