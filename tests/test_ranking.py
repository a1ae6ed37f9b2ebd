"""Equal-count tiles equal ``ntile`` over one sorted list, however far the search for cut points must narrow."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from tallyspark.functions.ranking import with_tiles


def expected_tiles(rows: list[tuple], tiles: int) -> dict[str, int]:
    base, extra = divmod(len(rows), tiles)
    sizes = [base + (t < extra) for t in range(tiles)]
    numbers = [t + 1 for t, size in enumerate(sizes) for _ in range(size)]
    return {key: number for (_, key), number in zip(sorted(rows), numbers)}


@pytest.mark.parametrize("count", [0, 1, 3, 4, 7, 503])
@pytest.mark.parametrize("few", [1, 10, 10_000])
def test_tiles_equal_ntile(spark, count, few):
    draw = random.Random(count)
    keys = [f"{draw.randrange(16**6):x}é{i}" for i in range(count)]  # of different lengths
    money = [Decimal(draw.choice([0, 0, 0, -250, draw.randrange(-10**6, 10**9)])) / 100 for _ in keys]
    visits = [draw.choice([0, 1, 5]) for _ in keys]
    rows = spark.createDataFrame(list(zip(keys, money, visits)), "id string, money decimal(38,2), visits long").cache()
    found = with_tiles(rows, {"money": "a", "visits": "b"}, "id", 4, few).collect()
    assert {r["id"]: r["a"] for r in found} == expected_tiles(list(zip(money, keys)), 4)
    assert {r["id"]: r["b"] for r in found} == expected_tiles(list(zip(visits, keys)), 4)
