"""Exact equal-count tiles over a whole table without sorting it.

``ntile(n) OVER (ORDER BY value, key)`` with no partition sends every row to one task. All that
the tiles need is the last row of each, so these few cut points are searched for by counting:
each row gets a text that sorts like its (value, key), and each pass counts the rows by a prefix two
characters longer inside the prefixes that hold a cut point. Counting combines on the map side, and
one heavily repeated value is told apart by its keys like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 2  # characters by which a pass lengthens the prefixes
FEW = 10_000  # rows with one prefix among which the cut point is picked directly


def _order_texts(rows: DataFrame, values: list[str], key: str) -> tuple[int, dict[str, Column]]:
    """The number of rows, and for each value a text that sorts like (value, key): the distance from the
    smallest value in digits of equal number, then the key."""
    bounds = rows.agg(F.count(F.lit(1)), *(f(v) for v in values for f in (F.min, F.max))).first()
    if not bounds[0]:
        return 0, {}
    texts = {}
    for value, lowest, highest in zip(values, bounds[1::2], bounds[2::2]):
        digits = F.translate((F.col(value) - F.lit(lowest)).cast("string"), ".", "")
        texts[value] = F.concat(F.lpad(digits, len(str(highest - lowest).replace(".", "")), "0"), F.col(key))
    return bounds[0], texts


def _inside(text: Column, prefix: str) -> Column:
    return F.substring(text, 1, len(prefix)) == F.lit(prefix)


def _narrowed(rows: DataFrame, texts: dict[str, Column], cuts: list[tuple[str, int, str, int]], few: int) -> list:
    """``cuts`` (value, rank within prefix, prefix, rows with it) with longer prefixes where many rows share one."""
    wide = sorted({(value, prefix) for value, _, prefix, size in cuts if size > few})
    longer = [F.struct(F.lit(i).alias("place"), F.when(
        _inside(texts[value], prefix), F.substring(texts[value], 1, len(prefix) + STEP)).alias("prefix"))
        for i, (value, prefix) in enumerate(wide)]
    counted = rows.select(F.explode(F.array(*longer)).alias("p")).where("p.prefix is not null").groupBy("p.place", "p.prefix").count()
    found = sorted((r["place"], r["prefix"], r["count"]) for r in counted.collect())
    narrowed = []
    for value, rank, prefix, size in cuts:
        if size > few:
            place = wide.index((value, prefix))
            for _, prefix, size in (f for f in found if f[0] == place):
                if rank <= size:
                    break
                rank -= size
        narrowed.append((value, rank, prefix, size))
    return narrowed


def with_tiles(rows: DataFrame, outs: dict[str, str], key: str, tiles: int, few: int = FEW) -> DataFrame:
    """Append for each ``value: out`` of ``outs`` the tile (1..tiles) of each row ordered by (value, key).

    Tiles differ in size by at most one row, larger ones first. Values are integers or decimals and not
    null, keys are texts without repeats. ``rows`` are read several times: store them first if
    they cost much to compute."""
    total, texts = _order_texts(rows, list(outs), key)
    ends = [tile * (total // tiles) + min(tile, total % tiles) for tile in range(1, tiles)]
    cuts = [(value, end, "", total) for value in texts for end in ends if end]
    while any(size > few for *_, size in cuts):
        cuts = _narrowed(rows, texts, cuts, few)
    last = rows.agg(*(F.element_at(F.sort_array(F.collect_list(F.when(_inside(texts[value], prefix), texts[value]))), rank)
                      for value, rank, prefix, _ in cuts)).first() if cuts else ()
    tile = {value: F.lit(1) for value in outs}
    for (value, *_), edge in zip(cuts, last):
        tile[value] += (texts[value] > F.lit(edge)).cast("int")
    return rows.withColumns({out: tile[value] for value, out in outs.items()})
