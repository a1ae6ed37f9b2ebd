import re
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm.mixing import BLOCK_WORDS, _slots, mix_documents, plan_mix

from .rows import documents, odd_rows, prose, with_clashing_columns


def expected_targets(sizes: dict) -> dict:
    """Share all words by weight; what exceeds three times a source's size is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped, left = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return capped | share
        for s in over:
            capped[s] = 3 * sizes[s]
            left -= capped[s]


def check(rows: list[tuple], planned: list) -> None:
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sources = Counter()
    for _, text, _, source in rows:
        sources[source] += size(text)
    targets = expected_targets(sources)
    assert Counter((r[0], size(r[1])) for r in rows) == Counter((r["doc_id"], r["size"]) for r in planned)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in planned)
    source_of = {r[0]: r[3] for r in rows}
    taken = Counter()
    for r in planned:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sources[source] and abs(r["target"] - targets[source]) < 1e-6 * max(1, targets[source])
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 3 * BLOCK_WORDS


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 20 + i % 300), None, ("a", "b", "b", "b", "c", "d", None)[i % 7]) for i in range(700)]
    rows += [(1000, prose(1, 9), None, "tiny"), (1001, None, None, "empty")]
    planned, slots = plan_mix(documents(spark, rows), shards=4)
    first = planned.collect()
    check(rows, first)
    assert sorted(first) == sorted(plan_mix(documents(spark, rows[::-1]), shards=4)[0].collect())
    blocks = slots.groupBy("source_no", "block").count().groupBy("source_no").agg(F.max("count") - F.min("count"), F.max("count"))
    assert all(spread <= 1 and most <= 3 for _, spread, most in blocks.collect())
    assert slots.select("shard").distinct().count() == 4


def test_mixed_documents_keep_texts_whole(spark):
    rows = [(i, prose(i, 50 + i % 90), None, "ab"[i % 2]) for i in range(600)]
    table = with_clashing_columns(documents(spark, rows))
    mixed = mix_documents(table)
    assert mixed.columns == table.columns
    assert mixed.exceptAll(table.crossJoin(spark.range(3)).drop("id")).count() == 0
    words = dict(mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect())
    assert 2 < words["a"] / words["b"] < 3.1


def test_odd_rows_and_empty_tables(spark):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    planned = plan_mix(rows)[0]
    assert planned.count() == len(odd_rows()) and planned.where("taken > 3 * size or taken is null").count() == 0
    assert plan_mix(rows.limit(0))[0].count() == 0 and mix_documents(rows.limit(0)).count() == 0
    assert mix_documents(rows).where("doc_id = 2").count() == 1


def test_part_of_a_source_is_drawn_from_all_over_it(spark):
    sizes = [6, 333_334, 500_001, 1_000_002]
    sources = spark.createDataFrame([(i, blocks, blocks // 2) for i, blocks in enumerate(sizes)], "source_no int, blocks long, slots long")
    drawn = _slots(sources, 4).join(sources, "source_no")
    assert drawn.select("source_no", "block").distinct().count() == sum(n // 2 for n in sizes)
    tenths = drawn.where("blocks > 6").groupBy("source_no", F.floor(F.col("block") * 10 / F.col("blocks")).alias("tenth")).agg(
        (F.count(F.lit(1)) / F.first("slots")).alias("share"))
    assert all(0.09 < r["share"] < 0.11 for r in tenths.collect()) and tenths.count() == 30


def test_documents_with_one_id_are_ordered_by_content(spark):
    rows = [(1, f"{'word ' * (40 + i)}{i}", None, "big") for i in range(60)] + [(2, "small " * 100, None, "small")]
    plans = [sorted(map(tuple, plan_mix(documents(spark, part).repartition(n))[0].collect())) for part, n in ((rows, 3), (rows[::-1], 7))]
    assert plans[0] == plans[1]
