"""Mix document sources to target weights, built from Spark SQL expressions only.

The words of each source, in doc_id order, form fixed-length blocks. The mix has as many
slots for a source as its target needs. Every slot falls on one of the output shards at
random, so a shard's counts per source are multinomial while the totals stay exact; a
permutation of the source's block numbers says which block fills the slot. Once all blocks
of a source are used, the permutation starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, in_ordered_parts, read_documents

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SLOTS_A_ROW = 10_000
#: Primes for the permutations, far apart. Four of them multiply to more than any block count.
PRIMES = (1000003, 1234577, 1456789, 1618033, 1777771, 2000003, 2222243, 2618039)
SCATTER = 0.382  # the step, as a share of all blocks, that spreads any number of draws most evenly


def words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sources: DataFrame) -> DataFrame:
    """Add each source's number, weight and target to its size.

    Targets are min(cap, level * weight). Order sources by cap / weight: the level is the
    largest that any split into capped and uncapped sources gives. One row per source.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", weight).withColumn("cap", F.lit(MOST_REPEATS) * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = numbered.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "level", (F.col("total") - capped) / open_weight)
    return levels.withColumn("level", F.max("level").over(everything)).withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    ).drop("cap", "total", "level", "weight")


def _slots(sources: DataFrame, shards: int) -> DataFrame:
    """One row per slot of the mix: its shard, its place there, its source and block."""
    uneven = lambda p: F.abs(F.least(p % F.col("blocks"), F.col("blocks") - p % F.col("blocks")) / F.col("blocks") - SCATTER)
    prime = F.array_min(F.array(*(F.when(F.col("blocks") % p != 0, F.struct(uneven(F.lit(p)).alias("uneven"), F.lit(p).alias("prime"))) for p in PRIMES)))["prime"]
    rows = sources.where("slots > 0").select(
        "source_no", "blocks", "slots", prime.alias("prime"),
        F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_A_ROW})")).alias("piece"))
    rows = rows.repartition("source_no", "piece").withColumn("slot", F.explode(F.expr(
        f"sequence(piece * {SLOTS_A_ROW}, least(slots, (piece + 1) * {SLOTS_A_ROW}) - 1)")))
    mixed = F.xxhash64("source_no", "slot")
    step = (F.col("slot") % F.col("blocks")) * F.col("prime") + F.pmod(F.xxhash64("source_no"), "blocks")
    return rows.select(F.pmod(mixed, F.lit(shards)).alias("shard"), mixed.alias("place"),
                       "source_no", F.pmod(step, "blocks").alias("block"))


def plan_mix(documents: DataFrame, shards: int = 64) -> tuple[DataFrame, DataFrame]:
    """Plan a mix: (documents with what the mix takes of them, slots of the mix).

    The first frame has doc_id, size, source_size, target and taken, one row for each input
    row; the second has shard, place, source_no and block, where sorting a shard by place
    gives its random order. Null texts have no words. A null source is a source of its own,
    ordered last. Repeated rows count each time. Other columns are ignored; an empty table
    gives empty frames. No document is taken more than three times.
    """
    sized = documents.select("doc_id", "source", words(F.col("text")).alias("size"), F.xxhash64("text").alias("content"))
    placed = in_ordered_parts(sized, "source", "doc_id")
    partial = placed.groupBy("_part", "source").agg(F.sum("size").alias("part_size"))
    sources = _targets(partial.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    sources = sources.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS)).withColumn(
        "slots", F.when(F.col("source_size") > 0, F.round(
            F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).otherwise(0))
    slots = _slots(sources, shards)

    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partial.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).alias("p")
    offsets = offsets.join(sources.alias("s"), F.expr("p.source <=> s.source")).select(
        "_part", "p.source", "offset", "source_no", "source_size", "target")
    inside = Window.partitionBy("_part", "source").orderBy("doc_id", "content", "_row")
    located = placed.withColumn("end", F.sum("size").over(inside)).alias("d").join(
        offsets.alias("o"), F.expr("d._part = o._part and d.source <=> o.source")).select(
        "_row", "doc_id", "size", "source_no", "source_size", "target",
        (F.col("offset") + F.col("end")).alias("end"), (F.col("offset") + F.col("end") - F.col("size")).alias("start"))
    pieces = located.where("size > 0").withColumn("block", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")))
    drawn = slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("draws"))
    inside_block = F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.greatest("start", F.col("block") * BLOCK_WORDS)
    # Spark takes exploded rows for as few as their source, and would broadcast them without a hint.
    taken = pieces.join(drawn.hint("merge"), ["source_no", "block"]).groupBy("_row").agg(
        F.sum(inside_block * F.col("draws")).alias("taken"))
    planned = located.join(taken.hint("merge"), "_row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return planned, slots


def run_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each."""
    return plan_mix(read_documents(spark, data_dir))[0]


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents as whole texts in the proportions of the mix: a document comes as often as
    the mix takes its words, fractions rounded up or down at random (by a hash of its id), and
    documents not taken are left out. Documents without words stay once. Columns are kept; where
    a doc_id repeats, its rows share what the mix takes of them."""
    planned, _ = plan_mix(documents)
    key, copies = free_name(documents, "_id"), free_name(documents, "_copies")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    taken = planned.groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).select(
        F.col("doc_id").alias(key), F.when(F.col("size") == 0, F.lit(1)).otherwise(
            F.floor(F.col("taken") / F.col("size") + chance)).cast("int").alias(copies))
    repeated = documents.join(taken.hint("merge"), F.col("doc_id").eqNullSafe(F.col(key))).drop(key)
    return repeated.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).drop(copies)
