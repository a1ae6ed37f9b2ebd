"""Find and remove passages of benchmarks in training texts, built from Spark SQL expressions only.

Ten consecutive words of a benchmark item are a window; shorter items are one window. The hashes
of all windows are broadcast, and each place of a text is looked up by the hash of the words that
follow. A hit counts if the words themselves are equal. Hits that overlap are one passage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, read_documents

WINDOW = 10
BROADCAST = 500_000  # windows, of about 150 bytes each, that are broadcast at once
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that part words: all but digits and letters.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """A text's words, A to Z in lower case; none for null. Replacing characters and splitting at
    spaces takes a quarter of the time of a regular expression."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN, UPPER.lower() + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def _hash(array: str, first: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(array, first + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, length): each distinct window of each item."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    placed = items.select("item_id", "words", F.explode(F.expr(f"sequence(1, greatest(size(words) - {WINDOW - 1}, 1))")).alias("at"))
    window = F.slice("words", F.col("at"), WINDOW)
    return placed.select("item_id", window.alias("window")).distinct().withColumn("length", F.size("window"))


def _row(text: str = "text") -> list[Column]:
    """What tells one document row from another."""
    return [F.col("doc_id"), F.xxhash64(text).alias("text_hash")]


def _hits(documents: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Places where a window of ``length`` words occurs. The texts' words are only read in the
    task that found them, never copied to the places."""
    keyed = F.broadcast(windows.select("item_id", "window", _hash("window", F.lit(0), length).alias("hash")))
    texts = documents.select(*_row(), words(F.col("text")).alias("words"))
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    # An outer explode needs no filter before it, for which the words would be taken from the text twice.
    places = texts.select("doc_id", "text_hash", "words", F.explode_outer(starts).alias("start"))
    # As a range and not an equality, this is no key of the join, and is computed for equal hashes only.
    same = F.slice("words", F.col("start") + 1, length).between(F.col("window"), F.col("window"))
    return places.join(keyed, (_hash("words", F.col("start"), length) == F.col("hash")) & same).select(
        "doc_id", "text_hash", "item_id", "start", (F.col("start") + length).alias("end"))


def find_passages(documents: DataFrame, benchmark: DataFrame, broadcast: int = BROADCAST) -> DataFrame:
    """(doc_id, text_hash, passages, items) of each document row with benchmark passages.

    ``passages`` are maximal runs of hit words as (start, end), ``end`` exclusive, by word number
    from 0; ``items`` the item_ids found, sorted as text. Windows beyond ``broadcast`` are
    looked up in further passes over the texts."""
    windows = benchmark_windows(benchmark)
    hits = None
    for length, count in sorted(map(tuple, windows.groupBy("length").count().collect())):  # ten rows at most
        passes = math.ceil(count / broadcast)
        for part in range(passes):
            of_part = windows.where((F.col("length") == length) & (F.pmod(F.xxhash64("window"), F.lit(passes)) == part))
            found = _hits(documents, of_part, length)
            hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = _hits(documents, windows, WINDOW)
    row = ["doc_id", "text_hash"]
    together = lambda lists: F.array_distinct(F.flatten(F.collect_list(lists)))
    places = hits.groupBy(*row, "start").agg(F.max("end").alias("end"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    by_start = Window.partitionBy(*row).orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = places.withColumn("new", (reached.isNull() | (reached < F.col("start"))).cast("long")).withColumn("run", F.sum("new").over(by_start))
    return runs.groupBy(*row, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), together("items").alias("items")).groupBy(*row).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"), F.sort_array(together("items")).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, passages, items) of every document row.

    Texts without words, null ones included, have no passages. Repeated rows are repeated in the
    result. Items without words find nothing; an item without item_id marks words but is not
    named. Other columns are ignored, and an empty table gives an empty result."""
    found = find_passages(documents, benchmark).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    sized = documents.select(*_row(), F.size(words(F.col("text"))).alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return sized.join(found, same, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("passages", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("passages"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, whole: bool = False) -> DataFrame:
    """The documents without the words of benchmark passages, each with what follows it up to the next
    word; with ``whole``, without the documents that have any. Columns are kept. Null and empty
    texts stay as they are."""
    names = {stem: free_name(documents, stem) for stem in ("_doc_id", "_text_hash", "_passages")}
    found = find_passages(documents, benchmark).select(
        F.col("doc_id").alias(names["_doc_id"]), F.col("text_hash").alias(names["_text_hash"]), F.col("passages").alias(names["_passages"]))
    same = F.col("doc_id").eqNullSafe(F.col(names["_doc_id"])) & (F.xxhash64("text") == F.col(names["_text_hash"]))
    if whole:
        return documents.join(found, same, "left_anti")
    letter = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    before = F.regexp_extract("text", rf"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(rf"{letter}+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    passages = F.col(names["_passages"])
    starts = F.concat(F.array(F.lit(0)), passages["end"])  # kept words lie between passages
    ends = F.concat(passages["start"], F.array(F.size(pieces)))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda r: F.array_join(F.slice(pieces, r["a"] + 1, r["b"] - r["a"]), ""))
    cleaned = F.when(passages.isNull(), F.col("text")).otherwise(F.concat(before, F.array_join(kept, "")))
    return documents.join(found, same, "left").withColumn("text", cleaned).select(*(F.col(f"`{c}`") for c in documents.columns))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id", "n_words", F.expr("aggregate(passages, 0L, (n, p) -> n + p.end - p.start)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"))
