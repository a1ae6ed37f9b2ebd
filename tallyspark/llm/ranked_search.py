"""Ranked lexical search that scores equal bags of words once.

For a set of queries, only their terms matter. Documents are restricted to these, and those with
equal term frequencies and equal length norm are one class, found by a hash and grouped by the
frequencies themselves. Each class is scored against all queries, and its members take its score
in the order of their ids.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, read_documents, temporary_steps

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
QUERY_CHARS = 2_000_000  # text of the queries that are searched for at once
CELLS = 4_000_000  # of the score tables that a task holds

BAGS = "doc_id long, size long, terms array<int>, counts array<int>"
FOUND = "query int, score long, members array<long>"
Query = tuple[object, np.ndarray]  # its id and the numbers of its terms


def count_terms(text: str | None) -> Counter[str]:
    """How often each term occurs, with A to Z in lower case."""
    found: Counter[str] = Counter()
    for term, n in Counter(TERM.findall(text or "")).items():
        found[term.lower() if term.isascii() else term.translate(LOWER)] += n
    return found


def _bags(numbers: dict[str, int]):
    """Each document's number of terms, and its terms among ``numbers`` with their counts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counted = count_terms(text)
                known = sorted((numbers[t], n) for t, n in counted.items() if t in numbers)
                rows.append((counted.total(), [t for t, _ in known], [n for _, n in known]))
            found = pd.DataFrame(rows, columns=["size", "terms", "counts"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found
    return run


def _best(scores: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` largest positive ``scores`` of each row, ties by ``first``."""
    edge = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.zeros(len(scores), np.int64)
    row, column = np.nonzero((scores >= edge[:, None]) & (scores > 0))
    order = np.lexsort((first[column], -scores[row, column], row))
    row, column = row[order], column[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[near], column[near]


def _score(queries: list[Query], weights: np.ndarray, k: int):
    """The best ``k`` classes of each task for each query."""
    def table(batch: pd.DataFrame) -> np.ndarray:
        sizes = batch["terms"].map(len).to_numpy()
        terms, counts = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
        norm = np.repeat(batch["norm"].to_numpy(np.int64), sizes)
        worth = np.zeros((len(weights), len(batch)), np.int64)
        worth[terms, np.repeat(np.arange(len(batch)), sizes)] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm))
        return np.stack([worth[terms].sum(0) for _, terms in queries])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CELLS // max(1, len(weights), len(queries)))
        best = pd.DataFrame({"query": np.empty(0, np.int32), "score": np.empty(0, np.int64), "members": np.empty(0, object), "first": np.empty(0, np.int64)})
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                # Ids that are null come last among equals.
                first = np.array([m[0] if m[0] is not None and m[0] == m[0] else np.iinfo(np.int64).max for m in part["members"]], np.int64)
                scores = table(part)
                row, column = _best(scores, first, k)
                found = pd.DataFrame({"query": row.astype(np.int32), "score": scores[row, column],
                                      "members": part["members"].to_numpy()[column], "first": first[column]})
                best = pd.concat((best, found)).sort_values(["query", "score", "first"], ascending=[True, False, True]).groupby("query").head(k)
        yield best[["query", "score", "members"]]
    return run


def _search(documents: DataFrame, queries: list[tuple[object, str]], k: int) -> DataFrame:
    terms: dict[object, set[str]] = {}
    for query_id, text in queries:
        terms.setdefault(query_id, set()).update(count_terms(text))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*terms.values())))}
    asked = [(query_id, np.array(sorted(numbers[t] for t in own), np.int64)) for query_id, own in terms.items()]
    with temporary_steps(documents.sparkSession) as store:
        bags = store(documents.select("doc_id", "text").mapInPandas(_bags(numbers), BAGS))
        total = bags.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
        held = dict(map(tuple, bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))  # one row per query term
        weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
        norm = F.expr(f"10 + (90 * size * {total[0]}L) div {total[1] or 1}L")
        bags = bags.where("size(terms) > 0").select("doc_id", "terms", "counts", norm.alias("norm"))
        bag = ["hash", "norm", "terms", "counts"]
        place = F.row_number().over(Window.partitionBy(*bag).orderBy(F.asc_nulls_last("doc_id")))
        members = bags.withColumn("hash", F.xxhash64("norm", "terms", "counts")).withColumn("place", place).where(F.col("place") <= k)
        classes = members.groupBy(*bag).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"].alias("members"))
        best = classes.select("norm", "terms", "counts", "members").mapInPandas(_score(asked, weights, k), FOUND)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        ranked = best.select("query", "score", F.explode("members").alias("doc_id")).withColumn("rank", rank).where(F.col("rank") <= k)
        ids = documents.sparkSession.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(asked)], "query int, item_id long")
        return checkpointed(ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10, query_chars: int = QUERY_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that suit each query best.

    ``queries`` has item_id and text. A term's weight falls with the number of documents that hold
    it, and its worth in a document grows with its count and falls with the document's length. Scores
    are whole numbers above 0, ties go to the smaller doc_id, a null one last. Queries of one item_id are
    taken together. Null and empty texts have no terms: they find nothing and are not found. Repeated
    documents are each found; other columns are ignored, and an empty table gives an empty result.

    Queries are searched for in parts of at most about ``query_chars`` characters."""
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(chars / query_chars)
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        of_part = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text")
        found = found.union(_search(documents, list(map(tuple, of_part.collect())), k))
    return found


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_search(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
