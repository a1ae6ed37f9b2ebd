"""Exact top-k search: tiled matrix products, a selection per tile, merged in a tree."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TILE = 4096  # vectors on each side of a tile, on average
FAN_IN = 32  # lists that one step of the tree merges
SCORES = "query_id long, vec_id long, score long, tile long"


def _scores(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact integer inner products: doubles hold whole numbers up to 2**53."""
    largest = float(np.abs(queries).max()) * float(np.abs(others).max()) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return (queries.astype(kind) @ others.astype(kind).T).astype(np.int64)


def _tile_top(k: int):
    def top(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            ids, tile = others["vec_id"].to_numpy(), int(others["tile"].iloc[0])
            matrix = np.stack(others["vector"].to_numpy())
            for at in range(0, len(queries), 512):
                part = queries.iloc[at:at + 512]
                own = part["query_id"].to_numpy()
                scores = _scores(np.stack(part["vector"].to_numpy()), matrix)
                lowest = np.iinfo(np.int64).min
                scores[own[:, None] == ids[None, :]] = lowest
                edge = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), lowest)
                row, col = np.nonzero((scores >= edge[:, None]) & (scores > lowest))
                order = np.lexsort((ids[col], -scores[row, col], row))
                row, col = row[order], col[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                row, col = row[rank < k], col[rank < k]
                found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": scores[row, col], "tile": tile}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score", "tile"])
    return top


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    Both frames have vec_id and embedding. A component x counts as floor(256 * x). A query's
    own vec_id is left out; ties go to the smaller vec_id. Vectors (or ids) that are null, and
    vectors that are empty or hold null or non-finite components, take no part, and only vectors
    of equal length are compared. Repeated vec_ids among the vectors can each be found. Other
    columns are ignored; an empty side gives an empty result.

    Vectors fall on tiles by a hash of their id. Each pair of a query tile and a vector tile
    is one group of bounded size, whatever the size of the table.
    """
    finite = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    whole = lambda df: df.where(finite).select(
        "vec_id", F.size("embedding").alias("length"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    others, asked = whole(vectors), whole(queries)
    tiles = max(1, math.ceil(others.count() / TILE))
    asked_tiles = max(1, math.ceil(asked.count() / TILE))
    tile_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asked.withColumn("asked_tile", tile_of(asked_tiles)).withColumn("tile", numbers(tiles))
    others = others.withColumn("tile", tile_of(tiles)).withColumn("asked_tile", numbers(asked_tiles))
    key = ["length", "asked_tile", "tile"]
    found = asked.withColumnRenamed("vec_id", "query_id").groupBy(*key).cogroup(
        others.groupBy(*key)).applyInPandas(_tile_top(k), SCORES)
    best = [F.desc("score"), F.asc("vec_id")]
    while tiles > FAN_IN:
        tiles = math.ceil(tiles / FAN_IN)
        found = found.withColumn("tile", F.floor(F.col("tile") / FAN_IN))
        place = F.row_number().over(Window.partitionBy("query_id", "tile").orderBy(*best))
        found = found.withColumn("rank", place).where(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
