"""Helpers shared by the text operators: reading tables and fixed, ordered partitions."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` stored in a new folder of the shared checkpoint folder, so that a lost executor changes
    nothing. Reading Parquet back also gives later joins the true size of the rows; ``checkpoint()``
    keeps the estimate of the whole plan before it, which doubles with every join in a loop."""
    return _stored(rows, checkpoint_path(rows.sparkSession, "steps", uuid.uuid4().hex))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``checkpointed`` whose files are removed at the end of the ``with`` block."""
    folder, numbers = checkpoint_path(spark, "steps", uuid.uuid4().hex), count()
    try:
        yield lambda rows: _stored(rows, posixpath.join(folder, str(next(numbers))))
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored_by(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` stored in a new folder ``name``/... of the shared checkpoint folder, bucketed by ``key``:
    grouping them by it, again and again, shuffles them no more."""
    spark, table = rows.sparkSession, f"{name}_{uuid.uuid4().hex}"
    parts = min(shuffle_partitions(spark), 100_000)
    rows.repartition(parts, key).write.bucketBy(parts, key).sortBy(key).option(
        "path", checkpoint_path(spark, name, table)).saveAsTable(table)
    return spark.table(table)


def in_ordered_parts(rows: DataFrame, *order: str) -> DataFrame:
    """Narrow ``rows`` range-partitioned by ``order``, with their part number ``_part`` and a
    unique ``_row``. Parts follow the order, so a running value over the whole table is a
    window inside each part plus one summary row per part. Nulls come first."""
    parts = shuffle_partitions(rows.sparkSession)
    return checkpointed(
        rows.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()))


def sampled_texts(rows: DataFrame, text: str, size: int) -> list[str]:
    """``size`` different texts, chosen by a hash of their content, so reruns choose the same. Tasks first
    send hashes only, and then just the texts that are chosen."""
    hashed = rows.select(F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(size).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last).cast("long")).groupBy("hash").agg(F.min("text").alias("text"))
    return [r["text"] for r in chosen.orderBy("hash").collect()]


def free_name(rows: DataFrame, stem: str) -> str:
    """A column name that ``rows`` does not have yet."""
    taken = {c.lower() for c in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def fit_softmax(rows: np.ndarray, labels: np.ndarray, classes: int, ridge: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights (features x classes) of a multinomial logistic regression, by Nesterov's
    accelerated gradient descent from zero, so that equal rows give equal weights."""
    weights = ahead = np.zeros((rows.shape[1], classes))
    if not len(rows):
        return weights
    wanted = np.eye(classes)[labels]
    rate = 2.0 / (np.square(rows).sum(1).max() / 2 + ridge)
    for step in range(steps):
        slope = rows.T @ (softmax(rows @ ahead) - wanted) / len(rows) + ridge * ahead
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)
