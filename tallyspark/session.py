"""Session helpers: the shared checkpoint folder and sensible defaults."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or a folder in the
    warehouse when that is unset.

    Lineage cuts, streaming progress and load progress all live under this folder,
    which must be shared storage on a cluster so that lost executors or a restarted
    application can find it. The folder is never read back from the Spark context,
    which adds a random part to it for each application.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = posixpath.join(warehouse_root(spark), "_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), *parts)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the session's table warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder of the shared checkpoint folder and read back: computed once, however
    often they are read, and safe from lost executors."""
    path = checkpoint_path(rows.sparkSession, "stored", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
