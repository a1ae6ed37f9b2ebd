"""A keyed table kept as numbered copy-on-write versions.

Each merge reads the newest version below its own number, combines it with the
incoming rows and writes ``version=<n>`` in full. Writing version ``n`` again
from the same input gives the same files, so a merge that is retried after a
failure (a lost executor, a restarted stream re-running its last micro-batch)
cannot apply a batch twice. Readers always take the highest complete version;
a version becomes visible only once Spark's committer has written ``_SUCCESS``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, its Hadoop path, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = file_system(spark, path)
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete versions of the table, ascending."""
    fs, root, jvm = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(table_dir: str, number: int) -> str:
    return posixpath.join(table_dir.rstrip("/"), f"{_PREFIX}{number}")


def read_latest(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    """The newest complete version (below ``below`` when given), or None for an empty table."""
    found = [v for v in versions(spark, table_dir) if below is None or v < below]
    return spark.read.parquet(version_path(table_dir, found[-1])) if found else None


def merge_version(spark: SparkSession, table_dir: str, number: int, incoming: DataFrame,
                  combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Write version ``number`` = ``combine(previous version, incoming)`` and return it."""
    previous = read_latest(spark, table_dir, below=number)
    combine(previous, incoming).write.mode("overwrite").parquet(version_path(table_dir, number))
    return spark.read.parquet(version_path(table_dir, number))


def next_version(spark: SparkSession, table_dir: str) -> int:
    found = versions(spark, table_dir)
    return found[-1] + 1 if found else 0
