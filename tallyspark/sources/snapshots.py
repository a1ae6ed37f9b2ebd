"""Sets of tables that change all at once.

Each run of a job writes its tables into a folder of its own, ``runs/<run>``. When all are written,
an empty file ``published/<run>`` makes them current. Names of runs begin with the time, and readers
take the newest published one. So a query that reads while another run writes finishes on the
tables it began with, runs at the same time don't disturb each other, and a run that stops
halfway leaves the last good tables in place. Earlier runs are kept until you remove them.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.keyed_table import file_system


class NoSnapshot(LookupError):
    """No run has published tables under this folder yet."""


@contextmanager
def new_snapshot(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder for the tables of one run, which become current at the end of the ``with`` block
    unless it fails."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    yield posixpath.join(root, "runs", run)
    fs, marker, _ = file_system(spark, posixpath.join(root, "published", run))
    fs.create(marker, False).close()


def current_snapshot(spark: SparkSession, root: str) -> str:
    """The folder of the newest published run."""
    fs, published, _ = file_system(spark, posixpath.join(root, "published"))
    runs = [status.getPath().getName() for status in fs.listStatus(published)] if fs.exists(published) else []
    if not runs:
        raise NoSnapshot(root)
    return posixpath.join(root, "runs", max(runs))


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published run."""
    return spark.read.parquet(posixpath.join(current_snapshot(spark, root), name))


def publish_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the Parquet table at ``path`` queryable as view ``name`` of the session catalog, replacing
    an earlier view. Where the catalog has a metastore, later sessions find it too."""
    spark.catalog.dropTempView(name)  # one would hide the catalog's view
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
