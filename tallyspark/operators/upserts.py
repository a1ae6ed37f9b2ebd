"""Current-state transactions: one row per transaction_id, the latest delivery winning.

A correction repeats a transaction_id with a later received_time; re-deliveries
are exact copies, so rows equal in (transaction_id, received_time) are equal in
every column and it does not matter which copy survives. ``max_by`` keeps the
whole row with the largest received_time in one hash aggregation, with partial
aggregation on the map side, instead of a window sort over the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TXN_COLUMNS = ("transaction_id", "account_id", "linked_transaction_id", "created_time", "transaction_type",
               "transaction_code", "amount", "channel", "received_time")


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per transaction_id: the row with the latest received_time, columns unchanged."""
    rest = [c for c in TXN_COLUMNS if c != "transaction_id"]
    return rows.groupBy("transaction_id").agg(
        F.max_by(F.struct(*rest), F.col("received_time")).alias("_row")
    ).select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into a current-state table; order of merges does not matter."""
    batch = batch.select(*TXN_COLUMNS)
    return latest_deliveries(batch if current is None else current.select(*TXN_COLUMNS).unionByName(batch))


# Reference SQL (DuckDB) over tables registered under their extract names.
TXN_UPSERT_LATEST_SQL = """
SELECT transaction_id, account_id, linked_transaction_id, created_time, transaction_type, transaction_code,
       amount, channel, received_time
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_time DESC) AS rn
      FROM account_txns)
WHERE rn = 1
"""
