"""Bursts: runs of one account's postings that follow each other within minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def posting_bursts(postings: DataFrame, gap_seconds: int = 600, k: int = 3) -> DataFrame:
    """The longest runs in which each posting follows the one before by less than ``gap_seconds``, with at
    least ``k`` different transactions. Repeated deliveries don't raise the count.

    Postings in one time slot as long as the gap always belong together. So runs are found among slots,
    and a busy account has at most one row per slot, however many postings it has. Only postings in runs
    of ``k`` rows or more are read again to count their transactions.
    """
    gap = gap_seconds * 1_000_000
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_time)")
    rows = postings.where("created_time is not null").select(
        "account_id", "created_time", "transaction_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot"))
    slots = rows.groupBy("account_id", "slot").agg(
        F.min("created_time").alias("first"), F.max("created_time").alias("last"), F.count(F.lit(1)).alias("rows"))
    ordered = Window.partitionBy("account_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(ordered)
    begins = F.when(pause.isNull() | (pause >= F.make_dt_interval(secs=F.lit(gap_seconds))), F.col("first"))
    started = slots.withColumn("begins", begins).withColumn("burst_start", F.last("begins", ignorenulls=True).over(ordered))
    burst = Window.partitionBy("account_id", "burst_start")
    long = started.withColumn("burst_rows", F.sum("rows").over(burst)).where(F.col("burst_rows") >= k)
    return rows.join(long.select("account_id", "slot", "burst_start"), ["account_id", "slot"]).groupBy("account_id", "burst_start").agg(
        F.max("created_time").alias("burst_end"), F.count_distinct("transaction_id").alias("txn_count")).where(F.col("txn_count") >= k)


# Reference SQL (DuckDB) over tables registered under their extract names.
POSTING_BURSTS_SQL = """
WITH marked AS (SELECT *, created_time - lag(created_time) OVER w < INTERVAL 10 MINUTE AS follows FROM account_txns
  WINDOW w AS (PARTITION BY account_id ORDER BY created_time, transaction_id, received_time)),
numbered AS (SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (
  PARTITION BY account_id ORDER BY created_time, transaction_id, received_time ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT account_id, min(created_time) AS burst_start, max(created_time) AS burst_end, count(DISTINCT transaction_id) AS txn_count
FROM numbered GROUP BY account_id, burst HAVING count(DISTINCT transaction_id) >= 3
"""
