"""Streaming jobs end equal to their batch definitions, and resume without loss or double counting."""

from __future__ import annotations

import glob
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import ledger as L
from tallyspark.operators import transactions as T
from tallyspark.operators.bursts import POSTING_BURSTS_SQL
from tallyspark.operators.upserts import TXN_UPSERT_LATEST_SQL
from tallyspark.plans import streams as P
from tallyspark.sources.tables import table_path
from tallyspark.streaming import feeds as S
from tests.oracle import assert_same_rows

CASES = {
    "monthly_trend": (P.run_stream_monthly_trend, T.MONTHLY_TREND_SQL, True),
    "channel_totals": (P.run_stream_channel_totals, S.STREAM_CHANNEL_TOTALS_SQL, False),
    "account_last_activity": (P.run_stream_account_last_activity, S.STREAM_ACCOUNT_LAST_ACTIVITY_SQL, False),
    "ledger_monthly_ratio": (P.run_stream_ledger_monthly_ratio, L.LEDGER_MONTHLY_RATIO_SQL, True),
    "dedup_feed": (P.run_stream_dedup_feed, S.STREAM_DEDUP_FEED_SQL, False),
    "late_arrivals": (P.run_stream_late_arrivals, S.STREAM_LATE_ARRIVALS_SQL, False),
    "current_txns": (P.run_stream_current_txns, TXN_UPSERT_LATEST_SQL, False),
    "posting_bursts": (P.run_stream_posting_bursts, POSTING_BURSTS_SQL, False),
    "top_postings": (P.run_stream_top_postings, S.STREAM_TOP_POSTINGS_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference(spark, sf001, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_on_dirty_rows(spark, odd_dir, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


@pytest.mark.parametrize("name", ["monthly_trend", "account_last_activity", "current_txns", "top_postings",
                                  "dedup_feed", "late_arrivals", "posting_bursts"])
def test_stream_resumes_over_new_files(spark, sf0001, name):
    """The feed lands in two drops split by arrival time; the job runs after each, and a third run finds nothing new.
    The result equals the reference over everything that landed, so no row was lost or repeated."""
    job, sql, ordered = CASES[name]
    feed = spark.read.parquet(posixpath.join(sf0001, "account_txns.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    drop = posixpath.join(landing, "account_txns.parquet")
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    first, second = feed.filter(F.col("received_time") < cut), feed.filter(F.col("received_time") >= cut)
    first.repartition(3).write.parquet(drop)
    job(spark, landing).collect()
    second.repartition(2).write.mode("append").parquet(drop)
    job(spark, landing).collect()
    assert_same_rows(job(spark, landing), landing, sql, ordered=ordered)


def test_distinct_deliveries_are_written_in_few_files(spark, sf0001):
    """A first batch that covers many days has about one file for each, however many tasks write it. Deliveries
    without an id or a time of arrival pass once as well; these gaps and repeats are made up."""
    feed = spark.read.parquet(table_path(sf0001, "account_txns")).distinct()
    gaps = [feed.limit(1).withColumn(c, F.lit(None).cast(feed.schema[c].dataType)) for c in ("transaction_id", "received_time")]
    rows = feed.union(gaps[0]).union(gaps[1]).localCheckpoint()
    landing = tempfile.mkdtemp(prefix="few-files-")
    rows.union(rows).repartition(8).write.parquet(table_path(landing, "account_txns"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = P.run_stream_dedup_feed(spark, landing)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.exceptAll(rows).isEmpty() and found.count() == rows.count()
    home = S.stream_home(spark, "dedup_feed", table_path(landing, "account_txns"))
    days = len(glob.glob(f"{home}/table/batch_id=0/arrival_day=*"))
    assert days > 100 and len(glob.glob(f"{home}/table/batch_id=0/*/*.parquet")) < days + 8
