"""Streaming jobs over a folder of extracts, run to the end of what has arrived.

Each job starts its stream with an ``availableNow`` trigger, waits for it and
returns the job's result table. Progress, state and output live under the
shared checkpoint folder, in a sub-folder per job and source, so running a job
again resumes it: rows already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.tables import ACCOUNT_TXNS, FLAT_LEDGER, table_path
from tallyspark.streaming import feeds as S


def _run(spark: SparkSession, data_dir: str, extract: str, job: str, start, table, **params) -> DataFrame:
    source = table_path(data_dir, extract)
    home = S.stream_home(spark, job, source)
    S.run_to_end(start(spark, source, home, **params))
    return table(spark, home)


def run_stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, "monthly_trend", S.monthly_trend_stream, S.monthly_trend_table)


def run_stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, "channel_totals", S.channel_totals_stream, S.channel_totals_table)


def run_stream_account_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, "account_last_activity", S.account_last_activity_stream,
                S.account_last_activity_table)


def run_stream_ledger_monthly_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, FLAT_LEDGER, "ledger_monthly_ratio", S.ledger_monthly_ratio_stream,
                S.ledger_monthly_ratio_table)


def run_stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, "dedup_feed", S.dedup_feed_stream,
                lambda s, h: S.stored_deliveries(s, h).select(*S.TXN_COLUMNS))


def run_resume_txn_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, or go on where an earlier load stopped; return the whole transactions table."""
    return _run(spark, data_dir, ACCOUNT_TXNS, "txn_load", S.load_txns_stream, S.loaded_txns_table)


def run_stream_late_arrivals(spark: SparkSession, data_dir: str, lag_seconds: int = 24 * 3600) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, f"late_arrivals-{lag_seconds}", S.late_arrivals_stream,
                lambda s, h: S.file_sink_table(s, h, S.LATE_SCHEMA), lag_seconds=lag_seconds)


def run_stream_current_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, "current_txns", S.current_txns_stream, S.current_txns_table)


def run_stream_top_postings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return _run(spark, data_dir, ACCOUNT_TXNS, f"top_postings-{k}", S.top_postings_stream,
                S.top_postings_table, k=k)


def run_stream_posting_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 600, k: int = 3) -> DataFrame:
    """Alerts on accounts with ``k`` or more postings that follow each other within ``gap_seconds``."""
    return _run(spark, data_dir, ACCOUNT_TXNS, f"posting_bursts-{gap_seconds}-{k}", S.posting_bursts_stream,
                S.posting_bursts_table, gap_seconds=gap_seconds, k=k)
