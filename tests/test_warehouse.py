"""Loads, layout and warehouse jobs on small hand-made extracts, and postings reports against reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import subprocess
import sys
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import balances as B
from tallyspark.operators import ledger as L
from tallyspark.operators import postings as N
from tallyspark.plans import jobs as J
from tallyspark.plans import packs as K
from tallyspark.plans import reports as R
from tallyspark.plans import streams as P
from tallyspark.plans import warehouse as W
from tallyspark.sources.snapshots import NoSnapshot, current_table, new_snapshot
from tests.oracle import assert_same_rows

REPORTS = {
    "daily_balances": (R.run_daily_balances, B.DAILY_BALANCES_SQL),
    "ledger_drilldown": (K.run_ledger_drilldown, L.LEDGER_DRILLDOWN_SQL),
    "curated_transactions": (W.run_curated_transactions, N.CURATED_TRANSACTIONS_SQL),
    "match_transfers": (R.run_match_transfers, N.MATCH_TRANSFERS_SQL),
    "account_statements": (R.run_account_statements, N.ACCOUNT_STATEMENTS_SQL),
    "month_end_restatement": (R.run_month_end_restatement, N.MONTH_END_RESTATEMENT_SQL),
    "cohort_retention": (R.run_cohort_retention, N.COHORT_RETENTION_SQL),
    "unusual_postings": (R.run_unusual_postings, N.UNUSUAL_POSTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_postings_reports_match_reference(spark, sf0001, odd_dir, name):
    job, sql = REPORTS[name]
    assert_same_rows(job(spark, sf0001), sf0001, sql)
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_arrears_count_instalments_due_while_the_feed_ran(spark):
    day, time = dt.date, dt.datetime
    accounts = [  # id, type, opened, status, amount, term, rate
        ("even", "Loan", day(2024, 1, 31), "Active", 1200, 12.0, 0.0), ("level", "Loan", day(2023, 11, 5), "Active", 1000, 4.0, 12.0),
        ("new", "Loan", day(2024, 3, 1), "Active", 500, 6.0, 5.0), ("unknown", "Loan", day(2024, 1, 1), "Active", None, 6.0, 5.0),
        ("closed", "Loan", day(2024, 1, 1), "Inactive", 1200, 12.0, 0.0), ("savings", "Savings", day(2024, 1, 1), "Active", None, None, None)]
    posts = [("a", "even", time(2024, 1, 1), "LOAN_INSTAL", 90, 1), ("a", "even", time(2024, 1, 1), "LOAN_INSTAL", 150, 2), ("b", "even", time(2024, 3, 9), "FEE", 7, 1)]
    accounts = spark.createDataFrame(accounts + accounts[:1], "account_id string, account_type string, creation_date date, account_status string, "
                                     "loan_amount int, term_months double, interest_rate double").withColumn("customer_id", F.lit("c"))
    txns = spark.createDataFrame(posts, "transaction_id string, account_id string, created_time timestamp_ntz, transaction_code string, amount int, n int")
    txns = txns.selectExpr("*", "timestamp_ntz'2024-04-01' + make_dt_interval(n) as received_time", "'x' as linked_transaction_id",
                           "'Credit' as transaction_type", "'ATM' as channel")
    found = {r["account_id"]: r for r in B.loan_arrears(txns, accounts).collect()}
    assert sorted(found) == ["even", "level", "new", "unknown"]
    level = 1000 * 0.01 / (1 - 1.01 ** -4)
    got = {name: (r["instalments_due"], float(r["amount_paid"]), r["arrears"] and round(r["arrears"], 6)) for name, r in found.items()}
    # The feed runs from January to March: instalments 1 and 2 of one loan, 2 to 4 of another, none of a new one.
    assert got == {"even": (2, 150.0, 50.0), "level": (3, 0.0, round(3 * level, 6)), "new": (0, 0.0, 0.0), "unknown": (None, 0.0, None)}


def test_customers_that_break_a_rule_are_quarantined(spark):
    day = dt.date(1990, 1, 2)
    rows = [("a", "N1", day, "Rome", None), ("a", "N1", day, "Rome", None), ("b", "N2", day, "Rome", None), ("b", "N2", day, "Oslo", None),
            ("c", None, day, "Rome", None), ("c", "N3", day, "Rome", None), (None, "N4", day, None, None), ("d", "N5", None, None, None)]
    found = W.classify_by_key(spark.createDataFrame(rows, W.CUSTOMER_SCHEMA), "customer_id", ("customer_id", "national_id", "birth_date"))
    assert Counter((r["customer_id"], r["national_id"], r["reason"]) for r in found.collect()) == Counter([
        ("a", "N1", None), ("b", "N2", "conflicting_key"), ("b", "N2", "conflicting_key"), ("c", None, "null_required"),
        ("c", "N3", "conflicting_key"), (None, "N4", "null_required"), ("d", "N5", "null_required")])


def test_loads_store_every_distinct_row_once(spark, odd_dir):
    for job, name, schema in ((W.run_load_customer_profiles, "customer", W.CUSTOMER_SCHEMA), (W.run_load_bank_accounts, "account", W.ACCOUNT_SCHEMA)):
        out = tempfile.mkdtemp(prefix="typed-")
        job(spark, odd_dir, out)
        accepted = job(spark, odd_dir, out)
        assert accepted.count() == accepted.select(accepted.columns[0]).distinct().count() > 0
        rejected = J.stored_split(spark, f"{out}/loaded_{name}s", "rejected", schema)
        extract = spark.read.parquet(f"{odd_dir}/{'customer_profiles' if name == 'customer' else 'bank_accounts'}.parquet")
        assert accepted.count() + rejected.count() == W.typed(extract, schema).distinct().count()


def test_warehouse_tables_hold_all_rows_and_split_busy_accounts(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="warehouse-")
    for _ in range(2):
        counts = dict(map(tuple, W.run_build_warehouse(spark, odd_dir, out).collect()))
    extracts = {"customers": "customer_profiles", "accounts": "bank_accounts", "transaction_codes": "txn_codes", "transactions": "account_txns"}
    assert counts == {name: spark.read.parquet(f"{odd_dir}/{extract}.parquet").count() for name, extract in extracts.items()}
    feed = spark.read.parquet(f"{odd_dir}/account_txns.parquet")
    stored = current_table(spark, f"{out}/warehouse", "transactions")
    assert stored.select(feed.columns).exceptAll(feed).count() == 0
    assert stored.where("posting_month != date_format(created_time, 'yyyy-MM')").count() == 0
    busiest = stored.groupBy("account_id").count().orderBy(F.desc("count")).first()["account_id"]
    assert stored.where(F.col("account_id") == busiest).select(F.input_file_name()).distinct().count() > 1


def test_jobs_that_run_at_once_all_succeed(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="at-once-")
    jobs = [K.run_management_report_pack, W.run_nightly_refresh, K.run_management_report_pack]
    with ThreadPoolExecutor(3) as pool:
        counts = [rows.result().count() for rows in [pool.submit(job, spark, odd_dir, out) for job in jobs]]
    assert counts[0] == counts[2] == 11 and counts[1] > 0
    assert current_table(spark, f"{out}/warehouse", "reports/monthly_trend").count() == current_table(
        spark, f"{out}/management_reports", "monthly_trend").count()


def test_a_stopped_run_leaves_the_last_tables(spark):
    root = tempfile.mkdtemp(prefix="stopped-")
    with pytest.raises(NoSnapshot):
        current_table(spark, root, "numbers")
    with new_snapshot(spark, root) as run:
        spark.range(3).write.parquet(f"{run}/numbers")
    before = current_table(spark, root, "numbers")
    with pytest.raises(ZeroDivisionError), new_snapshot(spark, root) as run:
        spark.range(5).write.parquet(f"{run}/numbers")
        1 / 0
    assert current_table(spark, root, "numbers").count() == 3
    with new_snapshot(spark, root) as run:
        spark.range(7).write.parquet(f"{run}/numbers")
    assert (before.count(), current_table(spark, root, "numbers").count()) == (3, 7)  # a running query keeps its tables


def test_ledger_reports_but_two_follow_from_one_pass(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/flat_ledger.parquet")
    rollup = L.ledger_rollup(ledger)
    for name, report in K.LEDGER_REPORTS.items():
        if name not in K.ROW_REPORTS:
            assert report(rollup).collect() == report(ledger).collect(), name


def _landing(spark, rows) -> str:
    landing = tempfile.mkdtemp(prefix="landing-")
    rows.write.parquet(posixpath.join(landing, "account_txns.parquet"))
    return landing


def test_deliveries_that_land_late_are_not_lost(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/account_txns.parquet")
    early = F.col("received_time") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    landing = _landing(spark, feed.where(~early))
    P.run_stream_dedup_feed(spark, landing)
    feed.where(early).write.mode("append").parquet(f"{landing}/account_txns.parquet")
    for _ in range(2):
        found = P.run_stream_dedup_feed(spark, landing)
        assert found.count() == feed.distinct().count() and found.exceptAll(feed).count() == 0


def test_a_load_goes_on_where_it_stopped(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/account_txns.parquet")
    landing = _landing(spark, feed.limit(500))
    P.run_resume_txn_load(spark, landing)
    feed.write.mode("append").parquet(f"{landing}/account_txns.parquet")
    for _ in range(2):
        assert_same_rows(P.run_resume_txn_load(spark, landing), landing, J.LOAD_ACCOUNT_TXNS_SQL)


STREAMS = [P.run_resume_txn_load, P.run_stream_monthly_trend, P.run_stream_channel_totals, P.run_stream_account_last_activity,
           P.run_stream_dedup_feed, P.run_stream_late_arrivals, P.run_stream_current_txns, P.run_stream_top_postings]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_files_dated_long_ago_are_read_once(spark, sf0001, job):
    feed = spark.read.parquet(f"{sf0001}/account_txns.parquet")
    landing = _landing(spark, feed.limit(500))
    job(spark, landing)
    known = set(os.listdir(f"{landing}/account_txns.parquet"))
    feed.exceptAll(feed.limit(500)).write.mode("append").parquet(f"{landing}/account_txns.parquet")
    for name in set(os.listdir(f"{landing}/account_txns.parquet")) - known:
        os.utime(f"{landing}/account_txns.parquet/{name}", (1_600_000_000, 1_600_000_000))
    for _ in range(2):
        found = job(spark, landing)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, job(spark, sf0001).collect()))


def test_clean_and_empty_feeds_give_no_rejects(spark, sf0001):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("customer_profiles", "bank_accounts", "txn_codes", "account_txns")}
    clean = J.accepted_txns(spark, _classified(spark, sf0001))
    for feed, left in ((clean, clean.count()), (clean.limit(0), 0)):
        landing = _landing(spark, feed)
        for name in ("customer_profiles", "bank_accounts", "txn_codes"):
            tables[name].write.parquet(f"{landing}/{name}.parquet")
        assert J.run_quarantine_invalid_txns(spark, landing).count() == 0
        assert J.run_load_account_txns(spark, landing).count() == left


def _classified(spark, data_dir: str) -> str:
    out = tempfile.mkdtemp(prefix="classified-")
    J.run_quarantine_invalid_txns(spark, data_dir, out)
    return f"{out}/txns_classified"


RECENCY_SQL = """
WITH last AS (SELECT customer_id, max(created_time) AS last_transaction_date FROM bank_accounts LEFT JOIN account_txns USING (account_id)
  WHERE customer_id IN (SELECT customer_id FROM customer_profiles) GROUP BY 1),
days AS (SELECT *, (epoch_us((SELECT max(created_time) FROM account_txns)) - epoch_us(last_transaction_date)) // 86400000000 AS days_since_last_txn FROM last)
SELECT *, CASE WHEN days_since_last_txn IS NULL THEN 'No Activity' WHEN days_since_last_txn <= 30 THEN 'Recent'
  WHEN days_since_last_txn <= 90 THEN 'Cooling' WHEN days_since_last_txn <= 180 THEN 'At Risk' ELSE 'Lapsed' END AS recency_segment FROM days
"""
TENURE_SQL = """
WITH first AS (SELECT customer_id, min(creation_date) AS first_account_date FROM bank_accounts GROUP BY 1),
days AS (SELECT customer_id, first_account_date, DATE '2025-01-01' - first_account_date AS tenure_days
  FROM (SELECT DISTINCT customer_id FROM customer_profiles) LEFT JOIN first USING (customer_id))
SELECT *, CAST(trunc(tenure_days / 365.25) AS INT) AS tenure_years FROM days
"""


def test_recency_and_tenure_match_reference(spark, sf0001):
    assert_same_rows(R.run_recency_segments(spark, sf0001), sf0001, RECENCY_SQL)
    assert_same_rows(R.run_customer_tenure(spark, sf0001), sf0001, TENURE_SQL)


def test_a_session_without_settings_works(sf0001, tmp_path):
    code = f"""
from pyspark.sql import SparkSession
from tallyspark.plans import reports, streams
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
assert reports.run_customer_value_segment(spark, {sf0001!r}).count() > 0
print("ROWS", streams.run_stream_channel_totals(spark, {sf0001!r}).collect())
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    runs = [subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300) for _ in range(2)]
    rows = [sorted(run.stdout.partition("ROWS")[2].split("Row")) for run in runs]
    assert rows[0] == rows[1] and len(rows[0]) > 1, runs[0].stderr[-2000:]
