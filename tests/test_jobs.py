"""Stored jobs match their reference queries; approximate reports stay within their error bounds."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tallyspark.operators import audits as Q
from tallyspark.operators import customers as C
from tallyspark.operators.upserts import TXN_UPSERT_LATEST_SQL
from tallyspark.plans import jobs as J
from tallyspark.plans import reports as R
from tallyspark.sources.snapshots import current_table
from tests.oracle import assert_same_rows, duckdb_rows


def test_quarantine_matches_reference_and_splits_whole_feed(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="quarantine-")
    rejected = J.run_quarantine_invalid_txns(spark, odd_dir, out)
    assert_same_rows(rejected, odd_dir, Q.QUARANTINE_INVALID_TXNS_SQL)
    accepted = J.accepted_txns(spark, out + "/txns_classified")
    feed = spark.read.parquet(odd_dir + "/account_txns.parquet")
    assert accepted.count() + rejected.count() == feed.count()


def test_integrity_audit_matches_reference(spark, sf001):
    assert_same_rows(J.run_integrity_audit(spark, sf001, tempfile.mkdtemp(prefix="audit-")), sf001,
                     Q.INTEGRITY_AUDIT_SQL)


def test_upsert_latest_matches_reference_and_is_repeatable(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="upsert-")
    assert_same_rows(J.run_txn_upsert_latest(spark, odd_dir, out), odd_dir, TXN_UPSERT_LATEST_SQL)
    assert_same_rows(J.run_txn_upsert_latest(spark, odd_dir, out), odd_dir, TXN_UPSERT_LATEST_SQL)


def test_approx_channel_unique_customers_within_five_percent(spark, sf001):
    exact = {r["channel"]: r for r in R.run_channel_performance(spark, sf001).collect()}
    got = J.run_approx_channel_unique_customers(spark, sf001).collect()
    assert [r["channel"] for r in got] == list(exact)
    for r in got:
        e = exact[r["channel"]]
        assert (r["txn_count"], r["txn_value"], r["avg_txn_value"]) == (e["txn_count"], e["txn_value"],
                                                                         e["avg_txn_value"])
        assert abs(r["unique_customers"] - e["unique_customers"]) <= 0.05 * e["unique_customers"]


def test_approx_monthly_active_accounts_within_five_percent(spark, sf001):
    _, want = duckdb_rows(sf001, "SELECT strftime(created_time, '%Y-%m'), count(DISTINCT account_id), count(*) "
                                 "FROM account_txns GROUP BY 1 ORDER BY 1")
    got = J.run_approx_monthly_active_accounts(spark, sf001).collect()
    assert [r["month"] for r in got] == [w[0] for w in want]
    for r, (_, n, rows) in zip(got, want):
        assert r["txn_count"] == rows and abs(r["active_accounts"] - n) <= 0.05 * n


def _sorted_balances(spark, data_dir):
    return sorted(r["total_balance"] for r in R.run_customer_value_segment(spark, data_dir).collect())


def test_balance_quartile_edges_within_rank_bound(spark, sf001):
    balances = _sorted_balances(spark, sf001)
    n = len(balances)
    for r in J.run_approx_balance_quartile_edges(spark, sf001).collect():
        target = min(max(r["quartile"] * n / 4, 1), n)
        ranks = [i + 1 for i, b in enumerate(balances) if b == r["edge"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_value_segments_agree_away_from_boundaries(spark, sf001):
    exact = R.run_customer_value_segment(spark, sf001)
    got = J.run_approx_value_segments(spark, sf001)
    n = exact.count()
    assert got.count() == n
    rows = sorted(exact.collect(), key=lambda r: (r["total_balance"], r["customer_id"]))
    first, last = {}, {}
    for i, r in enumerate(rows, start=1):
        first.setdefault(r["total_balance"], i)
        last[r["total_balance"]] = i
    labels = {r["customer_id"]: r for r in got.collect()}
    bounds = [q * n / 4 for q in (1, 2, 3)]
    for r in rows:
        g = labels[r["customer_id"]]
        assert g["total_balance"] == r["total_balance"] and g["value_segment"] in C.VALUE_LABELS
        lo, hi = first[r["total_balance"]], last[r["total_balance"]]
        if all(hi < b - 0.01 * n or lo > b + 0.01 * n for b in bounds):
            assert g["value_segment"] == r["value_segment"], r
    by_balance = got.groupBy("total_balance").agg(F.count_distinct("value_segment").alias("k"))
    assert by_balance.filter("k > 1").count() == 0


def test_segmentation_run_stores_four_consistent_tables(spark, sf001):
    from tallyspark.plans import packs
    out = tempfile.mkdtemp(prefix="segments-")
    assert_same_rows(packs.run_segmentation_run(spark, sf001, out), sf001, C.STRATEGIC_SEGMENTS_SQL)
    for name, sql in (("customer_360", C.CUSTOMER_360_SQL), ("customer_activity", C.CUSTOMER_ACTIVITY_SQL),
                      ("customer_value_segment", C.CUSTOMER_VALUE_SEGMENT_SQL)):
        assert_same_rows(current_table(spark, f"{out}/segments", name), sf001, sql)


def test_report_packs_store_every_report_in_full(spark, sf001):
    from tallyspark.plans import packs
    out = tempfile.mkdtemp(prefix="packs-")
    ledger = {r["report_name"]: r["row_count"] for r in packs.run_ledger_report_pack(spark, sf001, out).collect()}
    assert set(ledger) == set(packs.LEDGER_REPORTS)
    for name, n in ledger.items():
        assert n == getattr(R, f"run_{name}")(spark, sf001).count()
    mgmt = {r["report_name"]: r["row_count"] for r in packs.run_management_report_pack(spark, sf001, out).collect()}
    assert len(mgmt) == 11
    for name, n in mgmt.items():
        assert n == getattr(R, f"run_{name}")(spark, sf001).count()
    assert_same_rows(current_table(spark, f"{out}/management_reports", "geographic_performance"), sf001,
                     C.GEOGRAPHIC_PERFORMANCE_SQL)


def test_publish_views_twice_gives_the_job_rows(spark, sf001):
    from tallyspark.plans import packs
    out = tempfile.mkdtemp(prefix="views-")
    packs.run_publish_views(spark, sf001, out)
    summary = {r["view_name"]: r["row_count"] for r in packs.run_publish_views(spark, sf001, out).collect()}
    for name, sql in (("customer_360", C.CUSTOMER_360_SQL), ("customer_activity", C.CUSTOMER_ACTIVITY_SQL),
                      ("customer_value_segment", C.CUSTOMER_VALUE_SEGMENT_SQL)):
        view = spark.newSession().table(f"v_{name}")
        assert summary[f"v_{name}"] == view.count()
        assert_same_rows(view, sf001, sql)


def test_load_account_txns_appends_each_run(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="loads-")
    assert_same_rows(J.run_load_account_txns(spark, odd_dir, out), odd_dir, J.LOAD_ACCOUNT_TXNS_SQL)
    assert_same_rows(J.run_load_account_txns(spark, odd_dir, out), odd_dir, J.LOAD_ACCOUNT_TXNS_SQL)
    _, once = duckdb_rows(odd_dir, J.LOAD_ACCOUNT_TXNS_SQL)
    assert J.loaded_transactions(spark, odd_dir, out).count() == 2 * len(once)
