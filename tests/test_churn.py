"""Churn predictions rank customers well, match the observed share, and know nothing of the future."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyspark.plans.packs import run_churn_prediction
from tallyspark.sources.snapshots import current_snapshot
from tests.oracle import duckdb_rows

CHURNED_SQL = """
WITH posted AS (SELECT customer_id, created_time FROM account_txns JOIN (SELECT DISTINCT ON (account_id) * FROM bank_accounts) USING (account_id))
SELECT customer_id, count(*) FILTER (created_time >= '2024-10-01' AND created_time < '2025-01-01') = 0 AS churned
FROM posted GROUP BY 1 HAVING min(created_time) < '2024-10-01'
"""


def ranked_right(rows) -> float:
    """Share of pairs of a churned and a remaining customer in which the churned one is more probable."""
    stopped = [r["churn_probability"] for r in rows if r["churned"]]
    stayed = [r["churn_probability"] for r in rows if not r["churned"]]
    return sum((a > b) + (a == b) / 2 for a in stopped for b in stayed) / (len(stopped) * len(stayed))


def test_churn_prediction(spark, sf001):
    out = tempfile.mkdtemp(prefix="churn-")
    rows = run_churn_prediction(spark, sf001, out).collect()
    assert {r["customer_id"]: r["churned"] for r in rows} == dict(duckdb_rows(sf001, CHURNED_SQL)[1])
    assert ranked_right(rows) >= 0.8
    share = sum(r["churned"] for r in rows) / len(rows)
    assert abs(sum(r["churn_probability"] for r in rows) / len(rows) - share) < 0.05
    model = PipelineModel.load(posixpath.join(current_snapshot(spark, posixpath.join(out, "churn")), "model"))
    assert len(model.stages) == 2


def test_later_postings_change_no_probability(spark, sf0001):
    past = tempfile.mkdtemp(prefix="past-")
    spark.read.parquet(posixpath.join(sf0001, "bank_accounts.parquet")).withColumn("balance", F.lit(0).cast("decimal(18,2)")).write.parquet(
        posixpath.join(past, "bank_accounts.parquet"))
    spark.read.parquet(posixpath.join(sf0001, "account_txns.parquet")).where("created_time < '2024-10-01'").write.parquet(
        posixpath.join(past, "account_txns.parquet"))
    for name in ("customer_profiles", "txn_codes"):
        spark.read.parquet(posixpath.join(sf0001, f"{name}.parquet")).write.parquet(posixpath.join(past, f"{name}.parquet"))
    known, full = (
        {r["customer_id"]: round(r["churn_probability"], 9) for r in run_churn_prediction(spark, folder, tempfile.mkdtemp()).collect()}
        for folder in (past, sf0001))
    assert known == full


def test_no_history(spark, sf0001):
    rows = run_churn_prediction(spark, sf0001, tempfile.mkdtemp(), "2024-01-03 00:00:00").collect()
    assert {r["churn_probability"] for r in rows} <= {0.5}
