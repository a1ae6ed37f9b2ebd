"""Jobs that store their results: quarantine, integrity audit, current-state merge,
and the approximate reports.

Stored results go under ``out_dir``; when it is not given, under
``<spark.sql.warehouse.dir>/tallyspark``, in a folder for each ``data_dir``. Every stored job is safe to rerun: it
overwrites its own output, or (for the current-state table) writes a new
version that a rerun over the same input reproduces exactly.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import approx as X
from tallyspark.operators import audits as Q
from tallyspark.operators.upserts import merge_latest
from tallyspark.session import warehouse_root
from tallyspark.sources import keyed_table
from tallyspark.sources.tables import BankTables
from tallyspark.streaming.feeds import TXN_SCHEMA


def output_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """``out_dir``, or a folder of the warehouse that belongs to the extracts in ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return (out_dir or posixpath.join(warehouse_root(spark), "tallyspark", tag)).rstrip("/")


def store_split(rows: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Store ``rows`` once, in a ``status=accepted`` folder where ``reason`` is null and a
    ``status=rejected`` folder elsewhere."""
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    rows.withColumn("status", status).write.mode(mode).partitionBy("status").parquet(target)


def stored_split(spark: SparkSession, target: str, status: str, schema: str = TXN_SCHEMA) -> DataFrame:
    """The rows that ``store_split`` stored with one status; none if there is no such folder."""
    rows = spark.read.schema(f"{schema}, reason string, status string").parquet(target)
    return rows.where(F.col("status") == status).drop("status")


def run_quarantine_invalid_txns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the feed into accepted and rejected postings in one pass and return the rejected ones.

    The classified feed is written once, partitioned by ``status``: the
    ``status=accepted`` folder is the clean table and ``status=rejected`` the
    quarantine table, so the feed is read and joined a single time.
    """
    t = BankTables.from_dir(spark, data_dir)
    target = posixpath.join(output_root(spark, data_dir, out_dir), "txns_classified")
    store_split(Q.classify_postings(t.txns, t.accounts, t.codes), target)
    return quarantined_txns(spark, target)


def quarantined_txns(spark: SparkSession, classified_dir: str) -> DataFrame:
    return stored_split(spark, classified_dir, "rejected")


def accepted_txns(spark: SparkSession, classified_dir: str) -> DataFrame:
    return stored_split(spark, classified_dir, "accepted").drop("reason")


def run_integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the key, not-null, foreign-key and domain audits together and store the rows."""
    t = BankTables.from_dir(spark, data_dir)
    target = posixpath.join(output_root(spark, data_dir, out_dir), "integrity_audit")
    Q.integrity_audit(t.customers, t.accounts, t.codes, t.txns).coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_txn_upsert_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current-state transactions table as its next version."""
    t = BankTables.from_dir(spark, data_dir)
    table = posixpath.join(output_root(spark, data_dir, out_dir), "txns_current")
    return keyed_table.merge_version(spark, table, keyed_table.next_version(spark, table), t.txns, merge_latest)


LOAD_ACCOUNT_TXNS_SQL = """
SELECT * FROM account_txns
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND created_time IS NOT NULL
  AND transaction_type IS NOT NULL AND transaction_code IS NOT NULL AND amount IS NOT NULL
"""


# Approximate reports

def run_approx_channel_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables.from_dir(spark, data_dir)
    return X.approx_channel_unique_customers(t.txns, t.accounts)


def run_approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_monthly_active_accounts(BankTables.from_dir(spark, data_dir).txns)


def run_approx_balance_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables.from_dir(spark, data_dir)
    return X.balance_quartile_edges(X.customer_balances(t.customers, t.accounts))


def run_approx_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables.from_dir(spark, data_dir)
    return X.approx_value_segments(X.customer_balances(t.customers, t.accounts))


def run_load_account_txns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the feed to the transactions table as one new load, without de-duplication.

    Rows with a null required column go to quarantine with reason 'null_required';
    all others are appended as they stand. The load is written once, partitioned
    by ``load_id`` and ``status``, so the feed is read a single time: the
    transactions table is every ``status=accepted`` folder and the quarantine
    table every ``status=rejected`` folder. Earlier loads are left as they are.
    Returns the rows this load appended.
    """
    t = BankTables.from_dir(spark, data_dir)
    root = posixpath.join(output_root(spark, data_dir, out_dir), "txn_loads")
    load_id = uuid.uuid4().hex
    target = posixpath.join(root, f"load_id={load_id}")
    store_split(t.txns.select(*Q.TXN_COLUMNS, Q.null_required().alias("reason")), target, mode="error")
    return accepted_txns(spark, target)


def loaded_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row appended by every load so far."""
    root = posixpath.join(output_root(spark, data_dir, out_dir), "txn_loads")
    return accepted_txns(spark, root)
