"""Warehouse jobs: typed loads with quarantine, tables laid out for access, and the nightly refresh.

Every job writes new tables and switches over when all are complete, so running it again, also after
a failure, gives the same tables, and queries that run meanwhile finish on the earlier ones.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.time import DEFAULT_AS_OF
from tallyspark.operators.audits import PRIMARY_KEYS, REQUIRED_COLUMNS, integrity_audit
from tallyspark.operators.postings import curated_transactions
from tallyspark.plans.jobs import output_root, store_split, stored_split
from tallyspark.plans.packs import (
    publish_customer_views, store, store_management_reports, store_profiles, store_rollups, store_segments)
from tallyspark.sources.csv_files import checked_csv_extract
from tallyspark.sources.keyed_table import exists
from tallyspark.sources.snapshots import new_snapshot
from tallyspark.sources.tables import BANK_ACCOUNTS, CUSTOMER_PROFILES, BankTables
from tallyspark.streaming.feeds import TXN_SCHEMA

CUSTOMER_SCHEMA = "customer_id string, national_id string, birth_date date, city string, state string"
ACCOUNT_SCHEMA = ("account_id string, customer_id string, account_type string, creation_date date, account_status string, "
                  "balance decimal(18,2), loan_amount decimal(18,2), term_months decimal(9,4), interest_rate decimal(9,4)")


def typed(rows: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema`` with its types."""
    return rows.select(*(F.col(name).cast(kind) for name, kind in (column.split(" ") for column in schema.split(", "))))


def classify_by_key(rows: DataFrame, key: str, required: tuple[str, ...]) -> DataFrame:
    """Distinct ``rows`` with ``reason``: 'null_required' if a ``required`` column is null, else
    'conflicting_key' if another distinct row has the same ``key``, else NULL. Rows with nulls count
    as conflicting neighbours. Rows without a key are spread by their content, not kept together."""
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns))
    same_key = F.count(F.lit(1)).over(Window.partitionBy(key, spread))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return rows.distinct().withColumn("_same_key", same_key).withColumn(
        "reason", F.when(any_null, "null_required").when(F.col("_same_key") > 1, "conflicting_key")).drop("_same_key")


def _load(spark: SparkSession, rows: DataFrame, name: str, schema: str, target: str) -> DataFrame:
    key = PRIMARY_KEYS[name]
    store_split(classify_by_key(typed(rows, schema), key, (key, *REQUIRED_COLUMNS[name])), target)
    return stored_split(spark, target, "accepted", schema).drop("reason")


def run_load_customer_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the customers that keep the key and not-null rules, quarantine the others with a
    reason, and return the accepted ones."""
    target = posixpath.join(output_root(spark, data_dir, out_dir), "loaded_customers")
    return _load(spark, BankTables.from_dir(spark, data_dir).customers, CUSTOMER_PROFILES, CUSTOMER_SCHEMA, target)


def run_load_bank_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the accounts that keep the key and not-null rules, quarantine the others with a
    reason, and return the accepted ones."""
    target = posixpath.join(output_root(spark, data_dir, out_dir), "loaded_accounts")
    return _load(spark, BankTables.from_dir(spark, data_dir).accounts, BANK_ACCOUNTS, ACCOUNT_SCHEMA, target)


def store_accounts(spark: SparkSession, accounts: DataFrame, path: str) -> DataFrame:
    """Store accounts in ranges of customer_id, so that file statistics find a customer's accounts."""
    order = ["customer_id", "account_id"]
    return store(spark, accounts.repartitionByRange(*order).sortWithinPartitions(*order), path)


def store_transactions(spark: SparkSession, txns: DataFrame, path: str) -> DataFrame:
    """Store postings by month, in ranges of account_id sorted by code. The ranges go on by code,
    time and id, so the postings of a busy account spread over several files."""
    order = ["posting_month", "account_id", "transaction_code", "created_time", "transaction_id"]
    monthly = txns.withColumn("posting_month", F.date_format("created_time", "yyyy-MM"))
    ranged = monthly.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.write.partitionBy("posting_month").parquet(path)
    return spark.read.schema(monthly.schema).parquet(path)


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame([(name, rows.count()) for name, rows in tables.items()], "table_name string, row_count bigint")


def run_table_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store accounts for access by customer and transactions by month, account and code."""
    t = BankTables.from_dir(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "layout")) as run:
        return _row_counts(spark, {
            "accounts": store_accounts(spark, t.accounts, posixpath.join(run, "accounts")),
            "transactions": store_transactions(spark, t.txns, posixpath.join(run, "transactions"))})


def run_curated_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned transactions table and return it."""
    t = BankTables.from_dir(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "curated_transactions")) as run:
        return store(spark, curated_transactions(t.txns, t.accounts, t.codes), run)


def store_warehouse(spark: SparkSession, t: BankTables, run: str) -> dict[str, DataFrame]:
    """Store four extracts as typed tables in the folder ``run``, every row as it stands."""
    return {
        "customers": store(spark, typed(t.customers, CUSTOMER_SCHEMA), posixpath.join(run, "customers")),
        "accounts": store_accounts(spark, typed(t.accounts, ACCOUNT_SCHEMA), posixpath.join(run, "accounts")),
        "transaction_codes": store(spark, t.codes, posixpath.join(run, "transaction_codes")),
        "transactions": store_transactions(spark, t.txns, posixpath.join(run, "transactions"))}


def _warehouse_root(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return posixpath.join(output_root(spark, data_dir, out_dir), "warehouse")


def run_build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store all four extracts as typed tables, every row as it stands, and publish the customer views.
    The customer tables are computed from the stored ones."""
    with new_snapshot(spark, _warehouse_root(spark, data_dir, out_dir)) as run:
        tables = store_warehouse(spark, BankTables.from_dir(spark, data_dir), run)
        counts = _row_counts(spark, tables)
        store_profiles(spark, BankTables(*tables.values()), run, as_of)
    publish_customer_views(spark, run)
    return counts


def run_nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the warehouse with its customer tables, segments, reports and audit; return the audit's rows.

    The extracts are read once, into the new tables; all else is computed from these. Postings are summed
    up once for profiles, reports and most of the audit. Everything becomes current together."""
    with new_snapshot(spark, _warehouse_root(spark, data_dir, out_dir)) as run:
        stored = BankTables(*store_warehouse(spark, BankTables.from_dir(spark, data_dir), run).values())
        by_account, by_month = store_rollups(spark, stored.txns, run)
        audit = integrity_audit(stored.customers, stored.accounts, stored.codes, stored.txns, by_account, by_month)
        audit = store(spark, audit.coalesce(1), posixpath.join(run, "integrity_audit"))
        profiles = store_profiles(spark, replace(stored, txns=by_account), run, as_of)
        store_segments(spark, profiles, run)
        store_management_reports(spark, stored, by_account, by_month, profiles["customer_360"], profiles["customer_activity"],
                                 posixpath.join(run, "reports"))
    publish_customer_views(spark, run)
    return audit


CODE_SCHEMA = "transaction_code string, label string, account_type string, transaction_type string, channel string"
#: Files of a folder of CSV extracts, in the order of the warehouse's tables, with names that each may have.
CSV_FILES = ((("customer_profiles.csv",), CUSTOMER_SCHEMA), (("bank_accounts.csv",), ACCOUNT_SCHEMA),
             (("transaction_codes.csv", "dim_transaction_codes.csv"), CODE_SCHEMA), (("account_transactions.csv",), TXN_SCHEMA))


def load_csv_folder(spark: SparkSession, csv_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the warehouse in ``out_dir`` from a folder of four CSV extracts and return view ``v_customer_360``.

    Rows with a value that doesn't fit its column's type, or with a wrong number of fields, go to the
    table ``quarantine`` with their reason and fields; all others are loaded as they stand. Tables and
    views change together at the end, so loading a folder again gives the same rows."""
    with new_snapshot(spark, posixpath.join(out_dir, "warehouse")) as run:
        tables, rejected = [], []
        for names, schema in CSV_FILES:
            path = next((p for p in (posixpath.join(csv_dir, name) for name in names) if exists(spark, p)), posixpath.join(csv_dir, names[0]))
            staged = posixpath.join(run, "_checked", names[0].removesuffix(".csv"))
            store_split(checked_csv_extract(spark, path, schema), staged)
            split = spark.read.schema(f"{schema}, reason string, written string, status string").parquet(staged)
            tables.append(split.where("status = 'accepted'").drop("reason", "written", "status"))
            rejected.append(split.where("status = 'rejected'").select(F.lit(names[0]).alias("file_name"), "reason", "written"))
        store(spark, reduce(DataFrame.union, rejected), posixpath.join(run, "quarantine"))
        stored = store_warehouse(spark, BankTables(*tables), run)
        store_profiles(spark, BankTables(*stored.values()), run, as_of)
    publish_customer_views(spark, run)
    return spark.table("v_customer_360")
