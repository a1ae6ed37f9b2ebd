"""Readers for the five banking extracts stored as Parquet.

Each extract lives at ``<data_dir>/<name>.parquet``. Readers return lazy
DataFrames, so a later projection or filter is pushed into the Parquet scan.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_PROFILES = "customer_profiles"
BANK_ACCOUNTS = "bank_accounts"
TXN_CODES = "txn_codes"
ACCOUNT_TXNS = "account_txns"
FLAT_LEDGER = "flat_ledger"

BANK_TABLES = (CUSTOMER_PROFILES, BANK_ACCOUNTS, TXN_CODES, ACCOUNT_TXNS)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class BankTables:
    """The four relational extracts: customers, accounts, codes and the posting feed."""

    customers: DataFrame
    accounts: DataFrame
    codes: DataFrame
    txns: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "BankTables":
        return cls(
            customers=read_table(spark, data_dir, CUSTOMER_PROFILES),
            accounts=read_table(spark, data_dir, BANK_ACCOUNTS),
            codes=read_table(spark, data_dir, TXN_CODES),
            txns=read_table(spark, data_dir, ACCOUNT_TXNS),
        )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLAT_LEDGER)
