"""Shared building blocks: distinct accounts, rollups of postings, per-account posting totals, one location per customer.

Postings are reduced to account grain *before* they meet accounts. Partial
aggregation collapses a hot settlement account to one row per map task, so the
join that follows pairs one row per account on each side and no task receives
a hot key's postings.

A rollup sums up postings by some columns. Jobs with several reports store one and pass it on in place of
the postings, so that the feed isn't read for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.time import month_text

CREDIT = "Credit"
DEBIT = "Debit"


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account_id; rows equal in account_id are copies of each other."""
    return accounts.dropDuplicates(["account_id"])


def credit_amount(amount: str = "amount", kind: str = "transaction_type") -> F.Column:
    return F.when(F.col(kind) == F.lit(CREDIT), F.col(amount))


def debit_amount(amount: str = "amount", kind: str = "transaction_type") -> F.Column:
    return F.when(F.col(kind) == F.lit(DEBIT), F.col(amount))


def _rollup(txns: DataFrame, *keys: F.Column | str) -> DataFrame:
    """For each combination of ``keys``: the number of postings, their amount and latest time."""
    return txns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("amount"), F.max("created_time").alias("created_time"))


def rollup_by_account(txns: DataFrame) -> DataFrame:
    """Postings summed up by account and direction. Its size is bounded by the number of accounts."""
    return _rollup(txns, "account_id", "transaction_type")


def rollup_by_month(txns: DataFrame) -> DataFrame:
    """Postings summed up by month, direction, code and channel: few rows, however large the feed is."""
    return _rollup(txns, month_text("created_time").alias("month"), "transaction_type", "transaction_code", "channel")


def count_rows(rows: DataFrame, condition: F.Column | None = None) -> F.Column:
    """Number of ``rows``, of those where ``condition`` holds if given. A rollup counts the postings in it."""
    if "_rows" in rows.columns:
        return F.coalesce(F.sum("_rows" if condition is None else F.when(condition, F.col("_rows"))), F.lit(0))
    return F.count(F.lit(1) if condition is None else F.when(condition, True))


def account_posting_totals(txns: DataFrame) -> DataFrame:
    """Per account_id: posting count, gross value, credit and debit values, latest posting time."""
    return txns.groupBy("account_id").agg(
        count_rows(txns).alias("txn_count"),
        F.sum("amount").alias("txn_value"),
        F.sum(credit_amount()).alias("credits"),
        F.sum(debit_amount()).alias("debits"),
        F.max("created_time").alias("last_created_time"),
    )


def accounts_with_postings(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Distinct accounts with their posting totals (NULL totals for accounts that never post).

    Postings on unknown accounts fall away in the left join.
    """
    acct = distinct_accounts(accounts).select(
        "account_id", "customer_id", "account_type", "account_status", "balance", "creation_date")
    return acct.join(account_posting_totals(txns), "account_id", "left")


def customer_locations(customers: DataFrame) -> DataFrame:
    """One row per customer_id with city and state taken together from one of its rows,
    and the earliest birth date.

    When a customer's rows disagree, the row with the smallest (city, state), nulls
    last, is used, so reruns pick the same row.
    """
    pick = F.struct(
        F.col("city").isNull(), F.coalesce(F.col("city"), F.lit("")),
        F.col("state").isNull(), F.coalesce(F.col("state"), F.lit("")),
    )
    return customers.groupBy("customer_id").agg(
        F.min_by(F.struct("city", "state"), pick).alias("_loc"),
        F.min("birth_date").alias("birth_date"),
    ).select("customer_id", "_loc.city", "_loc.state", "birth_date")
