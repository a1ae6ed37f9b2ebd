"""Report jobs over a folder of extracts.

Each job takes ``(spark, data_dir)`` plus optional parameters, reads the
extracts it needs and returns the report DataFrame. Nothing is collected; the
caller decides whether to show, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.time import DEFAULT_AS_OF
from tallyspark.operators import accounts as A
from tallyspark.operators import audits as Q
from tallyspark.operators import balances as B
from tallyspark.operators import customers as C
from tallyspark.operators import ledger as L
from tallyspark.operators import postings as N
from tallyspark.operators import transactions as T
from tallyspark.session import stored
from tallyspark.sources.tables import BankTables, read_ledger


def _tables(spark: SparkSession, data_dir: str) -> BankTables:
    return BankTables.from_dir(spark, data_dir)


def _c360(t: BankTables, as_of) -> DataFrame:
    return C.customer_360(t.customers, t.accounts, t.txns, as_of)


def _stored_c360(t: BankTables, as_of) -> DataFrame:
    """Profiles for reports with labels, which read them several times."""
    return stored(_c360(t, as_of))


# Customer analyses

def run_customer_360(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _c360(_tables(spark, data_dir), as_of)


def run_customer_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.customer_activity(_stored_c360(t, as_of), t.accounts, t.txns)


def run_customer_value_segment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.customer_value_segment(_stored_c360(_tables(spark, data_dir), as_of))


def run_strategic_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    c360 = _stored_c360(t, as_of)
    return C.strategic_segments(c360, C.customer_activity(c360, t.accounts, t.txns), C.customer_value_segment(c360))


def run_geographic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.geographic_performance(t.customers, t.accounts, t.txns)


def run_age_band_behavior(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.age_band_behavior(_c360(_tables(spark, data_dir), as_of))


def run_top_customers(spark: SparkSession, data_dir: str, k: int = 20, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    c360 = _stored_c360(t, as_of)
    return C.top_customers(c360, C.customer_activity(c360, t.accounts, t.txns), k)


def run_churn_candidates(spark: SparkSession, data_dir: str, k: int = 50, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    c360 = _stored_c360(t, as_of)
    return C.churn_candidates(c360, C.customer_activity(c360, t.accounts, t.txns), k)


def run_recency_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.recency_segments(_c360(t, as_of), t.txns)


def run_customer_tenure(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.customer_tenure(_c360(_tables(spark, data_dir), as_of), as_of)


# Feed and account reports

def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_trend(_tables(spark, data_dir).txns)


def run_monthly_credit_debit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_credit_debit_ratio(_tables(spark, data_dir).txns)


def run_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return T.channel_performance(t.txns, t.accounts)


def run_transaction_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return T.transaction_code_breakdown(t.txns, t.codes)


def run_txn_code_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.txn_code_channels(_tables(spark, data_dir).codes)


def run_balance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.balance_distribution(_tables(spark, data_dir).accounts)


def run_account_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_growth(_tables(spark, data_dir).accounts)


def run_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.loan_portfolio(_tables(spark, data_dir).accounts)


# Audits

def run_audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.audit_primary_keys(t.customers, t.accounts, t.codes, t.txns)


def run_audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.audit_not_null(t.customers, t.accounts, t.codes, t.txns)


def run_audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.audit_foreign_keys(t.customers, t.accounts, t.codes, t.txns)


def run_audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.audit_domains(t.accounts, t.codes, t.txns)


def run_audit_code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.audit_code_consistency(t.txns, t.codes, t.accounts)


def run_audit_transfer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.audit_transfer_links(_tables(spark, data_dir).txns)


# Current postings

def run_match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return N.match_transfers(t.txns, t.accounts)


def run_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return N.account_statements(t.txns, t.accounts)


def run_month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.month_end_restatement(_tables(spark, data_dir).txns)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return N.cohort_retention(t.txns, t.accounts)


def run_unusual_postings(spark: SparkSession, data_dir: str, factor: int = 20) -> DataFrame:
    return N.unusual_postings(_tables(spark, data_dir).txns, factor)


def run_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return B.daily_balances(t.txns, t.accounts)


def run_loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return B.loan_arrears(t.txns, t.accounts)


def run_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who moved between value segments from each quarter's end to the next."""
    t = _tables(spark, data_dir)
    changes = stored(B.quarterly_changes(t.txns))
    return B.segment_migration(stored(B.quarter_end_balances(t.customers, t.accounts, changes)))


# Flat ledger

def _ledger_job(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(read_ledger(spark, data_dir))
    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = report.__doc__
    return run


run_ledger_scope = _ledger_job(L.ledger_scope)
run_ledger_repeat_check = _ledger_job(L.ledger_repeat_check)
run_ledger_overview = _ledger_job(L.ledger_overview)
run_ledger_monthly_ratio = _ledger_job(L.ledger_monthly_ratio)
run_ledger_branch_performance = _ledger_job(L.ledger_branch_performance)
run_ledger_bank_share = _ledger_job(L.ledger_bank_share)
run_ledger_payment_mix = _ledger_job(L.ledger_payment_mix)
run_ledger_category_value = _ledger_job(L.ledger_category_value)
run_ledger_direction_conflicts = _ledger_job(L.ledger_direction_conflicts)
run_ledger_weekday_activity = _ledger_job(L.ledger_weekday_activity)
run_ledger_size_bands = _ledger_job(L.ledger_size_bands)
run_ledger_largest_transactions = _ledger_job(L.ledger_largest_transactions)
run_ledger_uniformity = _ledger_job(L.ledger_uniformity)
