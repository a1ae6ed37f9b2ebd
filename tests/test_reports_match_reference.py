"""Every report equals its DuckDB reference query on the clean and the dirty extracts."""

from __future__ import annotations

import pytest

from tallyspark.operators import accounts as A
from tallyspark.operators import audits as Q
from tallyspark.operators import balances as B
from tallyspark.operators import customers as C
from tallyspark.operators import ledger as L
from tallyspark.operators import transactions as T
from tallyspark.plans import reports as R
from tests.oracle import assert_same_rows

CASES = {
    "customer_360": (R.run_customer_360, C.CUSTOMER_360_SQL),
    "customer_activity": (R.run_customer_activity, C.CUSTOMER_ACTIVITY_SQL),
    "customer_value_segment": (R.run_customer_value_segment, C.CUSTOMER_VALUE_SEGMENT_SQL),
    "strategic_segments": (R.run_strategic_segments, C.STRATEGIC_SEGMENTS_SQL),
    "geographic_performance": (R.run_geographic_performance, C.GEOGRAPHIC_PERFORMANCE_SQL),
    "age_band_behavior": (R.run_age_band_behavior, C.AGE_BAND_BEHAVIOR_SQL),
    "top_customers": (R.run_top_customers, C.TOP_CUSTOMERS_SQL),
    "churn_candidates": (R.run_churn_candidates, C.CHURN_CANDIDATES_SQL),
    "monthly_trend": (R.run_monthly_trend, T.MONTHLY_TREND_SQL),
    "monthly_credit_debit_ratio": (R.run_monthly_credit_debit_ratio, T.MONTHLY_CREDIT_DEBIT_RATIO_SQL),
    "channel_performance": (R.run_channel_performance, T.CHANNEL_PERFORMANCE_SQL),
    "transaction_code_breakdown": (R.run_transaction_code_breakdown, T.TRANSACTION_CODE_BREAKDOWN_SQL),
    "txn_code_channels": (R.run_txn_code_channels, T.TXN_CODE_CHANNELS_SQL),
    "balance_distribution": (R.run_balance_distribution, A.BALANCE_DISTRIBUTION_SQL),
    "account_growth": (R.run_account_growth, A.ACCOUNT_GROWTH_SQL),
    "loan_portfolio": (R.run_loan_portfolio, A.LOAN_PORTFOLIO_SQL),
    "audit_primary_keys": (R.run_audit_primary_keys, Q.AUDIT_PRIMARY_KEYS_SQL),
    "audit_not_null": (R.run_audit_not_null, Q.AUDIT_NOT_NULL_SQL),
    "audit_foreign_keys": (R.run_audit_foreign_keys, Q.AUDIT_FOREIGN_KEYS_SQL),
    "audit_domains": (R.run_audit_domains, Q.AUDIT_DOMAINS_SQL),
    "audit_code_consistency": (R.run_audit_code_consistency, Q.AUDIT_CODE_CONSISTENCY_SQL),
    "audit_transfer_links": (R.run_audit_transfer_links, Q.AUDIT_TRANSFER_LINKS_SQL),
    "segment_migration": (R.run_segment_migration, B.SEGMENT_MIGRATION_SQL),
    "ledger_scope": (R.run_ledger_scope, L.LEDGER_SCOPE_SQL),
    "ledger_repeat_check": (R.run_ledger_repeat_check, L.LEDGER_REPEAT_CHECK_SQL),
    "ledger_overview": (R.run_ledger_overview, L.LEDGER_OVERVIEW_SQL),
    "ledger_monthly_ratio": (R.run_ledger_monthly_ratio, L.LEDGER_MONTHLY_RATIO_SQL),
    "ledger_branch_performance": (R.run_ledger_branch_performance, L.LEDGER_BRANCH_PERFORMANCE_SQL),
    "ledger_bank_share": (R.run_ledger_bank_share, L.LEDGER_BANK_SHARE_SQL),
    "ledger_payment_mix": (R.run_ledger_payment_mix, L.LEDGER_PAYMENT_MIX_SQL),
    "ledger_category_value": (R.run_ledger_category_value, L.LEDGER_CATEGORY_VALUE_SQL),
    "ledger_direction_conflicts": (R.run_ledger_direction_conflicts, L.LEDGER_DIRECTION_CONFLICTS_SQL),
    "ledger_weekday_activity": (R.run_ledger_weekday_activity, L.LEDGER_WEEKDAY_ACTIVITY_SQL),
    "ledger_size_bands": (R.run_ledger_size_bands, L.LEDGER_SIZE_BANDS_SQL),
    "ledger_largest_transactions": (R.run_ledger_largest_transactions, L.LEDGER_LARGEST_TRANSACTIONS_SQL),
    "ledger_uniformity": (R.run_ledger_uniformity, L.LEDGER_UNIFORMITY_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {
    "geographic_performance", "age_band_behavior", "top_customers", "churn_candidates", "monthly_trend",
    "monthly_credit_debit_ratio", "channel_performance", "transaction_code_breakdown", "balance_distribution",
    "account_growth", "ledger_monthly_ratio", "ledger_branch_performance", "ledger_bank_share",
    "ledger_payment_mix", "ledger_category_value", "ledger_direction_conflicts", "ledger_weekday_activity",
    "ledger_size_bands", "ledger_largest_transactions",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_dirty_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ordered=name in ORDERED)
