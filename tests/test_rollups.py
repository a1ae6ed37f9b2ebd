"""Reports and audits over a rollup of the postings equal those over the postings themselves."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import audits as Q
from tallyspark.operators import customers as C
from tallyspark.operators import transactions as T
from tallyspark.operators.rollups import rollup_by_account, rollup_by_month
from tallyspark.sources.tables import BankTables


def with_gaps(t: BankTables) -> BankTables:
    """Made-up gaps: every few postings lack a value or hold an unknown one, and some come twice."""
    columns = ("account_id", "created_time", "transaction_type", "transaction_code", "amount", "channel")
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(40))
    gaps = {c: F.when(part != i, F.col(c)) for i, c in enumerate(columns)}
    odd = {c: F.when(part == 10 + i, "?").otherwise(gaps[c]) for i, c in enumerate(columns) if c not in ("created_time", "amount")}
    return replace(t, txns=t.txns.withColumns(gaps | odd).union(t.txns.where(part == 20)))


@pytest.mark.parametrize("case", ["dirty", "gaps", "empty"])
def test_rollups_give_the_same_reports(spark, sf0001, odd_dir, case):
    t = BankTables.from_dir(spark, odd_dir if case == "dirty" else sf0001)
    t = with_gaps(t) if case == "gaps" else replace(t, txns=t.txns.where("false")) if case == "empty" else t
    by_account, by_month = rollup_by_account(t.txns), rollup_by_month(t.txns)
    reports = [
        lambda account, month: T.monthly_trend(month),
        lambda account, month: T.monthly_credit_debit_ratio(month),
        lambda account, month: T.transaction_code_breakdown(month, t.codes),
        lambda account, month: C.geographic_performance(t.customers, t.accounts, account),
        lambda account, month: C.customer_360(t.customers, t.accounts, account, "2025-01-01 00:00:00").orderBy("customer_id"),
        lambda account, month: C.latest_posting_time(account),
        lambda account, month: Q.integrity_audit(t.customers, t.accounts, t.codes, t.txns, account, month).orderBy("table_name", "rule"),
    ]
    for report in reports:
        found, wanted = report(by_account, by_month), report(t.txns, t.txns)
        assert found.dtypes == wanted.dtypes and found.collect() == wanted.collect()
