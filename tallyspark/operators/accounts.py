"""Account reports: balance distribution, account growth and the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyspark.functions.money import exact_mean, round_half_up
from tallyspark.functions.time import month_text
from tallyspark.functions.reference_sql import mean_sql
from tallyspark.operators.rollups import distinct_accounts


def balance_distribution(accounts: DataFrame) -> DataFrame:
    """Account count and balance total, mean, minimum and maximum by type and status as stored."""
    grouped = distinct_accounts(accounts).groupBy("account_type", "account_status").agg(
        F.count(F.lit(1)).alias("num_accounts"),
        F.sum("balance").alias("_total"),
        F.count("balance").alias("_with_balance"),
        F.min("balance").alias("_min"),
        F.max("balance").alias("_max"),
    )
    return grouped.orderBy(F.asc_nulls_first("account_type"), F.asc_nulls_first("account_status")).select(
        "account_type",
        "account_status",
        F.col("num_accounts").cast("long"),
        round_half_up("_total").alias("total_balance"),
        round_half_up(exact_mean(F.col("_total"), F.col("_with_balance"))).alias("avg_balance"),
        round_half_up("_min").alias("min_balance"),
        round_half_up("_max").alias("max_balance"),
    )


def account_growth(accounts: DataFrame) -> DataFrame:
    """Accounts opened per creation month and account type (not cumulative)."""
    grouped = distinct_accounts(accounts).groupBy(
        month_text("creation_date").alias("month"), "account_type"
    ).agg(F.count(F.lit(1)).alias("new_accounts"))
    return grouped.orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("account_type")).select(
        "month", "account_type", F.col("new_accounts").cast("long"))


def loan_portfolio(accounts: DataFrame) -> DataFrame:
    """One-row loan-book summary; with no loans, num_loans is 0 and the rest NULL.

    Rates and terms are read as decimal(9,4), the declared type, so their means
    are exact before rounding.
    """
    loans = distinct_accounts(accounts.filter(F.col("account_type") == "Loan"))
    rate = F.col("interest_rate").cast(DecimalType(9, 4))
    term = F.col("term_months").cast(DecimalType(9, 4))
    summary = loans.agg(
        F.count(F.lit(1)).alias("num_loans"),
        F.sum("loan_amount").alias("_book"),
        F.sum(rate).alias("_rate_sum"),
        F.count(rate).alias("_rate_n"),
        F.sum(term).alias("_term_sum"),
        F.count(term).alias("_term_n"),
        F.sum(F.when(F.col("account_status") == "Active", 1).otherwise(0)).alias("active_loans"),
        F.sum(F.when(F.col("account_status") == "Inactive", 1).otherwise(0)).alias("closed_loans"),
    )
    return summary.select(
        F.col("num_loans").cast("long"),
        round_half_up("_book").alias("total_loan_book"),
        round_half_up(exact_mean(F.col("_rate_sum"), F.col("_rate_n"), scale=4)).alias("avg_interest_rate"),
        round_half_up(exact_mean(F.col("_term_sum"), F.col("_term_n"), scale=4), 1).alias("avg_term_months"),
        F.col("active_loans").cast("long"),
        F.col("closed_loans").cast("long"),
    )


# Reference SQL (DuckDB) over tables registered under their extract names.
BALANCE_DISTRIBUTION_SQL = f"""
SELECT account_type, account_status, count(*) AS num_accounts,
       round(sum(balance), 2) AS total_balance,
       {mean_sql('sum(balance)', 'count(balance)')} AS avg_balance,
       round(min(balance), 2) AS min_balance, round(max(balance), 2) AS max_balance
FROM (SELECT DISTINCT * FROM bank_accounts)
GROUP BY account_type, account_status
ORDER BY account_type NULLS FIRST, account_status NULLS FIRST
"""

ACCOUNT_GROWTH_SQL = """
SELECT strftime(creation_date, '%Y-%m') AS month, account_type, count(*) AS new_accounts
FROM (SELECT DISTINCT * FROM bank_accounts)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

LOAN_PORTFOLIO_SQL = f"""
WITH loans AS (
  SELECT *, CAST(interest_rate AS DECIMAL(9,4)) AS rate, CAST(term_months AS DECIMAL(9,4)) AS term
  FROM (SELECT DISTINCT * FROM bank_accounts) WHERE account_type = 'Loan')
SELECT count(*) AS num_loans, round(sum(loan_amount), 2) AS total_loan_book,
       {mean_sql('sum(rate)', 'count(rate)', 4, 2)} AS avg_interest_rate,
       {mean_sql('sum(term)', 'count(term)', 4, 1)} AS avg_term_months,
       sum(CASE WHEN account_status = 'Active' THEN 1 ELSE 0 END) AS active_loans,
       sum(CASE WHEN account_status = 'Inactive' THEN 1 ELSE 0 END) AS closed_loans
FROM loans
"""
