"""Posting-feed reports: monthly trend and cash-flow ratio, channel performance,
code breakdown and the catalogue's allowed channels.

Every report aggregates the feed first. Joins with accounts or the code
catalogue happen on already-reduced rows, so a hot account never sends its
postings through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import exact_mean, money, ratio, round_half_up, share_pct
from tallyspark.functions.time import month_text
from tallyspark.functions.reference_sql import mean_sql, ratio_sql
from tallyspark.operators.rollups import count_rows, credit_amount, debit_amount, distinct_accounts


def _monthly_flows(txns: DataFrame) -> DataFrame:
    return txns.groupBy(month_text("created_time").alias("month")).agg(
        count_rows(txns).alias("txn_count"),
        F.sum("amount").alias("txn_value"),
        F.sum(credit_amount()).alias("_credit"),
        F.sum(debit_amount()).alias("_debit"),
    )


def monthly_trend(txns: DataFrame) -> DataFrame:
    """Count, gross value, credit value and debit value per posting month; nothing rounded."""
    return _monthly_flows(txns).orderBy(F.asc_nulls_first("month")).select(
        "month",
        F.col("txn_count").cast("long"),
        money("txn_value").alias("txn_value"),
        money(F.coalesce("_credit", F.lit(0))).alias("credit_value"),
        money(F.coalesce("_debit", F.lit(0))).alias("debit_value"),
    )


def credit_debit_ratio(credit: F.Column, debit: F.Column) -> F.Column:
    """Credit over debit value, rounded to 2 places; NULL when debits total 0."""
    return round_half_up(ratio(credit, debit))


def monthly_credit_debit_ratio(txns: DataFrame) -> DataFrame:
    """Monthly credit and debit value and their ratio, a cash-flow balance check."""
    flows = _monthly_flows(txns).select(
        "month",
        F.coalesce("_credit", F.lit(0)).alias("_credit"),
        F.coalesce("_debit", F.lit(0)).alias("_debit"),
    )
    return flows.orderBy(F.asc_nulls_first("month")).select(
        "month",
        round_half_up("_credit").alias("credit_value"),
        round_half_up("_debit").alias("debit_value"),
        credit_debit_ratio(F.col("_credit"), F.col("_debit")).alias("credit_debit_ratio"),
    )


def _channel_account_totals(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (channel, owning customer): posting count, value and non-null amount count.

    Postings are first reduced to (account_id, channel); a hot account becomes a
    handful of rows before it meets the accounts table.
    """
    per_account = txns.groupBy("account_id", "channel").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_value"),
        F.count("amount").alias("_amounts"),
    )
    owners = distinct_accounts(accounts).select("account_id", "customer_id")
    return per_account.join(owners, "account_id", "inner")


def channel_performance(txns: DataFrame, accounts: DataFrame, count_unique=F.count_distinct) -> DataFrame:
    """Volume, value, distinct customers and mean value per posting channel. ``count_unique``
    makes the aggregate that counts customers, exact by default."""
    grouped = _channel_account_totals(txns, accounts).groupBy("channel").agg(
        F.sum("_n").alias("txn_count"),
        F.sum("_value").alias("_value"),
        count_unique("customer_id").alias("unique_customers"),
        F.sum("_amounts").alias("_amounts"),
    )
    return grouped.orderBy(F.desc_nulls_last("_value"), F.asc_nulls_first("channel")).select(
        "channel",
        F.col("txn_count").cast("long"),
        money("_value").alias("txn_value"),
        F.col("unique_customers").cast("long"),
        round_half_up(exact_mean(F.col("_value"), F.col("_amounts"))).alias("avg_txn_value"),
    )


def transaction_code_breakdown(txns: DataFrame, codes: DataFrame) -> DataFrame:
    """Volume, value and share of all postings per code label and posted direction.

    Postings are reduced to (code, direction) before the catalogue lookup; the
    share divides by every posting, matched or not.
    """
    per_code = txns.groupBy("transaction_code", "transaction_type").agg(
        count_rows(txns).alias("_n"), F.sum("amount").alias("_value"))
    total = F.broadcast(per_code.agg(F.sum("_n").alias("_all")))
    labelled = per_code.join(codes.select("transaction_code", "label"), "transaction_code", "inner")
    grouped = labelled.groupBy("label", "transaction_type").agg(
        F.sum("_n").alias("txn_count"), F.sum("_value").alias("_value"))
    return grouped.crossJoin(total).orderBy(
        F.desc_nulls_last("_value"), F.asc_nulls_first("label"), F.asc_nulls_first("transaction_type")
    ).select(
        "label",
        "transaction_type",
        F.col("txn_count").cast("long"),
        money("_value").alias("txn_value"),
        share_pct(F.col("txn_count"), F.col("_all")).alias("pct_of_total_txns"),
    )


def txn_code_channels(codes: DataFrame) -> DataFrame:
    """One row per (code, allowed channel) from the catalogue's comma-separated lists.

    Items are trimmed, empty items dropped and repeats collapsed to their first
    position. A code with no list keeps one row with NULL channel and position.
    """
    items = codes.select(
        "transaction_code", "label", "account_type", "transaction_type",
        F.posexplode_outer(F.split(F.col("channel"), ",")).alias("position", "_item"),
    ).withColumn("channel", F.trim(F.col("_item")))
    kept = items.filter(F.col("channel").isNotNull() & (F.col("channel") != ""))
    firsts = kept.groupBy("transaction_code", "channel").agg(
        F.min("position").alias("position"),
        F.first("label").alias("label"),
        F.first("account_type").alias("account_type"),
        F.first("transaction_type").alias("transaction_type"),
    )
    listless = codes.join(kept.select("transaction_code").distinct(), "transaction_code", "left_anti").select(
        "transaction_code", F.lit(None).cast("string").alias("channel"), F.lit(None).cast("int").alias("position"),
        "label", "account_type", "transaction_type")
    cols = ["transaction_code", "channel", F.col("position").cast("int").alias("position"),
            "label", "account_type", "transaction_type"]
    return firsts.select(*cols).unionByName(listless.select(*cols))


# Reference SQL (DuckDB) over tables registered under their extract names.
MONTHLY_TREND_SQL = """
SELECT strftime(created_time, '%Y-%m') AS month, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS txn_value,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'Credit' THEN amount END), 0) AS DECIMAL(38,2)) AS credit_value,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'Debit' THEN amount END), 0) AS DECIMAL(38,2)) AS debit_value
FROM account_txns GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_CREDIT_DEBIT_RATIO_SQL = f"""
WITH m AS (
  SELECT strftime(created_time, '%Y-%m') AS month,
         coalesce(sum(CASE WHEN transaction_type = 'Credit' THEN amount END), 0) AS cr,
         coalesce(sum(CASE WHEN transaction_type = 'Debit' THEN amount END), 0) AS db
  FROM account_txns GROUP BY 1)
SELECT month, round(cr, 2) AS credit_value, round(db, 2) AS debit_value,
       {ratio_sql('cr', 'db')} AS credit_debit_ratio
FROM m ORDER BY month NULLS FIRST
"""

CHANNEL_PERFORMANCE_SQL = f"""
WITH acct AS (SELECT DISTINCT account_id, customer_id FROM bank_accounts)
SELECT t.channel, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS txn_value,
       count(DISTINCT a.customer_id) AS unique_customers,
       {mean_sql('sum(t.amount)', 'count(t.amount)')} AS avg_txn_value
FROM account_txns t JOIN acct a USING (account_id)
GROUP BY t.channel
ORDER BY sum(t.amount) DESC NULLS LAST, t.channel NULLS FIRST
"""

TRANSACTION_CODE_BREAKDOWN_SQL = f"""
WITH total AS (SELECT count(*) AS n FROM account_txns)
SELECT c.label, t.transaction_type, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS txn_value,
       {ratio_sql('CAST(count(*) AS DECIMAL(38,2)) * 100', 'CAST(any_value(total.n) AS DECIMAL(38,2))')}
         AS pct_of_total_txns
FROM account_txns t JOIN txn_codes c USING (transaction_code) CROSS JOIN total
GROUP BY c.label, t.transaction_type
ORDER BY sum(t.amount) DESC NULLS LAST, c.label NULLS FIRST, t.transaction_type NULLS FIRST
"""

TXN_CODE_CHANNELS_SQL = """
WITH items AS (
  SELECT transaction_code, label, account_type, transaction_type,
         trim(unnest(string_split(channel, ','))) AS channel,
         generate_subscripts(string_split(channel, ','), 1) - 1 AS position
  FROM txn_codes WHERE channel IS NOT NULL),
kept AS (SELECT * FROM items WHERE channel <> ''),
firsts AS (
  SELECT transaction_code, channel, CAST(min(position) AS INTEGER) AS position,
         any_value(label) AS label, any_value(account_type) AS account_type,
         any_value(transaction_type) AS transaction_type
  FROM kept GROUP BY transaction_code, channel)
SELECT * FROM firsts
UNION ALL
SELECT transaction_code, NULL, NULL, label, account_type, transaction_type FROM txn_codes
WHERE transaction_code NOT IN (SELECT transaction_code FROM kept)
"""
