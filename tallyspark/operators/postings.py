"""Analyses of current postings: the cleaned feed, transfers, statements, retention, restatements, outliers.

A posting is the latest delivery of its transaction_id. Postings look up their account by account_id
and a salt, so a busy account's postings spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import money, round_half_up, share_pct
from tallyspark.functions.time import month_text
from tallyspark.operators.rollups import credit_amount, debit_amount, distinct_accounts
from tallyspark.operators.upserts import latest_deliveries

SALTS = 16
LEG = ("transaction_id", "account_id", "customer_id", "transaction_type", "amount")


def _with_owner(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add customer_id and account_type of each posting's account, null if it is unknown."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    owners = distinct_accounts(accounts).select("account_id", "customer_id", "account_type", salts)
    salt = F.pmod(F.xxhash64("transaction_id"), F.lit(SALTS)).cast("int")
    return postings.withColumn("_salt", salt).join(owners, ["account_id", "_salt"], "left").drop("_salt")


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def curated_transactions(txns: DataFrame, accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """Each posting with its direction and code in standard form, the code's label, and the owner and
    type of its account. Directions and codes match whatever their case and surrounding spaces, but a
    code that matches exactly comes first. What matches nothing is null; no posting is left out."""
    return curated_deliveries(txns, accounts, codes).drop("received_time")


def curated_deliveries(txns: DataFrame, accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows of ``curated_transactions`` with the time at which each was received."""
    named = codes.groupBy("transaction_code").agg(F.min("label").alias("label"))
    exact = named.select(F.col("transaction_code").alias("_exact"), F.struct("transaction_code", "label").alias("_exact_code"))
    alike = named.groupBy(_plain("transaction_code").alias("_plain")).agg(
        F.min(F.struct("transaction_code", "label")).alias("_alike_code"))
    rows = _with_owner(latest_deliveries(txns), accounts)
    rows = rows.join(exact, F.col("transaction_code") == F.col("_exact"), "left").join(
        alike, _plain("transaction_code") == F.col("_plain"), "left")
    code, kind = F.coalesce("_exact_code", "_alike_code"), _plain("transaction_type")
    return rows.select(
        "transaction_id", "account_id", "customer_id", "account_type", "linked_transaction_id", "created_time",
        F.when(kind == "credit", "Credit").when(kind == "debit", "Debit").alias("transaction_type"),
        code["transaction_code"].alias("transaction_code"), code["label"].alias("label"), "amount", "channel", "received_time")


def match_transfers(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row for each two postings that are linked with each other, the earlier one first. Both
    legs have the same pair of ids, so grouping by it finds them without a join."""
    ids = F.array_sort(F.array("transaction_id", "linked_transaction_id"))
    linked = latest_deliveries(txns).where("linked_transaction_id is not null and linked_transaction_id != transaction_id")
    legs = _with_owner(linked, accounts).select(ids.alias("pair"), F.struct("created_time", *LEG).alias("leg"))
    pairs = legs.groupBy("pair").agg(F.min("leg").alias("first"), F.max("leg").alias("second"), F.count(F.lit(1)).alias("legs"))
    sides = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in LEG for side in ("first", "second")]
    return pairs.where("legs = 2").select(
        *sides, money(F.col("first.amount") - F.col("second.amount")).alias("amount_difference"))


def account_statements(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, credits, debits and closing balance of each account and month with postings,
    counted back from the account's balance today."""
    monthly = latest_deliveries(txns).groupBy("account_id", month_text("created_time").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.coalesce(F.sum(credit_amount()), F.lit(0)).alias("credits"),
        F.coalesce(F.sum(debit_amount()), F.lit(0)).alias("debits"))
    rows = monthly.join(distinct_accounts(accounts).select("account_id", "balance"), "account_id")
    later = Window.partitionBy("account_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("credits") - F.col("debits")
    closing = F.col("balance") - F.coalesce(F.sum(change).over(later), F.lit(0))
    return rows.withColumn("closing_balance", closing).select(
        "account_id", "month", "txn_count", money(F.col("closing_balance") - change).alias("opening_balance"),
        money("credits").alias("credits"), money("debits").alias("debits"), money("closing_balance").alias("closing_balance"))


def month_end_restatement(txns: DataFrame) -> DataFrame:
    """Count and value of each month's postings as known at its end and as known today."""
    deliveries = txns.select("transaction_id", "received_time", "created_time", "amount").dropDuplicates(
        ["transaction_id", "received_time"])
    replaced = F.lead("received_time").over(Window.partitionBy("transaction_id").orderBy("received_time"))
    close = F.add_months(F.trunc("created_time", "month"), 1).cast("timestamp_ntz")
    rows = deliveries.select(month_text("created_time").alias("month"), "amount", "received_time", replaced.alias("replaced"), close.alias("close"))
    reported = (F.col("received_time") < F.col("close")) & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("close")))
    final = F.col("replaced").isNull()
    value = lambda of: money(F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0)))
    totals = rows.groupBy("month").agg(
        F.count(F.when(reported, 1)).alias("reported_count"), value(reported).alias("reported_value"),
        F.count(F.when(final, 1)).alias("final_count"), value(final).alias("final_value"))
    return totals.select("*", (F.col("final_count") - F.col("reported_count")).alias("count_change"),
                         money(F.col("final_value") - F.col("reported_value")).alias("value_change"))


def cohort_retention(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of customers active in each month, by the month in which they opened their first account."""
    owned = distinct_accounts(accounts).select("account_id", "customer_id", "creation_date")
    cohorts = owned.groupBy("customer_id").agg(month_text(F.min("creation_date")).alias("cohort"))
    posted = txns.select("account_id", month_text("created_time").alias("month")).distinct()
    active = posted.join(owned, "account_id").select("customer_id", "month").distinct().join(cohorts, "customer_id").groupBy(
        "cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.join(posted.select("month").distinct(), F.col("month") >= F.col("cohort"))  # one row per two calendar months
    first = lambda month: F.to_date(F.concat(F.col(month), F.lit("-01")))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", F.months_between(first("month"), first("cohort")).cast("int").alias("months_since"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active_customers"),
        share_pct(F.coalesce("active", F.lit(0)), F.col("cohort_size"), precision=38).alias("retention_pct"))


def unusual_postings(txns: DataFrame, factor: int = 20) -> DataFrame:
    """Postings of more than ``factor`` times the typical (lower median) amount of their code.

    Amounts are counted by code and coarse size first. Only the size class that holds a code's
    median is looked at amount by amount, so that a code with many postings needs no large task."""
    postings = latest_deliveries(txns)
    coarse = F.floor(100 * F.signum("amount") * F.log1p(F.abs("amount"))).alias("coarse")
    amounts = postings.where("amount is not null").groupBy("transaction_code", coarse, "amount").agg(F.count(F.lit(1)).alias("n"))
    by_code = Window.partitionBy("transaction_code")
    classes = amounts.groupBy("transaction_code", "coarse").agg(F.sum("n").alias("n")).select(
        "transaction_code", "coarse", "n", F.sum("n").over(by_code.orderBy("coarse")).alias("upto"), F.sum("n").over(by_code).alias("total"))
    middle = classes.where("2 * upto >= total and 2 * (upto - n) < total").select(
        "transaction_code", "coarse", "total", (F.col("upto") - F.col("n")).alias("below"))
    reached = amounts.join(middle, ["transaction_code", "coarse"]).withColumn(
        "upto", F.col("below") + F.sum("n").over(by_code.orderBy("amount")))
    typical = reached.where("2 * upto >= total").groupBy("transaction_code").agg(F.min("amount").alias("typical_amount"))
    return postings.join(typical.where("typical_amount > 0"), "transaction_code").where(
        F.col("amount") > factor * F.col("typical_amount")).select(
        "transaction_id", "account_id", "created_time", "transaction_type", "transaction_code", "channel", "amount",
        "typical_amount", round_half_up(F.col("amount") / F.col("typical_amount")).alias("times_typical"))


# Reference SQL (DuckDB) over tables registered under their extract names.
_CURRENT = """latest AS (SELECT DISTINCT * FROM account_txns QUALIFY rank() OVER (PARTITION BY transaction_id ORDER BY received_time DESC) = 1),
owners AS (SELECT DISTINCT ON (account_id) * FROM bank_accounts)"""

CURATED_TRANSACTIONS_SQL = f"""
WITH {_CURRENT}, matched AS (
  SELECT l.*, coalesce((SELECT min(c.transaction_code) FROM txn_codes c WHERE c.transaction_code = l.transaction_code),
    (SELECT min(c.transaction_code) FROM txn_codes c WHERE lower(trim(c.transaction_code, ' ')) = lower(trim(l.transaction_code, ' ')))) AS code
  FROM latest l)
SELECT transaction_id, m.account_id, o.customer_id, o.account_type, linked_transaction_id, created_time,
  CASE lower(trim(transaction_type, ' ')) WHEN 'credit' THEN 'Credit' WHEN 'debit' THEN 'Debit' END AS transaction_type,
  code AS transaction_code, (SELECT min(label) FROM txn_codes c WHERE c.transaction_code = code) AS label, amount, channel
FROM matched m LEFT JOIN owners o ON m.account_id = o.account_id
"""

MATCH_TRANSFERS_SQL = f"""
WITH {_CURRENT}
SELECT a.transaction_id AS first_transaction_id, b.transaction_id AS second_transaction_id,
  a.account_id AS first_account_id, b.account_id AS second_account_id, x.customer_id AS first_customer_id, y.customer_id AS second_customer_id,
  a.transaction_type AS first_transaction_type, b.transaction_type AS second_transaction_type, a.amount AS first_amount, b.amount AS second_amount,
  a.amount - b.amount AS amount_difference
FROM latest a JOIN latest b ON a.linked_transaction_id = b.transaction_id AND b.linked_transaction_id = a.transaction_id
LEFT JOIN owners x ON a.account_id = x.account_id LEFT JOIN owners y ON b.account_id = y.account_id
WHERE (a.created_time, a.transaction_id) < (b.created_time, b.transaction_id)
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH {_CURRENT}, monthly AS (
  SELECT l.account_id, strftime(created_time, '%Y-%m') AS month, count(*) AS txn_count, any_value(o.balance) AS balance,
    coalesce(sum(amount) FILTER (WHERE transaction_type = 'Credit'), 0) AS credits,
    coalesce(sum(amount) FILTER (WHERE transaction_type = 'Debit'), 0) AS debits
  FROM latest l JOIN owners o ON l.account_id = o.account_id GROUP BY 1, 2)
SELECT account_id, month, txn_count,
  balance - (SELECT sum(credits - debits) FROM monthly n WHERE n.account_id = m.account_id AND n.month >= m.month) AS opening_balance,
  credits, debits,
  balance - coalesce((SELECT sum(credits - debits) FROM monthly n WHERE n.account_id = m.account_id AND n.month > m.month), 0) AS closing_balance
FROM monthly m
"""

MONTH_END_RESTATEMENT_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, received_time, created_time, amount, date_trunc('month', created_time) + INTERVAL 1 MONTH AS close FROM account_txns),
flags AS (SELECT *, NOT EXISTS (SELECT 1 FROM d e WHERE e.transaction_id = d.transaction_id AND e.received_time > d.received_time) AS final,
  received_time < close AND NOT EXISTS (SELECT 1 FROM d e WHERE e.transaction_id = d.transaction_id AND e.received_time > d.received_time
    AND e.received_time < d.close) AS reported FROM d)
SELECT strftime(created_time, '%Y-%m') AS month, count(*) FILTER (WHERE reported) AS reported_count,
  coalesce(sum(amount) FILTER (WHERE reported), 0) AS reported_value, count(*) FILTER (WHERE final) AS final_count,
  coalesce(sum(amount) FILTER (WHERE final), 0) AS final_value, final_count - reported_count AS count_change, final_value - reported_value AS value_change
FROM flags GROUP BY 1
"""

COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', min(creation_date)) AS cohort FROM bank_accounts GROUP BY 1),
m AS (SELECT DISTINCT date_trunc('month', created_time) AS month FROM account_txns),
a AS (SELECT DISTINCT b.customer_id, date_trunc('month', t.created_time) AS month FROM account_txns t JOIN bank_accounts b USING (account_id))
SELECT strftime(cohort, '%Y-%m') AS cohort, strftime(m.month, '%Y-%m') AS month, date_diff('month', c.cohort, m.month) AS months_since,
  count(*) AS cohort_size, count(a.customer_id) AS active_customers,
  CAST((20000 * count(a.customer_id) + count(*)) // (2 * count(*)) AS DECIMAL(20, 2)) / 100 AS retention_pct
FROM c JOIN m ON m.month >= c.cohort LEFT JOIN a ON a.customer_id = c.customer_id AND a.month = m.month GROUP BY c.cohort, m.month
"""

UNUSUAL_POSTINGS_SQL = f"""
WITH {_CURRENT}, typical AS (SELECT transaction_code, quantile_disc(amount, 0.5) AS typical_amount FROM latest WHERE amount IS NOT NULL GROUP BY 1)
SELECT transaction_id, account_id, created_time, transaction_type, transaction_code, channel, amount, typical_amount,
  CAST((CAST(amount * 100 AS HUGEINT) * 200 + CAST(typical_amount * 100 AS HUGEINT)) // (2 * CAST(typical_amount * 100 AS HUGEINT)) AS DECIMAL(30, 2)) / 100 AS times_typical
FROM latest JOIN typical USING (transaction_code) WHERE typical_amount > 0 AND amount > 20 * typical_amount
"""
