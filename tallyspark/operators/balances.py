"""Balances and loans over time, counted back from the accounts' balances today.

A posting is the latest delivery of its transaction_id. Postings are summed by account and day
before they meet their accounts, so a busy account is a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import money
from tallyspark.functions.ranking import with_tiles
from tallyspark.operators.customers import value_label
from tallyspark.operators.rollups import credit_amount, debit_amount, distinct_accounts
from tallyspark.operators.upserts import latest_deliveries

INSTALMENT_CODE = "LOAN_INSTAL"


def daily_balances(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Number of opened accounts and their total balance at the end of each day, by account type.

    Each account and each day's postings become changes on one or two days. A running sum over
    these gives all days, so no account is repeated for every day."""
    span = txns.agg(F.to_date(F.min("created_time")).alias("first"), F.to_date(F.max("created_time")).alias("last"))
    zero = F.lit(0).cast("decimal(18,2)")
    opened = distinct_accounts(accounts).select("account_id", "account_type", "creation_date", "balance").where("creation_date is not null")
    posted = latest_deliveries(txns).groupBy("account_id", F.to_date("created_time").alias("posted")).agg(
        (F.coalesce(F.sum(credit_amount()), zero) - F.coalesce(F.sum(debit_amount()), zero)).alias("net"))
    # A posting lowers the balance of all days before it, from the account's opening on.
    moved = posted.join(opened.where("balance is not null"), "account_id").where("creation_date < posted")
    change = lambda day, accounts, valued, amount: F.struct(
        F.col(day).alias("day"), F.lit(accounts).alias("accounts"), valued.alias("valued"), money(amount).alias("amount"))
    none = F.lit(0)
    changes = opened.select("account_type", change("creation_date", 1, F.col("balance").isNotNull().cast("int"), F.coalesce("balance", zero)).alias("c")).union(
        moved.select("account_type", F.explode(F.array(change("creation_date", 0, none, -F.col("net")), change("posted", 0, none, F.col("net"))))))
    daily = changes.select("account_type", "c.*").crossJoin(F.broadcast(span)).where("day <= last").groupBy(
        "account_type", F.greatest("day", "first").alias("day")).agg(*(F.sum(c).alias(c) for c in ("accounts", "valued", "amount")))
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    grid = daily.select("account_type").distinct().crossJoin(F.broadcast(days))  # one row for each day and type
    same = (grid["day"] == daily["day"]) & grid["account_type"].eqNullSafe(daily["account_type"])
    upto = Window.partitionBy(grid["account_type"]).orderBy(grid["day"]).rowsBetween(Window.unboundedPreceding, 0)
    so_far = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    rows = grid.join(daily, same, "left").select(
        grid["day"], grid["account_type"], so_far("accounts").cast("long").alias("num_accounts"),
        F.when(so_far("valued") > 0, money(so_far("amount"))).alias("total_balance"))
    return rows.where("num_accounts > 0")


def loan_arrears(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Instalments that fell due on each open loan in the months of the feed, against what was paid.

    Instalments are level payments at each month's end. All but the paid amount is null for loans
    without amount, rate or term."""
    paid = latest_deliveries(txns).where(F.col("transaction_code") == INSTALMENT_CODE).groupBy("account_id").agg(F.sum("amount").alias("paid"))
    month = lambda day: F.year(day) * 12 + F.month(day)
    feed = txns.agg(month(F.min("created_time")).alias("first"), month(F.max("created_time")).alias("last"))
    loans = distinct_accounts(accounts).where("account_type = 'Loan' and account_status = 'Active'")
    term, rate, amount = F.floor("term_months"), F.col("interest_rate").cast("double") / 1200, F.col("loan_amount").cast("double")
    known = amount.isNotNull() & rate.isNotNull() & (F.col("term_months") >= 1)
    level = F.when(rate == 0, amount / F.col("term_months")).otherwise(
        F.try_divide(amount * rate, 1 - F.pow(1 + rate, -F.col("term_months").cast("double"))))
    start = month("creation_date")
    due = F.greatest(F.least(term, F.col("last") - start) - F.greatest(F.lit(1), F.col("first") - start) + 1, F.lit(0))
    rows = loans.join(paid, "account_id", "left").crossJoin(F.broadcast(feed)).select(
        "account_id", "customer_id", F.when(known, level).alias("instalment"),
        F.when(known, F.coalesce(due, F.lit(0))).cast("long").alias("instalments_due"), money(F.coalesce("paid", F.lit(0))).alias("amount_paid"))
    return rows.withColumn("arrears", F.col("instalment") * F.col("instalments_due") - F.col("amount_paid").cast("double"))


def _quarter(day: str) -> Column:
    """Calendar quarters numbered without gaps."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarterly_changes(txns: DataFrame) -> DataFrame:
    """By how much each account's postings of a quarter changed its balance: (account_id, quarter, net)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return latest_deliveries(txns).groupBy("account_id", _quarter("created_time").alias("quarter")).agg(
        (F.coalesce(F.sum(credit_amount()), zero) - F.coalesce(F.sum(debit_amount()), zero)).alias("net"))


def quarter_end_balances(customers: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every customer's total balance at the end of each quarter that ``changes`` span, in a column named
    like '2024-Q1'. Accounts count from the quarter in which they were opened."""
    first, last = changes.agg(F.min("quarter"), F.max("quarter")).first()
    ends = {} if first is None else {q: f"{q // 4}-Q{q % 4 + 1}" for q in range(first, last + 1)}
    later = changes.groupBy("account_id").agg(
        F.max("quarter").alias("latest"), *(F.sum(F.when(F.col("quarter") > q, F.col("net"))).alias(name) for q, name in ends.items()))
    held = distinct_accounts(accounts).join(later, "account_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), *(F.sum(F.when(
            _quarter("creation_date") <= q, F.col("balance") - F.coalesce(name, F.lit(0)))).alias(name) for q, name in ends.items()))
    return customers.select("customer_id").distinct().join(held, "customer_id", "left").select(
        "customer_id", *(money(F.coalesce(name, F.lit(0))).alias(name) for name in ends.values()))


def segment_migration(balances: DataFrame) -> DataFrame:
    """Number of customers by value segment at one quarter's end and at the next, from stored
    ``quarter_end_balances``. The cut points of all quarters are searched for together."""
    quarters = balances.columns[1:]
    if len(quarters) < 2:
        return balances.sparkSession.createDataFrame([], MIGRATION_SCHEMA)
    ranked = with_tiles(balances, {q: f"{q} tile" for q in quarters}, "customer_id", 4)
    moves = F.array(*(F.struct(F.lit(now).alias("quarter"), value_label(f"{before} tile").alias("from_segment"), value_label(
        f"{now} tile").alias("to_segment")) for before, now in zip(quarters, quarters[1:])))
    return ranked.select(F.explode(moves).alias("move")).groupBy("move.quarter", "move.from_segment", "move.to_segment").agg(
        F.count(F.lit(1)).alias("num_customers"))


MIGRATION_SCHEMA = "quarter string, from_segment string, to_segment string, num_customers bigint"


# Reference SQL (DuckDB) over tables registered under their extract names.
_CURRENT = """latest AS (SELECT DISTINCT * FROM account_txns QUALIFY rank() OVER (PARTITION BY transaction_id ORDER BY received_time DESC) = 1),
owners AS (SELECT DISTINCT ON (account_id) * FROM bank_accounts)"""

DAILY_BALANCES_SQL = f"""
WITH {_CURRENT},
days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(created_time)), date_trunc('day', max(created_time)), INTERVAL 1 DAY)) AS DATE) AS day FROM account_txns),
held AS (SELECT d.day, o.account_type, count(*) AS num_accounts, sum(o.balance) AS balance FROM days d JOIN owners o ON o.creation_date <= d.day GROUP BY 1, 2),
net AS (SELECT account_id, CAST(created_time AS DATE) AS posted,
  sum(CASE transaction_type WHEN 'Credit' THEN amount WHEN 'Debit' THEN -amount END) AS net FROM latest GROUP BY 1, 2),
later AS (SELECT d.day, o.account_type, sum(n.net) AS net FROM net n JOIN owners o ON o.account_id = n.account_id AND o.balance IS NOT NULL
  JOIN days d ON d.day < n.posted AND o.creation_date <= d.day GROUP BY 1, 2)
SELECT h.day, h.account_type, h.num_accounts, h.balance - coalesce(l.net, 0) AS total_balance
FROM held h LEFT JOIN later l ON l.day = h.day AND l.account_type = h.account_type
"""

_LABEL = "CASE {} WHEN 1 THEN 'Low Value' WHEN 2 THEN 'Medium-Low Value' WHEN 3 THEN 'Medium-High Value' ELSE 'High Value' END"
SEGMENT_MIGRATION_SQL = f"""
WITH {_CURRENT},
quarters AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', min(created_time)), max(created_time), INTERVAL 3 MONTH)) AS TIMESTAMP) AS start FROM latest),
later AS (SELECT start, account_id, sum(CASE transaction_type WHEN 'Credit' THEN amount WHEN 'Debit' THEN -amount END) AS net
  FROM quarters JOIN latest ON created_time >= start + INTERVAL 3 MONTH GROUP BY 1, 2),
held AS (SELECT q.start, o.customer_id, sum(o.balance - coalesce(l.net, 0)) AS total
  FROM quarters q JOIN owners o ON o.creation_date < q.start + INTERVAL 3 MONTH
  LEFT JOIN later l ON l.start = q.start AND l.account_id = o.account_id GROUP BY 1, 2),
ranked AS (SELECT q.start, c.customer_id, ntile(4) OVER (PARTITION BY q.start ORDER BY coalesce(h.total, 0), c.customer_id) AS tile
  FROM quarters q CROSS JOIN (SELECT DISTINCT customer_id FROM customer_profiles) c
  LEFT JOIN held h ON h.start = q.start AND h.customer_id = c.customer_id)
SELECT year(b.start) || '-Q' || quarter(b.start) AS quarter, {_LABEL.format("a.tile")} AS from_segment, {_LABEL.format("b.tile")} AS to_segment,
       count(*) AS num_customers
FROM ranked a JOIN ranked b ON b.customer_id = a.customer_id AND b.start = a.start + INTERVAL 3 MONTH GROUP BY 1, 2, 3
"""
