"""Flat-ledger reports: extent, repeat keys, headline figures, monthly ratio and
branch, bank, payment-method, category, weekday and size-band breakdowns.

Every report is one grouped aggregate over the ledger, or over its rollup, which
has one row for each combination of values that the reports group by. Shares divide by a
one-row total that is broadcast, and group values are compared within the
small grouped result, never over ledger rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import exact_mean, money, ratio, round_half_up, share_pct
from tallyspark.functions.reference_sql import mean_sql, ratio_sql
from tallyspark.functions.time import month_text
from tallyspark.operators.rollups import CREDIT, DEBIT
from tallyspark.operators.transactions import credit_debit_ratio

LEDGER_COLUMNS = ("transaction_id", "customer_id", "account_number", "transaction_date", "transaction_type",
                  "amount", "category", "branch", "bank", "payment_method")
UNIFORMITY_DIMENSIONS = ("branch", "bank", "payment_method")
# Lower edges of the amount bands; each band includes its lower edge.
DEFAULT_SIZE_EDGES = (500, 2500, 5000)


def _is(kind: str) -> F.Column:
    return F.col("transaction_type") == F.lit(kind)


ROLLUP_DIMENSIONS = ("transaction_date", "transaction_type", "branch", "bank", "payment_method", "category")


def ledger_rollup(ledger: DataFrame, edges: tuple[int, ...] = DEFAULT_SIZE_EDGES) -> DataFrame:
    """Number of rows and their amount for each day, direction, branch, bank, method, category and size
    band. Its size is bounded by the number of days and groups, not by the ledger's rows."""
    return _weighted(ledger, edges).groupBy(*ROLLUP_DIMENSIONS, "_band").agg(F.sum("_rows").alias("_rows"), F.sum("amount").alias("amount"))


def _weighted(ledger: DataFrame, edges: tuple[int, ...] = DEFAULT_SIZE_EDGES) -> DataFrame:
    """A rollup as it is; a ledger with ``_rows`` = 1 and its size band."""
    return ledger if "_rows" in ledger.columns else ledger.withColumns({"_rows": F.lit(1), "_band": size_band(F.col("amount"), edges)})


def _count(condition: F.Column | None = None) -> F.Column:
    """Number of ledger rows, of those where ``condition`` holds if given."""
    rows = F.col("_rows") if condition is None else F.when(condition, F.col("_rows"))
    return F.coalesce(F.sum(rows), F.lit(0)).cast("long")


def ledger_scope(ledger: DataFrame) -> DataFrame:
    """Row count, first and last date and distinct branches, banks and payment methods."""
    return _weighted(ledger).agg(
        _count().alias("txn_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("branch").cast("long").alias("num_branches"),
        F.count_distinct("bank").cast("long").alias("num_banks"),
        F.count_distinct("payment_method").cast("long").alias("num_payment_methods"),
    )


def ledger_repeat_check(ledger: DataFrame) -> DataFrame:
    """For customer_id and account_number: rows, distinct keys and keys seen on more than one row."""
    keys = ledger.select(
        F.explode(F.array(
            F.struct(F.lit("customer_id").alias("key_name"), F.col("customer_id").cast("string").alias("key")),
            F.struct(F.lit("account_number").alias("key_name"), F.col("account_number").cast("string").alias("key")),
        )).alias("k")
    ).select("k.key_name", "k.key")
    per_key = keys.groupBy("key_name", "key").agg(F.count(F.lit(1)).alias("_rows"))
    summary = per_key.groupBy("key_name").agg(
        F.sum("_rows").alias("num_rows"),
        F.count("key").alias("distinct_keys"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("_rows") > 1), True)).alias("repeated_keys"),
    )
    names = ledger.sparkSession.createDataFrame([("customer_id",), ("account_number",)], "key_name string")
    return names.join(summary, "key_name", "left").select(
        "key_name",
        F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
    )


def ledger_overview(ledger: DataFrame) -> DataFrame:
    """Totals, mean value, mean postings per month present, and credit and debit counts."""
    per_month = _weighted(ledger).groupBy(month_text("transaction_date").alias("month")).agg(
        _count().alias("_n"),
        F.sum("amount").alias("_value"),
        _count(_is(CREDIT)).alias("_credits"),
        _count(_is(DEBIT)).alias("_debits"),
    )
    totals = per_month.agg(
        F.sum("_n").alias("txn_count"),
        F.sum("_value").alias("_value"),
        F.count("month").alias("_months"),
        F.sum("_credits").alias("credit_count"),
        F.sum("_debits").alias("debit_count"),
    )
    return totals.select(
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        money("_value").alias("txn_value"),
        round_half_up(exact_mean(F.col("_value"), F.col("txn_count"))).alias("avg_txn_value"),
        round_half_up(exact_mean(F.col("txn_count"), F.col("_months"), scale=0)).alias("avg_monthly_txns"),
        F.coalesce("credit_count", F.lit(0)).cast("long").alias("credit_count"),
        F.coalesce("debit_count", F.lit(0)).cast("long").alias("debit_count"),
    )


def ledger_monthly_ratio(ledger: DataFrame) -> DataFrame:
    """Monthly credit and debit counts and values and their value ratio."""
    grouped = _weighted(ledger).groupBy(month_text("transaction_date").alias("month")).agg(
        _count(_is(CREDIT)).alias("credit_count"),
        _count(_is(DEBIT)).alias("debit_count"),
        F.coalesce(F.sum(F.when(_is(CREDIT), F.col("amount"))), F.lit(0)).alias("_credit"),
        F.coalesce(F.sum(F.when(_is(DEBIT), F.col("amount"))), F.lit(0)).alias("_debit"),
    )
    return monthly_ratio_columns(grouped.orderBy(F.asc_nulls_first("month")))


def monthly_ratio_columns(grouped: DataFrame) -> DataFrame:
    """Final columns of the monthly ratio from per-month counts and unrounded value sums."""
    return grouped.select(
        "month",
        F.col("credit_count").cast("long"),
        F.col("debit_count").cast("long"),
        money("_credit").alias("credit_value"),
        money("_debit").alias("debit_value"),
        credit_debit_ratio(F.col("_credit"), F.col("_debit")).alias("credit_debit_ratio"),
    )


def _totals_by(ledger: DataFrame, *keys: str) -> DataFrame:
    return _weighted(ledger).groupBy(*keys).agg(_count().alias("txn_count"), F.sum("amount").alias("_value"))


def ledger_branch_performance(ledger: DataFrame) -> DataFrame:
    """Count and value per branch as stored, by value descending."""
    return _totals_by(ledger, "branch").orderBy(F.desc_nulls_last("_value"), F.asc_nulls_first("branch")).select(
        "branch", F.col("txn_count").cast("long"), money("_value").alias("txn_value"))


def _grand_totals(ledger: DataFrame) -> DataFrame:
    return F.broadcast(_weighted(ledger).agg(_count().alias("_all_n"), F.sum("amount").alias("_all_value")))


def ledger_bank_share(ledger: DataFrame) -> DataFrame:
    """Count, value and share of all rows per bank, by count descending."""
    grouped = _totals_by(ledger, "bank").crossJoin(_grand_totals(ledger))
    return grouped.orderBy(F.desc("txn_count"), F.asc_nulls_first("bank")).select(
        "bank", F.col("txn_count").cast("long"), money("_value").alias("txn_value"),
        share_pct(F.col("txn_count"), F.col("_all_n")).alias("pct_of_txns"))


def ledger_payment_mix(ledger: DataFrame) -> DataFrame:
    """Count, value and share of all value per payment method, by value descending."""
    grouped = _totals_by(ledger, "payment_method").crossJoin(_grand_totals(ledger))
    return grouped.orderBy(F.desc_nulls_last("_value"), F.asc_nulls_first("payment_method")).select(
        "payment_method", F.col("txn_count").cast("long"), money("_value").alias("txn_value"),
        share_pct(F.col("_value"), F.col("_all_value")).alias("pct_of_value"))


def ledger_category_value(ledger: DataFrame) -> DataFrame:
    """Count and value per (category, direction) with the category's value over both directions."""
    grouped = _totals_by(ledger, "category", "transaction_type")
    # The window runs over the grouped result: a few rows per category.
    combined = grouped.withColumn("_category_value", F.sum("_value").over(Window.partitionBy("category")))
    return combined.orderBy(
        F.desc_nulls_last("_category_value"), F.asc_nulls_first("category"), F.asc_nulls_first("transaction_type")
    ).select(
        "category", "transaction_type", F.col("txn_count").cast("long"), money("_value").alias("txn_value"),
        money("_category_value").alias("category_value"))


def ledger_direction_conflicts(ledger: DataFrame) -> DataFrame:
    """Categories with at least one Credit and one Debit row, a data-quality flag."""
    grouped = _weighted(ledger).groupBy("category").agg(
        _count(_is(CREDIT)).alias("credit_count"),
        _count(_is(DEBIT)).alias("debit_count"),
    )
    conflicts = grouped.filter((F.col("credit_count") > 0) & (F.col("debit_count") > 0))
    return conflicts.orderBy(F.asc_nulls_first("category")).select(
        "category", F.col("credit_count").cast("long"), F.col("debit_count").cast("long"))


def ledger_weekday_activity(ledger: DataFrame) -> DataFrame:
    """Count and value per weekday, Monday = 1 to Sunday = 7."""
    grouped = _weighted(ledger).groupBy((F.weekday("transaction_date") + 1).alias("weekday_num")).agg(
        _count().alias("txn_count"), F.sum("amount").alias("_value"),
        F.min("transaction_date").alias("_a_date"))
    return grouped.filter(F.col("weekday_num").isNotNull()).orderBy("weekday_num").select(
        F.col("weekday_num").cast("int"), F.date_format("_a_date", "EEEE").alias("weekday"),
        F.col("txn_count").cast("long"), money("_value").alias("txn_value"))


def size_band(amount: F.Column, edges: tuple[int, ...]) -> F.Column:
    """Number of the lower edges that an amount has reached, its own edge included."""
    return reduce(lambda reached, edge: reached + (amount >= edge).cast("int"), edges, F.lit(0))


def ledger_size_bands(ledger: DataFrame, edges: tuple[int, ...] = DEFAULT_SIZE_EDGES) -> DataFrame:
    """Count, value and share of all value per amount band, in band order. A rollup has its bands already."""
    labels = [f"Under {edges[0]}", *(f"{low}-{high - 1}" for low, high in zip(edges, edges[1:])), f"{edges[-1]}+"]
    grouped = _weighted(ledger, edges).groupBy("_band").agg(_count().alias("txn_count"), F.sum("amount").alias("_value"))
    return grouped.filter(F.col("_band").isNotNull()).crossJoin(_grand_totals(ledger)).orderBy("_band").select(
        F.element_at(F.array(*map(F.lit, labels)), F.col("_band") + 1).alias("size_band"), "txn_count", money("_value").alias("txn_value"),
        share_pct(F.col("_value"), F.col("_all_value")).alias("pct_of_value"))


def ledger_largest_transactions(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k largest rows by amount, ties by transaction_id, all columns unchanged."""
    return ledger.select(*LEDGER_COLUMNS).orderBy(
        F.desc_nulls_last("amount"), F.asc_nulls_first("transaction_id")).limit(k)


def ledger_uniformity(ledger: DataFrame) -> DataFrame:
    """Smallest and largest group value, and their spread, per branch, bank and payment method."""
    pairs = ledger.select(
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
            for d in UNIFORMITY_DIMENSIONS
        ])).alias("p"), "amount",
    ).select("p.dimension", "p.value", "amount")
    groups = pairs.groupBy("dimension", "value").agg(F.sum("amount").alias("_value"))
    summary = groups.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("num_groups"), F.min("_value").alias("_min"), F.max("_value").alias("_max"))
    names = ledger.sparkSession.createDataFrame([(d,) for d in UNIFORMITY_DIMENSIONS], "dimension string")
    spread = ratio((F.col("_max") - F.col("_min")) * F.lit(100), F.when(F.col("_min") > 0, F.col("_min")))
    return names.join(summary, "dimension", "left").select(
        "dimension",
        F.coalesce("num_groups", F.lit(0)).cast("long").alias("num_groups"),
        money("_min").alias("min_value"),
        money("_max").alias("max_value"),
        round_half_up(spread).alias("spread_pct"),
    )


# Reference SQL (DuckDB) over the ledger registered as flat_ledger.
LEDGER_SCOPE_SQL = """
SELECT count(*) AS txn_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT branch) AS num_branches, count(DISTINCT bank) AS num_banks,
       count(DISTINCT payment_method) AS num_payment_methods
FROM flat_ledger
"""

LEDGER_REPEAT_CHECK_SQL = """
WITH k AS (
  SELECT 'customer_id' AS key_name, customer_id AS key FROM flat_ledger
  UNION ALL SELECT 'account_number', CAST(account_number AS VARCHAR) FROM flat_ledger),
per_key AS (SELECT key_name, key, count(*) AS n FROM k GROUP BY key_name, key)
SELECT key_name, sum(n) AS num_rows, count(key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys
FROM per_key GROUP BY key_name
"""

LEDGER_OVERVIEW_SQL = f"""
SELECT count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS txn_value,
       {mean_sql('sum(amount)', 'count(*)')} AS avg_txn_value,
       {mean_sql('count(*)', "count(DISTINCT strftime(transaction_date, '%Y-%m'))", 0, 2)} AS avg_monthly_txns,
       count(*) FILTER (WHERE transaction_type = 'Credit') AS credit_count,
       count(*) FILTER (WHERE transaction_type = 'Debit') AS debit_count
FROM flat_ledger
"""

LEDGER_MONTHLY_RATIO_SQL = f"""
WITH m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month,
         count(*) FILTER (WHERE transaction_type = 'Credit') AS credit_count,
         count(*) FILTER (WHERE transaction_type = 'Debit') AS debit_count,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Credit'), 0) AS cr,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Debit'), 0) AS db
  FROM flat_ledger GROUP BY 1)
SELECT month, credit_count, debit_count, CAST(cr AS DECIMAL(38,2)) AS credit_value,
       CAST(db AS DECIMAL(38,2)) AS debit_value, {ratio_sql('cr', 'db')} AS credit_debit_ratio
FROM m ORDER BY month NULLS FIRST
"""

LEDGER_BRANCH_PERFORMANCE_SQL = """
SELECT branch, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS txn_value
FROM flat_ledger GROUP BY branch ORDER BY sum(amount) DESC NULLS LAST, branch NULLS FIRST
"""

LEDGER_BANK_SHARE_SQL = f"""
WITH g AS (SELECT bank, count(*) AS n, sum(amount) AS v FROM flat_ledger GROUP BY bank),
t AS (SELECT sum(n) AS all_n FROM g)
SELECT bank, n AS txn_count, CAST(v AS DECIMAL(38,2)) AS txn_value,
       {ratio_sql('CAST(n AS DECIMAL(38,2)) * 100', 'CAST(all_n AS DECIMAL(38,2))')} AS pct_of_txns
FROM g CROSS JOIN t ORDER BY n DESC, bank NULLS FIRST
"""

LEDGER_PAYMENT_MIX_SQL = f"""
WITH g AS (SELECT payment_method, count(*) AS n, sum(amount) AS v FROM flat_ledger GROUP BY payment_method),
t AS (SELECT sum(v) AS all_v FROM g)
SELECT payment_method, n AS txn_count, CAST(v AS DECIMAL(38,2)) AS txn_value,
       {ratio_sql('v * 100', 'all_v')} AS pct_of_value
FROM g CROSS JOIN t ORDER BY v DESC NULLS LAST, payment_method NULLS FIRST
"""

LEDGER_CATEGORY_VALUE_SQL = """
WITH g AS (SELECT category, transaction_type, count(*) AS n, sum(amount) AS v
           FROM flat_ledger GROUP BY category, transaction_type)
SELECT category, transaction_type, n AS txn_count, CAST(v AS DECIMAL(38,2)) AS txn_value,
       CAST(sum(v) OVER (PARTITION BY category) AS DECIMAL(38,2)) AS category_value
FROM g ORDER BY category_value DESC NULLS LAST, category NULLS FIRST, transaction_type NULLS FIRST
"""

LEDGER_DIRECTION_CONFLICTS_SQL = """
SELECT category, count(*) FILTER (WHERE transaction_type = 'Credit') AS credit_count,
       count(*) FILTER (WHERE transaction_type = 'Debit') AS debit_count
FROM flat_ledger GROUP BY category
HAVING credit_count > 0 AND debit_count > 0
ORDER BY category NULLS FIRST
"""

LEDGER_WEEKDAY_ACTIVITY_SQL = """
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday_num, dayname(any_value(transaction_date)) AS weekday,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS txn_value
FROM flat_ledger WHERE transaction_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

LEDGER_SIZE_BANDS_SQL = f"""
WITH b AS (
  SELECT CASE WHEN amount < 500 THEN 0 WHEN amount < 2500 THEN 1 WHEN amount < 5000 THEN 2 ELSE 3 END AS o,
         amount FROM flat_ledger WHERE amount IS NOT NULL),
g AS (SELECT o, count(*) AS n, sum(amount) AS v FROM b GROUP BY o),
t AS (SELECT sum(amount) AS all_v FROM flat_ledger)
SELECT CASE o WHEN 0 THEN 'Under 500' WHEN 1 THEN '500-2499' WHEN 2 THEN '2500-4999' ELSE '5000+' END AS size_band,
       n AS txn_count, CAST(v AS DECIMAL(38,2)) AS txn_value, {ratio_sql('v * 100', 'all_v')} AS pct_of_value
FROM g CROSS JOIN t ORDER BY o
"""

LEDGER_LARGEST_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, account_number, transaction_date, transaction_type, amount,
       category, branch, bank, payment_method
FROM flat_ledger ORDER BY amount DESC NULLS LAST, transaction_id NULLS FIRST LIMIT 20
"""

LEDGER_UNIFORMITY_SQL = f"""
WITH g AS (
  SELECT 'branch' AS dimension, branch AS value, sum(amount) AS v FROM flat_ledger GROUP BY branch
  UNION ALL SELECT 'bank', bank, sum(amount) FROM flat_ledger GROUP BY bank
  UNION ALL SELECT 'payment_method', payment_method, sum(amount) FROM flat_ledger GROUP BY payment_method),
s AS (SELECT dimension, count(*) AS num_groups, min(v) AS mn, max(v) AS mx FROM g GROUP BY dimension)
SELECT dimension, num_groups, CAST(mn AS DECIMAL(38,2)) AS min_value, CAST(mx AS DECIMAL(38,2)) AS max_value,
       CASE WHEN mn > 0 THEN {ratio_sql('(mx - mn) * 100', 'mn')} END AS spread_pct
FROM s
"""


DRILLDOWN = ("month", "branch", "bank", "payment_method", "category")


def _levels() -> F.Column:
    """One struct for each subset of the dimensions: its name, and the dimensions outside it null."""
    subsets = [[d for i, d in enumerate(DRILLDOWN) if mask >> i & 1] for mask in range(1 << len(DRILLDOWN))]
    return F.explode(F.array(*(F.struct(F.lit(",".join(own)).alias("split_by"), *(
        (F.col(d) if d in own else F.lit(None).cast("string")).alias(d) for d in DRILLDOWN)) for own in subsets)))


def ledger_drilldown(ledger: DataFrame) -> DataFrame:
    """Figures for every combination of month, branch, bank, method and category, with all subtotals.

    The ledger is reduced to the finest cells once; all 32 levels follow from these. A customer who
    occurs in one cell only, as nearly all do, counts there and in all its subtotals. Only the cells
    of other customers are repeated for each level, to count these customers once."""
    value = lambda kind: F.sum(F.when(_is(kind), F.col("amount")))
    cells = ledger.withColumn("month", month_text("transaction_date")).groupBy(*DRILLDOWN, "customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("txn_value"), value(CREDIT).alias("credit_value"), value(DEBIT).alias("debit_value"))
    recurring = cells.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cells")).where("cells > 1 and customer_id is not null")
    marked = cells.join(recurring, "customer_id", "left")
    once = F.col("cells").isNull() & F.col("customer_id").isNotNull()
    sums = ("txn_count", "txn_value", "credit_value", "debit_value", "num_customers")
    finest = marked.groupBy(*DRILLDOWN).agg(*(F.sum(c).alias(c) for c in sums[:-1]), F.count(F.when(once, 1)).alias("num_customers"))
    levels = finest.select(_levels().alias("level"), *sums)
    repeated = marked.where("cells is not null").select(_levels().alias("level"), "customer_id").distinct().groupBy("level").agg(
        F.count(F.lit(1)).alias("num_customers"))
    empty = [F.lit(None).cast("decimal(18,2)")] * 3
    rows = levels.union(repeated.select("level", F.lit(0), *empty, "num_customers")).groupBy("level").agg(*(F.sum(c).alias(c) for c in sums))
    return rows.select("level.*", "txn_count", money("txn_value").alias("txn_value"), *(
        money(F.coalesce(c, F.lit(0))).alias(c) for c in ("credit_value", "debit_value")), "num_customers")


LEDGER_DRILLDOWN_SQL = """
WITH l AS (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM flat_ledger)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(branch) = 0 THEN 'branch' END,
    CASE WHEN grouping(bank) = 0 THEN 'bank' END, CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END) AS split_by,
  month, branch, bank, payment_method, category, count(*) AS txn_count, sum(amount) AS txn_value,
  coalesce(sum(amount) FILTER (WHERE transaction_type = 'Credit'), 0) AS credit_value,
  coalesce(sum(amount) FILTER (WHERE transaction_type = 'Debit'), 0) AS debit_value, count(DISTINCT customer_id) AS num_customers
FROM l GROUP BY CUBE (month, branch, bank, payment_method, category)
"""
