"""Customer analyses: profiles, engagement and value segments, campaign segments,
state and age-band reports, top customers and churn candidates.

``customer_360`` is the base of most of them. Callers that run several of these
analyses should build it once, store it and pass it in, so the posting feed is
scanned once: activity and value labels read the profiles several times to find quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import exact_mean, money, round_half_up
from tallyspark.functions.ranking import with_tiles
from tallyspark.functions.reference_sql import mean_sql
from tallyspark.functions.time import as_of_literal, whole_days_between, whole_years_between
from tallyspark.operators.rollups import accounts_with_postings, customer_locations

ACTIVITY_LABELS = ("Never Active", "Inactive", "Dormant", "Low Engagement", "Moderate Engagement", "Active")
# Balance quartiles 1..4, lowest first.
VALUE_LABELS = ("Low Value", "Medium-Low Value", "Medium-High Value", "High Value")
STRATEGIC_LABELS = ("Win-Back Priority", "VIP / Retain", "Cross-Sell Opportunity",
                    "Re-engagement Campaign", "Standard")


def customer_360(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                 as_of=None) -> DataFrame:
    """One profile row per distinct customer, including customers without accounts.

    Accounts and postings are reduced to customer grain before the join with
    customers, so no balance is repeated once per posting. Counts and sums are 0
    for customers with nothing to count; the two dates stay NULL.
    """
    per_account = accounts_with_postings(accounts, txns)
    per_customer = per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_accounts"),
        F.sum("balance").alias("total_balance"),
        F.min("creation_date").alias("first_account_date"),
        F.sum("txn_count").alias("lifetime_txn_count"),
        F.sum("credits").alias("lifetime_credits"),
        F.sum("debits").alias("lifetime_debits"),
        F.max("last_created_time").alias("last_transaction_date"),
    )
    profile = customer_locations(customers)
    zero = F.lit(0)
    return profile.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "city",
        "state",
        whole_years_between(F.col("birth_date"), as_of_literal(as_of)).alias("age"),
        F.coalesce("num_accounts", zero).cast("long").alias("num_accounts"),
        money(F.coalesce("total_balance", zero)).alias("total_balance"),
        "first_account_date",
        F.coalesce("lifetime_txn_count", zero).cast("long").alias("lifetime_txn_count"),
        money(F.coalesce("lifetime_credits", zero)).alias("lifetime_credits"),
        money(F.coalesce("lifetime_debits", zero)).alias("lifetime_debits"),
        F.col("last_transaction_date").cast("timestamp_ntz").alias("last_transaction_date"),
    )


def account_status_counts(accounts: DataFrame) -> DataFrame:
    """Per customer: distinct accounts whose status is exactly Active, and exactly Inactive."""
    acct = accounts.select("customer_id", "account_id", "account_status").dropDuplicates(["account_id"])
    return acct.groupBy("customer_id").agg(
        F.count(F.when(F.col("account_status") == "Active", True)).alias("active_accounts"),
        F.count(F.when(F.col("account_status") == "Inactive", True)).alias("inactive_accounts"),
    )


def latest_posting_time(txns: DataFrame) -> DataFrame:
    """One row: the latest created_time of the whole feed, orphans included."""
    return txns.agg(F.max("created_time").alias("_feed_latest"))


def customer_activity(c360: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Recency, frequency quartile, account status counts and engagement label.

    Quartiles rank *all* profiles by (lifetime_txn_count, customer_id); only then
    are customers without accounts dropped, so they still take the lowest ranks.
    """
    ranked = with_tiles(
        c360.select("customer_id", "num_accounts", "lifetime_txn_count", "last_transaction_date"),
        {"lifetime_txn_count": "freq_quartile"}, "customer_id", 4)
    held = ranked.filter(F.col("num_accounts") > 0)
    status = account_status_counts(accounts)
    latest = F.broadcast(latest_posting_time(txns))
    q = F.col("freq_quartile")
    segment = (
        F.when(F.col("last_transaction_date").isNull(), "Never Active")
        .when(F.col("active_accounts") == 0, "Inactive")
        .when((q == 1) & (F.col("inactive_accounts") > 0), "Dormant")
        .when(q == 1, "Low Engagement")
        .when(q.isin(2, 3), "Moderate Engagement")
        .otherwise("Active")
    )
    return held.join(status, "customer_id", "inner").crossJoin(latest).select(
        "customer_id",
        "last_transaction_date",
        whole_days_between(F.col("last_transaction_date"), F.col("_feed_latest")).alias("days_since_last_txn"),
        F.col("freq_quartile").cast("int").alias("freq_quartile"),
        F.col("active_accounts").cast("long").alias("active_accounts"),
        F.col("inactive_accounts").cast("long").alias("inactive_accounts"),
        segment.alias("activity_segment"),
    )


def customer_value_segment(c360: DataFrame) -> DataFrame:
    """Balance quartile label for every profile; equal balances may get different labels."""
    ranked = with_tiles(c360.select("customer_id", "total_balance"), {"total_balance": "_tile"}, "customer_id", 4)
    return ranked.select("customer_id", "total_balance", value_label("_tile").alias("value_segment"))


def value_label(tile: str) -> F.Column:
    """The value label of a balance quartile, 1 to 4."""
    return F.element_at(F.array(*[F.lit(v) for v in VALUE_LABELS]), F.col(tile))


def strategic_segments(c360: DataFrame, activity: DataFrame, value: DataFrame) -> DataFrame:
    """Campaign segment from the activity and value labels of each customer holding an account."""
    a, v = F.col("activity_segment"), F.col("value_segment")
    segment = (
        F.when((a == "Inactive") & v.isin("High Value", "Medium-High Value"), "Win-Back Priority")
        .when((a == "Active") & (v == "High Value"), "VIP / Retain")
        .when((a == "Active") & v.isin("Low Value", "Medium-Low Value"), "Cross-Sell Opportunity")
        .when(a.isin("Dormant", "Never Active"), "Re-engagement Campaign")
        .otherwise("Standard")
    )
    return (
        activity.select("customer_id", "activity_segment")
        .join(value.select("customer_id", "value_segment"), "customer_id")
        .join(c360.select("customer_id", "lifetime_txn_count"), "customer_id")
        .select("customer_id", "activity_segment", "value_segment", "lifetime_txn_count",
                segment.alias("strategic_segment"))
    )


def geographic_performance(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Customers, accounts, balances and posting turnover by state, for customers holding accounts.

    Posting totals stay NULL for a state whose accounts never post.
    """
    per_customer = accounts_with_postings(accounts, txns).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_accounts"),
        F.sum("balance").alias("total_balance"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("txn_value").alias("txn_value"),
    )
    states = customer_locations(customers).select("customer_id", "state")
    by_state = states.join(per_customer, "customer_id", "inner").groupBy("state").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("num_accounts").alias("num_accounts"),
        F.sum("total_balance").alias("_balance"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("txn_value").alias("_value"),
    )
    return by_state.orderBy(F.desc_nulls_last("_balance"), F.asc_nulls_first("state")).select(
        "state",
        F.col("num_customers").cast("long"),
        F.col("num_accounts").cast("long"),
        round_half_up("_balance").alias("total_balance"),
        F.col("txn_count").cast("long"),
        round_half_up("_value").alias("txn_value"),
    )


def age_band(age: F.Column) -> F.Column:
    """Six bands; NULL ages fall through to '65+'."""
    return (
        F.when(age < 25, "Under 25")
        .when(age.between(25, 34), "25-34")
        .when(age.between(35, 44), "35-44")
        .when(age.between(45, 54), "45-54")
        .when(age.between(55, 64), "55-64")
        .otherwise("65+")
    )


def age_band_behavior(c360: DataFrame) -> DataFrame:
    """Customer count, mean balance and mean posting count per age band, sorted by band text."""
    grouped = c360.groupBy(age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("total_balance").alias("_balance"),
        F.sum("lifetime_txn_count").alias("_txns"),
    )
    return grouped.orderBy("age_band").select(
        "age_band",
        F.col("num_customers").cast("long"),
        round_half_up(exact_mean(F.col("_balance"), F.col("num_customers")), 2).alias("avg_balance"),
        round_half_up(exact_mean(F.col("_txns"), F.col("num_customers"), scale=0), 1)
        .alias("avg_txn_count"),
    )


def top_customers(c360: DataFrame, activity: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with an account and the largest balances, ties by customer_id."""
    joined = c360.join(activity.select("customer_id", "activity_segment"), "customer_id")
    top = joined.orderBy(F.desc("total_balance"), F.asc("customer_id")).limit(k)
    return top.select(
        "customer_id", "city", "state", "num_accounts",
        round_half_up("total_balance").alias("total_balance"),
        "lifetime_txn_count", "activity_segment",
    )


def churn_candidates(c360: DataFrame, activity: DataFrame, k: int = 50) -> DataFrame:
    """The k largest balances among Inactive and Dormant customers, ties by customer_id."""
    at_risk = activity.filter(F.col("activity_segment").isin("Inactive", "Dormant")).select(
        "customer_id", "days_since_last_txn", "activity_segment")
    joined = c360.select("customer_id", "city", "state", "total_balance").join(at_risk, "customer_id")
    top = joined.orderBy(F.desc("total_balance"), F.asc("customer_id")).limit(k)
    return top.select(
        "customer_id", "city", "state",
        round_half_up("total_balance").alias("total_balance"),
        "days_since_last_txn", "activity_segment",
    )


# Recency bands in whole days since the last posting, measured to the latest
# posting of the feed: (label, inclusive upper bound); beyond the last bound is 'Lapsed'.
RECENCY_BANDS = (("Recent", 30), ("Cooling", 90), ("At Risk", 180))


def recency_segments(c360: DataFrame, txns: DataFrame, bands=RECENCY_BANDS) -> DataFrame:
    """Label each customer holding an account by days since their last posting.

    Customers who never posted are 'No Activity'; otherwise the first band whose
    bound covers the gap, else 'Lapsed'.
    """
    days = whole_days_between(F.col("last_transaction_date"), F.col("_feed_latest"))
    rows = c360.filter(F.col("num_accounts") > 0).crossJoin(F.broadcast(latest_posting_time(txns))).select(
        "customer_id", "last_transaction_date", days.alias("days_since_last_txn"))
    label = F.when(F.col("days_since_last_txn").isNull(), "No Activity")
    for name, bound in bands:
        label = label.when(F.col("days_since_last_txn") <= bound, name)
    return rows.withColumn("recency_segment", label.otherwise("Lapsed"))


def customer_tenure(c360: DataFrame, as_of=None) -> DataFrame:
    """Tenure of each customer since their first account opening, as of the reporting instant.

    tenure_days counts whole days; tenure_years is days / 365.25 truncated, the
    same year rule as age. Both are NULL for customers without accounts.
    """
    ref = as_of_literal(as_of)
    first = F.col("first_account_date")
    return c360.select(
        "customer_id", "first_account_date",
        whole_days_between(first, ref).alias("tenure_days"),
        whole_years_between(first, ref).alias("tenure_years"),
    )


# Reference SQL (DuckDB) over tables registered under their extract names, with
# as_of 2025-01-01 00:00:00. The location pick matches customer_locations.
_LOCATION_ORDER = ("struct_pack(a := city IS NULL, b := coalesce(city, ''), "
                   "c := state IS NULL, d := coalesce(state, ''))")

CUSTOMER_360_SQL = f"""
WITH acct AS (SELECT DISTINCT * FROM bank_accounts),
tx AS (
  SELECT account_id, count(*) AS n,
         sum(CASE WHEN transaction_type = 'Credit' THEN amount END) AS cr,
         sum(CASE WHEN transaction_type = 'Debit' THEN amount END) AS db,
         max(created_time) AS last_t
  FROM account_txns GROUP BY account_id),
per_cust AS (
  SELECT a.customer_id, count(*) AS num_accounts, sum(a.balance) AS bal, min(a.creation_date) AS first_d,
         sum(tx.n) AS n, sum(tx.cr) AS cr, sum(tx.db) AS db, max(tx.last_t) AS last_t
  FROM acct a LEFT JOIN tx USING (account_id) GROUP BY a.customer_id),
prof AS (
  SELECT customer_id, arg_min(struct_pack(city := city, state := state), {_LOCATION_ORDER}) AS loc,
         min(birth_date) AS birth
  FROM customer_profiles GROUP BY customer_id)
SELECT p.customer_id, p.loc.city AS city, p.loc.state AS state,
       CAST(trunc(date_diff('second', CAST(p.birth AS TIMESTAMP), TIMESTAMP '2025-01-01 00:00:00')
                  / 31557600.0) AS INTEGER) AS age,
       coalesce(c.num_accounts, 0) AS num_accounts,
       CAST(coalesce(c.bal, 0) AS DECIMAL(38,2)) AS total_balance,
       c.first_d AS first_account_date,
       coalesce(c.n, 0) AS lifetime_txn_count,
       CAST(coalesce(c.cr, 0) AS DECIMAL(38,2)) AS lifetime_credits,
       CAST(coalesce(c.db, 0) AS DECIMAL(38,2)) AS lifetime_debits,
       c.last_t AS last_transaction_date
FROM prof p LEFT JOIN per_cust c USING (customer_id)
"""

CUSTOMER_ACTIVITY_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
latest AS (SELECT max(created_time) AS m FROM account_txns),
ranked AS (SELECT *, ntile(4) OVER (ORDER BY lifetime_txn_count, customer_id) AS q FROM c360),
st AS (
  SELECT customer_id, count(*) FILTER (WHERE account_status = 'Active') AS act,
         count(*) FILTER (WHERE account_status = 'Inactive') AS inact
  FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY customer_id)
SELECT r.customer_id, r.last_transaction_date,
       date_diff('microsecond', r.last_transaction_date, latest.m) // 86400000000 AS days_since_last_txn,
       r.q AS freq_quartile, st.act AS active_accounts, st.inact AS inactive_accounts,
       CASE WHEN r.last_transaction_date IS NULL THEN 'Never Active'
            WHEN st.act = 0 THEN 'Inactive'
            WHEN r.q = 1 AND st.inact > 0 THEN 'Dormant'
            WHEN r.q = 1 THEN 'Low Engagement'
            WHEN r.q IN (2, 3) THEN 'Moderate Engagement'
            ELSE 'Active' END AS activity_segment
FROM ranked r JOIN st USING (customer_id) CROSS JOIN latest
WHERE r.num_accounts > 0
"""

CUSTOMER_VALUE_SEGMENT_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL})
SELECT customer_id, total_balance,
       CASE ntile(4) OVER (ORDER BY total_balance, customer_id)
            WHEN 1 THEN 'Low Value' WHEN 2 THEN 'Medium-Low Value'
            WHEN 3 THEN 'Medium-High Value' ELSE 'High Value' END AS value_segment
FROM c360
"""

STRATEGIC_SEGMENTS_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
act AS ({CUSTOMER_ACTIVITY_SQL}),
val AS ({CUSTOMER_VALUE_SEGMENT_SQL})
SELECT a.customer_id, a.activity_segment, v.value_segment, c.lifetime_txn_count,
       CASE WHEN a.activity_segment = 'Inactive' AND v.value_segment IN ('High Value', 'Medium-High Value')
              THEN 'Win-Back Priority'
            WHEN a.activity_segment = 'Active' AND v.value_segment = 'High Value' THEN 'VIP / Retain'
            WHEN a.activity_segment = 'Active' AND v.value_segment IN ('Low Value', 'Medium-Low Value')
              THEN 'Cross-Sell Opportunity'
            WHEN a.activity_segment IN ('Dormant', 'Never Active') THEN 'Re-engagement Campaign'
            ELSE 'Standard' END AS strategic_segment
FROM act a JOIN val v USING (customer_id) JOIN c360 c USING (customer_id)
"""

GEOGRAPHIC_PERFORMANCE_SQL = f"""
WITH acct AS (SELECT DISTINCT * FROM bank_accounts),
tx AS (SELECT account_id, count(*) AS n, sum(amount) AS v FROM account_txns GROUP BY account_id),
pc AS (
  SELECT a.customer_id, count(*) AS na, sum(a.balance) AS bal, sum(tx.n) AS n, sum(tx.v) AS v
  FROM acct a LEFT JOIN tx USING (account_id) GROUP BY a.customer_id),
prof AS (SELECT customer_id, arg_min(state, {_LOCATION_ORDER}) AS state FROM customer_profiles GROUP BY customer_id)
SELECT p.state, count(*) AS num_customers, sum(pc.na) AS num_accounts,
       round(sum(pc.bal), 2) AS total_balance, sum(pc.n) AS txn_count, round(sum(pc.v), 2) AS txn_value
FROM prof p JOIN pc USING (customer_id)
GROUP BY p.state
ORDER BY sum(pc.bal) DESC NULLS LAST, p.state NULLS FIRST
"""

AGE_BAND_BEHAVIOR_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
banded AS (
  SELECT CASE WHEN age < 25 THEN 'Under 25' WHEN age BETWEEN 25 AND 34 THEN '25-34'
              WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
              WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_band,
         total_balance, lifetime_txn_count
  FROM c360)
SELECT age_band, count(*) AS num_customers,
       {mean_sql('sum(total_balance)', 'count(*)')} AS avg_balance,
       {mean_sql('sum(lifetime_txn_count)', 'count(*)', 0, 1)} AS avg_txn_count
FROM banded GROUP BY age_band ORDER BY age_band
"""

TOP_CUSTOMERS_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
act AS ({CUSTOMER_ACTIVITY_SQL})
SELECT c.customer_id, c.city, c.state, c.num_accounts, round(c.total_balance, 2) AS total_balance,
       c.lifetime_txn_count, a.activity_segment
FROM c360 c JOIN act a USING (customer_id)
ORDER BY c.total_balance DESC, c.customer_id
LIMIT 20
"""

CHURN_CANDIDATES_SQL = f"""
WITH c360 AS ({CUSTOMER_360_SQL}),
act AS ({CUSTOMER_ACTIVITY_SQL})
SELECT c.customer_id, c.city, c.state, round(c.total_balance, 2) AS total_balance,
       a.days_since_last_txn, a.activity_segment
FROM c360 c JOIN act a USING (customer_id)
WHERE a.activity_segment IN ('Inactive', 'Dormant')
ORDER BY c.total_balance DESC, c.customer_id
LIMIT 50
"""
