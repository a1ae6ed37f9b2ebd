"""Approximate reports for large feeds: sketch-based distinct counts and quantiles.

``approx_count_distinct`` is HyperLogLog++ with mergeable per-partition
sketches, so a distinct count needs no shuffle of the distinct values.
``percentile_approx`` keeps a bounded Greenwald-Khanna summary per partition;
with ``accuracy`` A its rank error is at most N / A, so A = 1000 keeps every
edge within 0.001 N of its exact rank, well inside a 0.01 N bound. Both replace
a global sort with one small aggregate that grows with neither the data nor
the skew of any key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import money
from tallyspark.functions.time import month_text
from tallyspark.operators.customers import VALUE_LABELS
from tallyspark.operators.rollups import customer_locations, distinct_accounts
from tallyspark.operators.transactions import channel_performance

# Relative standard deviation of the distinct-count sketch; 1% keeps counts well within 5%.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 1000


def customer_balances(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Total balance of every distinct customer, 0 for customers without accounts."""
    per_customer = distinct_accounts(accounts).groupBy("customer_id").agg(F.sum("balance").alias("_bal"))
    return customer_locations(customers).select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", money(F.coalesce("_bal", F.lit(0))).alias("total_balance"))


def approx_channel_unique_customers(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Channel performance with the distinct owning-customer count estimated by HyperLogLog."""
    estimated = channel_performance(txns, accounts, lambda customer: F.approx_count_distinct(customer, DISTINCT_RSD))
    return estimated.withColumn("unique_customers", F.col("unique_customers").cast("double"))


def approx_monthly_active_accounts(txns: DataFrame) -> DataFrame:
    """Estimated distinct posting accounts and exact posting count per month of created_time."""
    return txns.groupBy(month_text("created_time").alias("month")).agg(
        F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("active_accounts"),
        F.count(F.lit(1)).alias("txn_count"),
    ).orderBy(F.asc_nulls_first("month"))


def balance_quartile_edges(balances: DataFrame) -> DataFrame:
    """Three rows: the estimated total_balance at the quarter, half and three-quarter ranks."""
    edges = balances.agg(F.percentile_approx("total_balance", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_e"))
    return edges.select(F.posexplode("_e").alias("_i", "_edge")).select(
        (F.col("_i") + 1).cast("int").alias("quartile"), money("_edge").alias("edge"))


def approx_value_segments(balances: DataFrame) -> DataFrame:
    """Value label from the estimated quartile edges: a balance above k edges takes label k + 1.

    The three edges are one row, so they are broadcast to every task; no global
    ranking is needed and equal balances always get equal labels.
    """
    edges = balances.agg(F.percentile_approx("total_balance", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_e"))
    bal = F.col("total_balance")
    above = sum((bal > F.col("_e")[i]).cast("int") for i in range(3))
    label = F.element_at(F.array(*[F.lit(v) for v in VALUE_LABELS]), above + 1)
    return balances.crossJoin(F.broadcast(edges)).select("customer_id", "total_balance", label.alias("value_segment"))
