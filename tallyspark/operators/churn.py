"""Churn prediction: how likely each customer is to stop posting in the next three months.

A logistic regression learns from two earlier quarters how often customers with a given posting
behaviour stopped, and scores behaviour as it was known at the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.time import SECONDS_PER_DAY
from tallyspark.operators.rollups import distinct_accounts

PERIODS = 3  # the cutoff itself, and two earlier ones to learn from
FEATURES = ["last_month", "last_quarter", "all_time", "capped", "silence"]


def _months_before(cutoff: str, months: int) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{dt.datetime.fromisoformat(cutoff)}' - INTERVAL {months} MONTH")


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / SECONDS_PER_DAY


def posting_history(accounts: DataFrame, txns: DataFrame, cutoff: str) -> DataFrame:
    """One row per customer and period, for those who posted before it: how they posted until then, and
    whether they stopped. Period 0 begins at ``cutoff``, each other one three months before the last.

    Behaviour counts deliveries received before the cutoff only. Postings are summed by account first, so a
    busy account is one row per task."""
    end = _months_before(cutoff, 0)
    at = [_months_before(cutoff, 3 * period) for period in range(PERIODS)]
    created, known = F.col("created_time"), F.col("received_time") < end
    count = lambda condition: F.count(F.when(condition, True))
    sums, latest = {}, {}
    for i, start in enumerate(at):
        before = known & (created < start)
        seen = F.lit(True) if i == 0 else known  # what happened after the cutoff is the outcome, not behaviour
        sums |= {
            f"posted_{i}": count(created < start), f"before_{i}": count(before),
            f"month_{i}": count(before & (created >= start - F.expr("INTERVAL 30 DAY"))),
            f"quarter_{i}": count(before & (created >= start - F.expr("INTERVAL 90 DAY"))),
            f"after_{i}": count(seen & (created >= start) & (created < start + F.expr("INTERVAL 3 MONTH")))}
        latest[f"last_{i}"] = F.max(F.when(before, created))
    per_account = txns.groupBy("account_id").agg(*(c.alias(n) for n, c in (sums | latest).items()))
    owners = distinct_accounts(accounts).select("account_id", "customer_id")
    per_customer = owners.join(per_account, "account_id").groupBy("customer_id").agg(
        *(F.sum(n).alias(n) for n in sums), *(F.max(n).alias(n) for n in latest))
    feed = txns.where(known & (created < end)).agg(F.min("created_time").alias("feed_start"))
    periods = F.array(*(F.struct(
        F.lit(i).alias("period"), start.alias("start"), *(F.col(f"{n}_{i}").alias(n) for n in (
            "posted", "before", "month", "quarter", "after", "last"))) for i, start in enumerate(at)))
    rows = per_customer.select("customer_id", F.explode(periods).alias("p")).select("customer_id", "p.*").where("posted > 0")
    observed = F.greatest(_days(F.col("feed_start"), F.col("start")), F.lit(1.0))
    silence = F.coalesce(_days(F.col("last"), F.col("start")), observed, F.lit(0.0))
    return rows.crossJoin(F.broadcast(feed)).select(
        "customer_id", "period", (F.col("after") == 0).alias("churned"),
        F.log1p("month").alias("last_month"), F.log1p("quarter").alias("last_quarter"),
        F.log1p(F.coalesce(F.col("before") * 90 / observed, F.lit(0.0))).alias("all_time"),
        F.least(F.col("quarter"), F.lit(50)).cast("double").alias("capped"), F.log1p(silence).alias("silence"))


def train_churn_model(history: DataFrame) -> PipelineModel | None:
    """A model of ``churned`` from the earlier periods of a stored ``posting_history``; None without any."""
    known = history.where("period > 0").withColumn("label", F.col("churned").cast("double"))
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-3, maxIter=50)]).fit(known)


def churn_probabilities(history: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every customer of period 0 with their probability to stop, 0.5 without a model, and whether they did."""
    rows = history.where("period = 0")
    scored = rows.withColumn("churn_probability", F.lit(0.5)) if model is None else model.transform(rows).withColumn(
        "churn_probability", vector_to_array("probability")[1])
    return scored.select("customer_id", "churn_probability", "churned")
