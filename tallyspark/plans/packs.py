"""Report packs: several reports produced and stored in one run.

Each report is written to its own Parquet folder in the run's folder and counted
from what was written; all become current together (see ``sources.snapshots``). Reports that build on customer
profiles share one written copy of them, so the posting feed is reduced to
customer grain once per pack, and that written copy also cuts the plan's
lineage: a lost executor recomputes from the stored profiles, not from the feed.

All reports of a pack use the same input DataFrames. Their file listings are
fixed when they are created, so every report sees the same snapshot of the
extracts even if new files land while the pack runs. The posting feed is summed up into two small
stored tables first, which all banking reports but channel performance are computed from.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.time import DEFAULT_AS_OF
from tallyspark.operators import accounts as A
from tallyspark.operators import churn as H
from tallyspark.operators import customers as C
from tallyspark.operators import ledger as L
from tallyspark.operators import transactions as T
from tallyspark.operators.rollups import rollup_by_account, rollup_by_month
from tallyspark.plans.jobs import output_root
from tallyspark.sources.snapshots import new_snapshot, publish_view
from tallyspark.sources.tables import BankTables, read_ledger

PACK_SCHEMA = "report_name string, row_count bigint"


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the stored rows."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _store_all(spark: SparkSession, run: str, reports: dict[str, DataFrame]) -> DataFrame:
    counts = [(name, store(spark, df, posixpath.join(run, name)).count()) for name, df in reports.items()]
    return spark.createDataFrame(counts, PACK_SCHEMA)


LEDGER_REPORTS = {
    "ledger_scope": L.ledger_scope,
    "ledger_repeat_check": L.ledger_repeat_check,
    "ledger_overview": L.ledger_overview,
    "ledger_monthly_ratio": L.ledger_monthly_ratio,
    "ledger_branch_performance": L.ledger_branch_performance,
    "ledger_bank_share": L.ledger_bank_share,
    "ledger_payment_mix": L.ledger_payment_mix,
    "ledger_category_value": L.ledger_category_value,
    "ledger_direction_conflicts": L.ledger_direction_conflicts,
    "ledger_weekday_activity": L.ledger_weekday_activity,
    "ledger_size_bands": L.ledger_size_bands,
    "ledger_largest_transactions": L.ledger_largest_transactions,
    "ledger_uniformity": L.ledger_uniformity,
}


#: Reports that need single ledger rows; all others follow from the rollup.
ROW_REPORTS = ("ledger_repeat_check", "ledger_largest_transactions")


def run_ledger_report_pack(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store all thirteen flat-ledger reports; one summary row per report. The ledger is read three
    times: for the rollup that most reports follow from, for repeated keys and for the largest rows."""
    ledger = read_ledger(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "ledger_reports")) as run:
        rollup = store(spark, L.ledger_rollup(ledger), posixpath.join(run, "_rollup"))
        return _store_all(spark, run, {
            name: report(ledger if name in ROW_REPORTS else rollup) for name, report in LEDGER_REPORTS.items()})


def run_ledger_drilldown(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the table behind drill-down dashboards over the ledger and return it."""
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "ledger_drilldown")) as run:
        return store(spark, L.ledger_drilldown(read_ledger(spark, data_dir)), run)


def store_rollups(spark: SparkSession, txns: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Store the postings summed up by account and by month in the folder ``run``."""
    return (store(spark, rollup_by_account(txns), posixpath.join(run, "_postings_by_account")),
            store(spark, rollup_by_month(txns), posixpath.join(run, "_postings_by_month")))


def store_profiles(spark: SparkSession, t: BankTables, run: str, as_of) -> dict[str, DataFrame]:
    """Store customer profiles in the folder ``run`` and, from the stored rows, activity and value labels."""
    c360 = store(spark, C.customer_360(t.customers, t.accounts, t.txns, as_of), posixpath.join(run, "customer_360"))
    return {
        "customer_360": c360,
        "customer_activity": store(spark, C.customer_activity(c360, t.accounts, t.txns), posixpath.join(run, "customer_activity")),
        "customer_value_segment": store(spark, C.customer_value_segment(c360), posixpath.join(run, "customer_value_segment"))}


def store_segments(spark: SparkSession, profiles: dict[str, DataFrame], run: str) -> DataFrame:
    """Store the campaign segments that follow from stored profiles and labels."""
    return store(spark, C.strategic_segments(*profiles.values()), posixpath.join(run, "strategic_segments"))


def store_management_reports(spark: SparkSession, t: BankTables, by_account: DataFrame, by_month: DataFrame,
                             c360: DataFrame, activity: DataFrame, run: str) -> DataFrame:
    """Store the eleven banking reports in the folder ``run``, from rollups of the postings where these are
    enough; one summary row per report."""
    return _store_all(spark, run, {
        "monthly_trend": T.monthly_trend(by_month),
        "monthly_credit_debit_ratio": T.monthly_credit_debit_ratio(by_month),
        "channel_performance": T.channel_performance(t.txns, t.accounts),
        "transaction_code_breakdown": T.transaction_code_breakdown(by_month, t.codes),
        "balance_distribution": A.balance_distribution(t.accounts),
        "account_growth": A.account_growth(t.accounts),
        "geographic_performance": C.geographic_performance(t.customers, t.accounts, by_account),
        "age_band_behavior": C.age_band_behavior(c360),
        "top_customers": C.top_customers(c360, activity),
        "churn_candidates": C.churn_candidates(c360, activity),
        "loan_portfolio": A.loan_portfolio(t.accounts),
    })


def run_management_report_pack(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the eleven banking reports; one summary row per report."""
    t = BankTables.from_dir(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "management_reports")) as run:
        by_account, by_month = store_rollups(spark, t.txns, run)
        c360 = store(spark, C.customer_360(t.customers, t.accounts, by_account, as_of), posixpath.join(run, "_profiles"))
        activity = store(spark, C.customer_activity(c360, t.accounts, by_account), posixpath.join(run, "_activity"))
        return store_management_reports(spark, t, by_account, by_month, c360, activity, run)


def run_segmentation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store profiles, activity labels, value labels and campaign segments; return the segments.

    The profiles are stored first and the three label tables are computed from
    that stored copy, so all four agree with each other row for row.
    """
    t = BankTables.from_dir(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "segments")) as run:
        return store_segments(spark, store_profiles(spark, t, run, as_of), run)


def run_churn_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Store a churn model in ``model`` and every customer's probability to stop posting in the three months
    from ``cutoff`` on in ``predictions``; return the latter."""
    t = BankTables.from_dir(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "churn")) as run:
        history = store(spark, H.posting_history(t.accounts, t.txns, cutoff), posixpath.join(run, "history"))
        model = H.train_churn_model(history)
        if model is not None:
            model.save(posixpath.join(run, "model"))
        return store(spark, H.churn_probabilities(history, model), posixpath.join(run, "predictions"))


PUBLISHED_VIEWS = ("customer_360", "customer_activity", "customer_value_segment")


def publish_customer_views(spark: SparkSession, run: str) -> DataFrame:
    """Publish the three customer tables in the folder ``run`` as ``v_<name>`` views; one summary row per view."""
    counts = [(f"v_{name}", publish_view(spark, f"v_{name}", posixpath.join(run, name)).count()) for name in PUBLISHED_VIEWS]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def run_publish_views(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the three customer tables and publish them as ``v_<name>`` views; republishing
    replaces the views. One summary row per view."""
    t = BankTables.from_dir(spark, data_dir)
    with new_snapshot(spark, posixpath.join(output_root(spark, data_dir, out_dir), "published")) as run:
        store_profiles(spark, t, run, as_of)
    return publish_customer_views(spark, run)
