"""Structured Streaming jobs over the posting feed and the flat ledger.

Every job reads its extract as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder under the shared checkpoint root, and
writes its result to an output table beside it. A job restarted from the same
folders resumes where it stopped: Spark replays at most the last unfinished
micro-batch, and every sink here is idempotent for a replayed batch (the file
sink's own commit log, or a keyed table whose version number is the batch id).

Running aggregates use ``update`` output mode, so each micro-batch emits only
the groups it changed and the keyed table replaces exactly those rows. Nothing
is dropped for lateness: the aggregates carry no watermark, and their state
holds one row per month, channel or account.

Each ``*_stream`` function starts the query and returns the ``StreamingQuery``;
``run_to_end`` processes everything available and returns the result table.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import money
from tallyspark.functions.time import month_text
from tallyspark.operators.audits import null_required
from tallyspark.operators.bursts import posting_bursts
from tallyspark.operators.ledger import monthly_ratio_columns
from tallyspark.operators.rollups import credit_amount, debit_amount
from tallyspark.operators.upserts import TXN_COLUMNS, merge_latest
from tallyspark.session import checkpoint_path
from tallyspark.sources import keyed_table

FILES_PER_BATCH = 1000  # new files that a batch takes at once
ANY_AGE = "36500d"  # by default Spark skips files a week older than the newest one, also new arrivals


def top_order() -> list:
    """Largest amount first, then transaction_id and received_time ascending."""
    return [F.col("amount").desc(), F.col("transaction_id").asc_nulls_first(),
            F.col("received_time").asc_nulls_first()]


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job over one source: ``checkpoint`` and ``table`` live inside it."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return checkpoint_path(spark, "streams", f"{job}-{tag}")


def read_stream(spark: SparkSession, source: str) -> DataFrame:
    """The extract at ``source`` as a file stream with the schema of its current files.

    A folder extract is streamed as it is; new files dropped into it arrive as new
    micro-batches. A single-file extract is streamed from its folder, filtered to
    its own name, since a file stream source watches folders. Files are known by their
    path: one that arrives with an old date is read like any other.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option(
        "maxFileAge", ANY_AGE).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if keyed_table.is_dir(spark, source):
        return reader.parquet(source)
    folder, name = posixpath.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replace_by_key(keys: tuple[str, ...], previous: DataFrame | None, changed: DataFrame) -> DataFrame:
    """The previous table with the rows of ``changed`` keys replaced; NULL is a key value too."""
    if previous is None:
        return changed
    cond = [previous[k].eqNullSafe(changed[k]) for k in keys]
    return previous.join(changed, cond, "left_anti").unionByName(changed)


def _keyed_sink(table_dir: str, combine: Callable[[DataFrame | None, DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keyed_table.merge_version(batch.sparkSession, table_dir, batch_id, batch, combine)
        batch.unpersist()
    return write


def _start_keyed(stream: DataFrame, home: str, combine, output_mode: str) -> StreamingQuery:
    return (stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", posixpath.join(home, "checkpoint"))
            .foreachBatch(_keyed_sink(posixpath.join(home, "table"), combine))
            .trigger(availableNow=True).start())


def _latest_table(spark: SparkSession, home: str, schema: str) -> DataFrame:
    latest = keyed_table.read_latest(spark, posixpath.join(home, "table"))
    return latest if latest is not None else spark.createDataFrame([], schema)


# Running aggregates

def _start_aggregate(stream: DataFrame, home: str, keys: tuple[str, ...]) -> StreamingQuery:
    return _start_keyed(stream, home, partial(_replace_by_key, keys), "update")


def monthly_trend_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    sums = read_stream(spark, source).groupBy(month_text("created_time").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("txn_value"),
        F.sum(credit_amount()).alias("_credit"),
        F.sum(debit_amount()).alias("_debit"),
    )
    return _start_aggregate(sums, home, ("month",))


def monthly_trend_table(spark: SparkSession, home: str) -> DataFrame:
    state = _latest_table(spark, home, "month string, txn_count bigint, txn_value decimal(38,2), "
                                       "_credit decimal(38,2), _debit decimal(38,2)")
    return state.orderBy(F.asc_nulls_first("month")).select(
        "month",
        F.col("txn_count").cast("long"),
        money("txn_value").alias("txn_value"),
        money(F.coalesce("_credit", F.lit(0))).alias("credit_value"),
        money(F.coalesce("_debit", F.lit(0))).alias("debit_value"),
    )


def channel_totals_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    sums = read_stream(spark, source).groupBy("channel").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("txn_value"))
    return _start_aggregate(sums, home, ("channel",))


def channel_totals_table(spark: SparkSession, home: str) -> DataFrame:
    state = _latest_table(spark, home, "channel string, txn_count bigint, txn_value decimal(38,2)")
    return state.select("channel", F.col("txn_count").cast("long"), money("txn_value").alias("txn_value"))


def account_last_activity_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    latest = read_stream(spark, source).groupBy("account_id").agg(
        F.max("created_time").alias("last_created_time"), F.count(F.lit(1)).alias("txn_count"))
    return _start_aggregate(latest, home, ("account_id",))


def account_last_activity_table(spark: SparkSession, home: str) -> DataFrame:
    state = _latest_table(spark, home, "account_id string, last_created_time timestamp_ntz, txn_count bigint")
    return state.select("account_id", "last_created_time", F.col("txn_count").cast("long"))


def ledger_monthly_ratio_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    kind = F.col("transaction_type")
    sums = read_stream(spark, source).groupBy(month_text("transaction_date").alias("month")).agg(
        F.count(F.when(kind == "Credit", True)).alias("credit_count"),
        F.count(F.when(kind == "Debit", True)).alias("debit_count"),
        F.sum(F.when(kind == "Credit", F.col("amount"))).alias("_credit"),
        F.sum(F.when(kind == "Debit", F.col("amount"))).alias("_debit"),
    )
    return _start_aggregate(sums, home, ("month",))


def ledger_monthly_ratio_table(spark: SparkSession, home: str) -> DataFrame:
    state = _latest_table(spark, home, "month string, credit_count bigint, debit_count bigint, "
                                       "_credit decimal(38,2), _debit decimal(38,2)")
    filled = state.select("month", "credit_count", "debit_count",
                          F.coalesce("_credit", F.lit(0)).alias("_credit"),
                          F.coalesce("_debit", F.lit(0)).alias("_debit"))
    return monthly_ratio_columns(filled.orderBy(F.asc_nulls_first("month")))


# Row-level jobs

def dedup_feed_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    """Pass each (transaction_id, received_time) once, in whatever order deliveries land.

    What was passed on is stored by micro-batch and day of arrival. A new batch is compared
    with earlier batches on the days that it contains only. Tasks take ranges of arrival time, so that each
    writes a few days and not a small file for every day. A batch that runs again after a failure
    replaces its own folder."""
    table = posixpath.join(home, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*TXN_COLUMNS, F.to_date("received_time").alias("arrival_day")).persist()
        days = [r[0] for r in batch.select("arrival_day").distinct().collect()]
        passed = stored_deliveries(batch.sparkSession, home).where(
            (F.col("batch_id") < batch_id) & (F.col("arrival_day").isin(days) | F.col("arrival_day").isNull()))
        passed = passed.select(F.col("transaction_id").alias("_id"), F.col("received_time").alias("_time"))
        distinct = batch.repartitionByRange("received_time", "transaction_id").dropDuplicates(["transaction_id", "received_time"])
        new = distinct.join(
            passed, F.col("transaction_id").eqNullSafe(F.col("_id")) & F.col("received_time").eqNullSafe(F.col("_time")), "left_anti")
        new.write.mode("overwrite").partitionBy("arrival_day").parquet(posixpath.join(table, f"batch_id={batch_id}"))
        batch.unpersist()

    return (read_stream(spark, source).writeStream.foreachBatch(write)
            .option("checkpointLocation", posixpath.join(home, "checkpoint"))
            .trigger(availableNow=True).start())


def stored_deliveries(spark: SparkSession, home: str) -> DataFrame:
    """All deliveries that the job passed on, with their batch_id and arrival_day."""
    table, schema = posixpath.join(home, "table"), f"{TXN_SCHEMA}, batch_id bigint, arrival_day date"
    if not keyed_table.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def load_txns_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    """Append the feed to a transactions table, each row of each file exactly once however often
    the load is stopped: the checkpoint knows the files that are done and the table's own log the
    batches. Rows without a required column go to the table's ``status=rejected`` part."""
    rows = read_stream(spark, source).select(*TXN_COLUMNS, null_required().alias("reason"))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    return (rows.withColumn("status", status).writeStream.outputMode("append").format("parquet")
            .partitionBy("status").option("path", posixpath.join(home, "table"))
            .option("checkpointLocation", posixpath.join(home, "checkpoint"))
            .trigger(availableNow=True).start())


def loaded_txns_table(spark: SparkSession, home: str, status: str = "accepted") -> DataFrame:
    rows = file_sink_table(spark, home, f"{TXN_SCHEMA}, reason string, status string").where(F.col("status") == status)
    return rows.select(*TXN_COLUMNS) if status == "accepted" else rows.drop("status")


def late_arrivals_stream(spark: SparkSession, source: str, home: str, lag_seconds: int = 24 * 3600) -> StreamingQuery:
    """Postings received more than ``lag_seconds`` after they were created, with the delay."""
    late = read_stream(spark, source).filter(
        F.col("received_time") > F.col("created_time") + F.make_dt_interval(secs=F.lit(lag_seconds)))
    flagged = late.select(
        "transaction_id", "account_id", "created_time", "received_time",
        F.expr("timestampdiff(SECOND, created_time, received_time)").cast("long").alias("lateness_seconds"))
    return (flagged.writeStream.outputMode("append").format("parquet")
            .option("path", posixpath.join(home, "table"))
            .option("checkpointLocation", posixpath.join(home, "checkpoint"))
            .trigger(availableNow=True).start())


def file_sink_table(spark: SparkSession, home: str, schema: str) -> DataFrame:
    """Rows committed by a file sink; its metadata log hides files of unfinished batches."""
    path = posixpath.join(home, "table")
    if not keyed_table.exists(spark, posixpath.join(path, "_spark_metadata")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_txns_stream(spark: SparkSession, source: str, home: str) -> StreamingQuery:
    """Upsert every micro-batch into the current-state table keyed by transaction_id."""
    return _start_keyed(read_stream(spark, source), home, merge_latest, "append")


def current_txns_table(spark: SparkSession, home: str) -> DataFrame:
    return _latest_table(spark, home, TXN_SCHEMA).select(*TXN_COLUMNS)


def _top_k(k: int, previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*TXN_COLUMNS).filter(F.col("amount").isNotNull())
    if previous is not None:
        rows = previous.select(*TXN_COLUMNS).unionByName(rows)
    return rows.orderBy(*top_order()).limit(k)


def top_postings_stream(spark: SparkSession, source: str, home: str, k: int = 20) -> StreamingQuery:
    """Keep the k largest postings: each batch's top k merged with the stored top k."""
    return _start_keyed(read_stream(spark, source), home, partial(_top_k, k), "append")


def top_postings_table(spark: SparkSession, home: str) -> DataFrame:
    return _latest_table(spark, home, TXN_SCHEMA).select(*TXN_COLUMNS).orderBy(*top_order())


def posting_bursts_stream(spark: SparkSession, source: str, home: str, gap_seconds: int = 600, k: int = 3) -> StreamingQuery:
    """Keep the alerts on bursts of postings current.

    A late posting may join two bursts of any age, so three columns of every posting are kept, by
    micro-batch, and each batch finds the bursts anew. A batch that runs again replaces its own rows."""
    kept = posixpath.join(home, "postings")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*BURST_COLUMNS).distinct().write.mode("overwrite").parquet(posixpath.join(kept, f"batch_id={batch_id}"))
        postings = spark.read.schema(f"{BURST_SCHEMA}, batch_id bigint").parquet(kept).where(F.col("batch_id") <= batch_id)
        alerts = posting_bursts(postings, gap_seconds, k)
        alerts.write.mode("overwrite").parquet(keyed_table.version_path(posixpath.join(home, "table"), batch_id))

    return (read_stream(spark, source).writeStream.foreachBatch(write)
            .option("checkpointLocation", posixpath.join(home, "checkpoint"))
            .trigger(availableNow=True).start())


def posting_bursts_table(spark: SparkSession, home: str) -> DataFrame:
    return _latest_table(spark, home, "account_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, txn_count bigint")


BURST_COLUMNS = ("account_id", "created_time", "transaction_id")
BURST_SCHEMA = "account_id string, created_time timestamp_ntz, transaction_id string"
TXN_SCHEMA = ("transaction_id string, account_id string, linked_transaction_id string, created_time timestamp_ntz, "
              "transaction_type string, transaction_code string, amount decimal(18,2), channel string, "
              "received_time timestamp_ntz")
LATE_SCHEMA = ("transaction_id string, account_id string, created_time timestamp_ntz, "
               "received_time timestamp_ntz, lateness_seconds bigint")


# Reference SQL (DuckDB) for the final result of each job, over the extracts registered
# under their names. The monthly trend and ledger ratio equal their batch reports.
STREAM_CHANNEL_TOTALS_SQL = """
SELECT channel, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS txn_value
FROM account_txns GROUP BY channel
"""

STREAM_ACCOUNT_LAST_ACTIVITY_SQL = """
SELECT account_id, max(created_time) AS last_created_time, count(*) AS txn_count
FROM account_txns GROUP BY account_id
"""

STREAM_DEDUP_FEED_SQL = "SELECT DISTINCT * FROM account_txns"

STREAM_LATE_ARRIVALS_SQL = """
SELECT transaction_id, account_id, created_time, received_time,
       CAST((epoch_us(received_time) - epoch_us(created_time)) // 1000000 AS BIGINT) AS lateness_seconds
FROM account_txns
WHERE received_time - created_time > INTERVAL 24 HOUR
"""

STREAM_TOP_POSTINGS_SQL = """
SELECT * FROM account_txns WHERE amount IS NOT NULL
ORDER BY amount DESC, transaction_id ASC NULLS FIRST, received_time ASC NULLS FIRST
LIMIT 20
"""
