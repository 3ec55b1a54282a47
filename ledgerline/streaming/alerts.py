"""Alerts on transactions of blocked customers, raised while transaction files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.clean import source_order
from ledgerline.session import subfolders
from ledgerline.streaming.ingest import clean_per_file, txn_file_stream

ALERT_COLS = ["file_name", "line_no", "src_account_id", "dst_account_id", "amount", "currency", "src_blocked", "dst_blocked"]


def blocked_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts of blocked customers."""
    return accounts.join(customers.where("kyc = 'BLOCKED'"), "customer_id", "left_semi").select("account_id").distinct()


def first_hits(rows: DataFrame) -> DataFrame:
    """The first row of each transaction in feed order."""
    return (rows.groupBy("txn_id").agg(F.min_by(F.struct(*ALERT_COLS), source_order()).alias("_hit"))
            .select("txn_id", "_hit.*"))


def alert_batch(spark: SparkSession, rows: DataFrame, batch_id: int, blocked: DataFrame, out_dir: str) -> None:
    """Write the alerts of one micro-batch, below a folder of its own that a repeated batch replaces.

    A transaction that an earlier batch reported from an earlier line raises no alert.
    """
    rows = clean_per_file(rows).where("txn_id is not null")
    for end in ("src", "dst"):
        marked = blocked.select(F.col("account_id").alias(f"{end}_account_id"), F.lit(True).alias(f"{end}_blocked"))
        rows = rows.join(marked, f"{end}_account_id", "left").fillna(False, [f"{end}_blocked"])
    hits = first_hits(rows.where("src_blocked or dst_blocked"))
    if subfolders(spark, out_dir):
        raised = spark.read.parquet(out_dir).where(F.col("batch_id") < batch_id).select(
            F.col("txn_id").alias("_txn"), F.struct("file_name", "line_no").alias("_at"))
        hits = hits.join(raised, (F.col("txn_id") == F.col("_txn")) & (F.col("_at") <= source_order()), "left_anti")
    hits.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def start_alerts(spark: SparkSession, landing_dir: str, blocked: DataFrame, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start screening landed transaction files; with ``available_now`` it stops once every landed file is done."""
    writer = (txn_file_stream(spark, landing_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda rows, batch_id: alert_batch(spark, rows, batch_id, blocked, out_dir)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert for each transaction. Where files came out of order, its earliest line counts."""
    return first_hits(spark.read.parquet(out_dir)).select("txn_id", *ALERT_COLS)
