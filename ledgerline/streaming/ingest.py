"""Structured Streaming over a landing folder of transaction files.

A landed file is a Parquet file of feed rows (``file_name``, ``line_no`` and the eight text
fields); it may hold several delivered files, each whole. The file source hands each new file to one
micro-batch exactly once (its offsets live in the checkpoint); ``foreachBatch`` then applies the batch
idempotently, keyed by the batch id, so a batch replayed after a failure overwrites its own output
instead of adding to it.

A file *name* is processed once even when it is delivered twice: within a batch one delivery
per name is kept, and names recorded by earlier batches are skipped. No watermark is used:
epoch-defaulted and years-late times must still count, and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import clean, quality
from ledgerline.operators.upsert import last_per_key
from ledgerline.plans.warehouse import POSITION, merge_changes
from ledgerline.sources.sinks import materialize
from ledgerline.sources.store import WarehouseStore
from ledgerline.sources.tables import FEED_FIELDS, feed_rows, file_batches
from ledgerline.session import subfolders

TXN_FEED_SCHEMA = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in FEED_FIELDS["txn"])


def txn_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                    archive_dir: str | None = None) -> DataFrame:
    """A stream of transaction feed rows with the path of the delivery each row came from."""
    reader = spark.readStream.schema(TXN_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.parquet(landing_dir)
    return stream.select(*[F.col(c) for c in ["file_name", "line_no", *FEED_FIELDS["txn"]]],
                         F.col("_metadata.file_path").alias("_delivery"))


def _processed_names(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    if not subfolders(spark, path):  # nothing processed yet
        return spark.createDataFrame([], "file_name string")
    done = spark.read.parquet(path)
    return done.where(F.col("batch_id") < before_batch).select("file_name").distinct()


def new_files_only(rows: DataFrame, processed: DataFrame) -> DataFrame:
    """One delivery per file name, and only names not processed before."""
    first = rows.groupBy("file_name").agg(F.min("_delivery").alias("_delivery"))
    rows = rows.join(first, ["file_name", "_delivery"], "left_semi")
    return rows.join(processed, "file_name", "left_anti")


def clean_per_file(rows: DataFrame) -> DataFrame:
    """Lenient cleaning of each file on its own: exact repeats collapse within a file only."""
    std = clean.standardize_transactions(feed_rows(rows, "txn")).withColumn("_file", F.col("file_name"))
    out = clean.collapse_exact_repeats(std, ["_file", *clean.TXN_COLS])
    return out.select("file_name", "line_no", *clean.TXN_COLS)


# ----- incremental ingest ------------------------------------------------------------------
def ingest_batch(spark: SparkSession, rows: DataFrame, batch_id: int, landing_files: DataFrame,
                 out_dir: str, state_dir: str) -> None:
    """Clean the new files of one micro-batch and write them as dated clean batches."""
    fresh = new_files_only(rows, _processed_names(spark, f"{state_dir}/processed", batch_id))
    cleaned = clean_per_file(fresh)
    batches = file_batches(landing_files).select("file_name", "batch_date")
    dated = cleaned.join(batches, "file_name", "left")
    # Without the hint each task would write a file of its own for every date.
    (dated.select("file_name", "line_no", "batch_date", *clean.TXN_COLS).hint("rebalance", "batch_date")
     .write.mode("overwrite").partitionBy("batch_date").parquet(f"{out_dir}/batch_id={batch_id}"))
    (fresh.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{state_dir}/processed/b={batch_id}"))


def start_ingest(spark: SparkSession, landing_dir: str, landing_files: DataFrame, out_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None,
                 archive_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is done."""
    stream = txn_file_stream(spark, landing_dir, max_files_per_trigger, archive_dir)
    writer = (stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/stream")
              .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, landing_files, out_dir, checkpoint_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the ingest stream wrote: one row per clean row of every processed file."""
    back = spark.read.parquet(out_dir)
    return back.select("file_name", "line_no", "batch_date", *clean.TXN_COLS)


# ----- streaming upsert ---------------------------------------------------------------------------
def upsert_batch(spark: SparkSession, rows: DataFrame, batch_id: int, store: WarehouseStore,
                 target: str = "warehouse") -> None:
    """Append one micro-batch of transaction files to the changes of the fact.

    Only the batch is read and written, however late its rows are: each id's last row in feed order is kept with
    its position, by which ``merge_changes`` decides between batches. Rejected rows are quarantined; the applied files
    and the new version are committed together, and a batch whose files are all applied already changes nothing.
    """
    fresh = new_files_only(rows, store.applied_files(target))
    if fresh.limit(1).count() == 0:
        return
    version = store.version() + 1
    ruled = materialize(spark, quality.with_rules(clean_per_file(fresh), "txn"), f"{store.root}/staging/v={version}/txn")
    rejects, accepted = quality.split_ruled(ruled, "txn")
    accepted = accepted.withColumn("_src_file", F.col("file_name")).withColumn("_src_line", F.col("line_no"))
    last = last_per_key(accepted, "txn_id", [*clean.TXN_COLS, *POSITION])
    change = store.write_changes("fact_txn", last.select(
        "txn_id", "src_account_id", F.col("dst_account_id").alias("dest_account_id"), "amount", "currency", "channel",
        F.col("ts").alias("timestamp"), "status", *POSITION), version)
    store.write_quarantine(quality.flag_first(rejects), version)
    store.record_applied(fresh.select("file_name").distinct(), target, version)
    store.commit(version, [change])


def start_upsert(spark: SparkSession, landing_dir: str, store: WarehouseStore, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending landed transaction files to the changes of the store's fact.

    ``merge_changes`` brings them into the fact: once at the end of a run, or now and then beside a stream
    that goes on.
    """
    stream = txn_file_stream(spark, landing_dir, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/stream")
              .foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, store)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_landed(spark: SparkSession, landing_dir: str, store: WarehouseStore, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, with_summary: bool = True) -> None:
    """Apply every file landed so far to the fact, and keep the daily summary current.

    Changes that an interrupted run appended but did not merge are merged by the next one.
    """
    start_upsert(spark, landing_dir, store, checkpoint_dir, max_files_per_trigger).awaitTermination()
    merge_changes(spark, store, with_summary)
