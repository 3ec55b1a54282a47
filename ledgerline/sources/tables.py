"""Scans of the landing feeds, the file manifests and the stored warehouse tables.

A tables folder holds one Parquet table per name (``<dir>/<name>.parquet``). Feed tables keep
each delivered CSV line as text fields bound by header name, with ``file_name`` and ``line_no``;
that pair is the source order every first-wins and last-wins rule uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import null_tokens

# CSV fields of each feed, in the standard layout's header order.
FEED_FIELDS = {
    "customer": ["customer_id", "name", "dob", "kyc_status", "email", "phone", "address", "country"],
    "account": ["account_id", "customer_id", "type", "currency", "balance", "status", "opened_at",
                "branch_id"],
    "txn": ["txn_id", "src_account_id", "dst_account_id", "amount", "currency", "channel", "ts",
            "status"],
}
FEED_TABLE = {"customer": "customer_feed", "account": "account_feed", "txn": "txn_feed"}
ORDER_COLS = ["file_name", "line_no"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Feed rows as nullable text: missing-value tokens become null, nothing else changes.

    Fields are selected by name, so a layout that lacks a column (alternate account files have no
    ``balance``) yields a null column and unnamed extra columns are dropped.
    """
    present = set(raw.columns)
    fields = [
        null_tokens(F.col(c).cast("string")).alias(c) if c in present else F.lit(None).cast("string").alias(c)
        for c in FEED_FIELDS[entity]
    ]
    return raw.select(F.col("file_name"), F.col("line_no").cast("long"), *fields)


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread rows whose scan (``df`` itself by default) yields fewer partitions than the cluster has task slots.

    Parsing feed text is CPU-bound; a file with few row groups would otherwise be parsed by a few
    tasks while the other cores idle. A large input already has more splits than slots, and is
    left as it is.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_feed(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """The feed of ``entity`` ('customer', 'account' or 'txn') with null tokens applied."""
    return feed_rows(spread(read_table(spark, tables_dir, FEED_TABLE[entity])), entity)


def file_batches(landing_files: DataFrame) -> DataFrame:
    """One row per delivered file name: ``file_name, entity, batch_date``.

    Deliveries of one file share entity and batch date, so re-deliveries collapse to one row.
    """
    return landing_files.groupBy("file_name").agg(
        F.min("entity").alias("entity"), F.min("batch_date").alias("batch_date")
    )


def with_batch_date(rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Attach each row's file batch date from the landing manifest."""
    batches = file_batches(landing_files).select("file_name", "batch_date")
    return rows.join(batches, "file_name", "left")


def raw_feed_scan(feed: DataFrame, landing_files: DataFrame, entity: str = "txn") -> DataFrame:
    """Feed rows as text with null tokens applied, source order kept and batch date attached."""
    rows = feed_rows(feed, entity)
    fields = FEED_FIELDS[entity]
    return with_batch_date(rows, landing_files).select("file_name", "line_no", "batch_date", *fields)
