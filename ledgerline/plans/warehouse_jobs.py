"""Runnable warehouse jobs over a tables folder: reports, checks, loads, partitions, summary.

The stored tables ``wh_customer``, ``wh_account`` and ``wh_txn`` are the warehouse as it stood
before the feeds; ``landing_files`` and ``loaded_files`` say which feed files are still pending.
Loads write a versioned store under the shared folder and never modify the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import clean, components, partitions, quality, trails
from ledgerline.plans import reports, warehouse
from ledgerline.sources import deliveries
from ledgerline.sources.store import WarehouseStore
from ledgerline.sources.tables import FEED_TABLE, read_feed, read_table

# Bounds of the published time-range reports, both inclusive.
RANGE_LO = dt.datetime(1970, 1, 1, 0, 0, 0)
RANGE_HI = dt.datetime(2023, 9, 12, 23, 59, 59)
SCAN_MONTH = dt.date(2023, 3, 1)
WAREHOUSE = "warehouse"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, name)


def feeds_of(spark: SparkSession, tables_dir: str, with_loaded: bool = True) -> warehouse.Feeds:
    """The three raw feeds and the two file manifests of a tables folder."""
    loaded = (_t(spark, tables_dir, "loaded_files") if with_loaded
              else spark.createDataFrame([], "file_name string, target string, loaded_at timestamp_ntz"))
    return warehouse.Feeds(
        customer=_t(spark, tables_dir, "customer_feed"),
        account=_t(spark, tables_dir, "account_feed"),
        txn=_t(spark, tables_dir, "txn_feed"),
        landing_files=_t(spark, tables_dir, "landing_files"),
        loaded_files=loaded,
    )


def stored_store(spark: SparkSession, tables_dir: str) -> WarehouseStore:
    """A fresh store whose version 0 is the stored warehouse tables, read in place."""
    store = WarehouseStore(spark, session.run_dir(spark, "warehouse"))
    base = tables_dir.rstrip("/")
    store.bootstrap({"dim_customer": f"{base}/wh_customer.parquet",
                     "dim_account": f"{base}/wh_account.parquet",
                     "fact_txn": f"{base}/wh_txn.parquet"})
    return store


# ----- reports over the stored tables ------------------------------------------------------
def run_currency_mismatch(spark, tables_dir):
    """Stored transactions whose currency differs from either account's currency."""
    return reports.currency_mismatch(_t(spark, tables_dir, "wh_txn"), _t(spark, tables_dir, "wh_account"))


def run_currency_mismatch_range(spark, tables_dir):
    """Currency mismatches among transactions from 1970-01-01 to 2023-09-12 23:59:59."""
    return reports.currency_mismatch_range(_t(spark, tables_dir, "wh_txn"), _t(spark, tables_dir, "wh_account"),
                                           RANGE_LO, RANGE_HI)


def run_daily_rollup(spark, tables_dir):
    """Daily totals and counts per currency, earliest day first."""
    return reports.daily_rollup(_t(spark, tables_dir, "wh_txn"))


def run_daily_rollup_first_n(spark, tables_dir):
    """The first 20 rows of the daily report."""
    return reports.daily_rollup_first_n(_t(spark, tables_dir, "wh_txn"), 20)


def run_txn_with_accounts(spark, tables_dir):
    """Transactions with both accounts' currencies and owners."""
    return reports.txn_with_accounts(_t(spark, tables_dir, "wh_txn"), _t(spark, tables_dir, "wh_account"))


def run_customer_accounts(spark, tables_dir):
    """Every stored customer with each owned account, or one row without an account."""
    return reports.customer_accounts(_t(spark, tables_dir, "wh_customer"), _t(spark, tables_dir, "wh_account"))


def run_customer_360(spark, tables_dir):
    """Per stored customer: accounts, and money sent and received through them."""
    return reports.customer_360(_t(spark, tables_dir, "wh_customer"), _t(spark, tables_dir, "wh_account"),
                                _t(spark, tables_dir, "wh_txn"))


# ----- month partitions --------------------------------------------------------------------
def run_partition_by_month(spark, tables_dir):
    """The stored fact copied into monthly partitions and read back."""
    path = f"{session.run_dir(spark, 'fact-by-month')}/fact_txn"
    partitions.write_by_month(_t(spark, tables_dir, "wh_txn"), path)
    back = spark.read.parquet(path)
    return back.select(*reports.FACT_COLS, F.col("txn_month").cast("date").alias("txn_month"))


def run_partition_counts(spark, tables_dir):
    """Rows per monthly partition of the stored fact, in partition order."""
    return partitions.partition_counts(_t(spark, tables_dir, "wh_txn"))


def run_partition_scan(spark, tables_dir):
    """The rows of the 2023-03 partition of the stored fact."""
    return partitions.month_rows(_t(spark, tables_dir, "wh_txn"), SCAN_MONTH).select(*reports.FACT_COLS)


def run_time_range_filter(spark, tables_dir):
    """Stored fact rows from 1970-01-01 to 2023-09-12 23:59:59, inclusive."""
    return partitions.time_range(_t(spark, tables_dir, "wh_txn"), RANGE_LO, RANGE_HI).select(*reports.FACT_COLS)


# ----- data-quality checks ------------------------------------------------------------------
def run_pending_files(spark, tables_dir):
    """Delivered files not yet applied to the warehouse."""
    return warehouse.pending_files(_t(spark, tables_dir, "landing_files"), _t(spark, tables_dir, "loaded_files"),
                                   WAREHOUSE)


def run_check_column_rules(spark, tables_dir):
    """Clean rows of the whole feeds that break a warehouse load rule."""
    customers = clean.clean_customers(read_feed(spark, tables_dir, "customer"), keep_first_row=True)
    known = quality.known_customer_ids(_t(spark, tables_dir, "wh_customer"), customers)
    accounts = clean.clean_accounts_lenient(read_feed(spark, tables_dir, "account"))
    txns = clean.clean_transactions_lenient(read_feed(spark, tables_dir, "txn"))
    return warehouse.reduce_union([quality.violations(customers, "customer"),
                                   quality.violations(accounts, "account", known),
                                   quality.violations(txns, "txn")])


def run_check_primary_keys(spark, tables_dir):
    """Null or repeated keys in the stored tables and in the lenient clean batches."""
    session.configure(spark)
    checks = [
        quality.key_violations(_t(spark, tables_dir, "wh_customer"), "wh_customer", "customer_id"),
        quality.key_violations(_t(spark, tables_dir, "wh_account"), "wh_account", "account_id"),
        quality.key_violations(_t(spark, tables_dir, "wh_txn"), "wh_txn", "txn_id"),
        quality.key_violations(clean.clean_accounts_lenient(read_feed(spark, tables_dir, "account")),
                               "clean_accounts_lenient", "account_id"),
        quality.key_violations(clean.clean_transactions_lenient(read_feed(spark, tables_dir, "txn")),
                               "clean_transactions_lenient", "txn_id"),
    ]
    return warehouse.reduce_union(checks)


def run_check_foreign_keys(spark, tables_dir):
    """Clean account rows whose owner is missing or unknown."""
    customers = clean.clean_customers(read_feed(spark, tables_dir, "customer"))
    known = quality.known_customer_ids(_t(spark, tables_dir, "wh_customer"), customers)
    accounts = clean.clean_accounts_lenient(read_feed(spark, tables_dir, "account"))
    return quality.orphan_accounts(accounts, known)


def run_load_rejects(spark, tables_dir):
    """Pending clean rows that cannot be loaded, with their rules and the first per entity."""
    return warehouse.load_rejects(feeds_of(spark, tables_dir), _t(spark, tables_dir, "wh_customer"),
                                  stage_dir=f"{session.run_dir(spark, 'rejects')}/staged")


# ----- loads --------------------------------------------------------------------------------
def run_upsert_customers(spark, tables_dir):
    """The customer dimension after merging the pending customer files."""
    res = warehouse.load_pending(spark, stored_store(spark, tables_dir), feeds_of(spark, tables_dir),
                                 entities=("customer",))
    return res.tables["dim_customer"]


def run_upsert_accounts(spark, tables_dir):
    """The account dimension after merging the pending customer and account files."""
    res = warehouse.load_pending(spark, stored_store(spark, tables_dir), feeds_of(spark, tables_dir),
                                 entities=("customer", "account"))
    return res.tables["dim_account"]


def run_upsert_transactions(spark, tables_dir):
    """The fact after merging the pending transaction files."""
    res = warehouse.load_pending(spark, stored_store(spark, tables_dir), feeds_of(spark, tables_dir),
                                 entities=("txn",))
    return res.tables["fact_txn"]


def run_warehouse_load(spark, tables_dir):
    """Apply all pending files to the star schema and report the changes per table."""
    res = warehouse.load_pending(spark, stored_store(spark, tables_dir), feeds_of(spark, tables_dir))
    return res.report


def run_star_schema_build(spark, tables_dir):
    """Build the star schema from the whole feeds into empty tables; returns the fact."""
    store = WarehouseStore(spark, session.run_dir(spark, "star-schema"))
    res = warehouse.load_pending(spark, store, feeds_of(spark, tables_dir, with_loaded=False))
    return res.tables["fact_txn"]


# ----- daily summary -------------------------------------------------------------------------
def run_summary_build(spark, tables_dir):
    """Build and store the daily summary of the stored fact."""
    return warehouse.store_summary(stored_store(spark, tables_dir))


def run_change_capture(spark, tables_dir):
    """Signed old and new values of the fact rows the pending upsert inserts or changes."""
    return warehouse.fact_changes(_t(spark, tables_dir, "wh_txn"), feeds_of(spark, tables_dir))


def run_summary_refresh(spark, tables_dir):
    """The stored summary, refreshed by the load of the pending transaction files with its signed changes."""
    store = stored_store(spark, tables_dir)
    warehouse.store_summary(store)
    warehouse.load_pending(spark, store, feeds_of(spark, tables_dir), entities=("txn",), with_summary=True)
    return store.table("daily_summary")


def run_summary_read(spark, tables_dir):
    """The daily report answered from a current summary of the stored fact."""
    store = stored_store(spark, tables_dir)
    warehouse.store_summary(store)
    return warehouse.daily_report(store)


def run_summary_read_stale(spark, tables_dir):
    """The daily report after a load that the stored summary does not reflect: months it touched come from the fact."""
    store = stored_store(spark, tables_dir)
    warehouse.store_summary(store)
    warehouse.load_pending(spark, store, feeds_of(spark, tables_dir), entities=("txn",))
    return warehouse.daily_report(store)


# ----- delivered files and money flows ----------------------------------------------------------
def run_raw_csv_scan(spark, tables_dir):
    """Every line of the delivered CSV files by header name, and whether its feed has the same line."""
    feeds = {entity: _t(spark, tables_dir, table) for entity, table in FEED_TABLE.items()}
    return deliveries.check_against_feeds(deliveries.delivered_lines(_t(spark, tables_dir, "landing_csv")), feeds)


def run_blocked_funds_trace(spark, tables_dir):
    """Accounts that money of blocked customers can have reached: when first, and over how few transfers."""
    accounts = _t(spark, tables_dir, "wh_account").select("account_id", "customer_id")
    blocked = _t(spark, tables_dir, "wh_customer").where("kyc = 'BLOCKED'")
    start = accounts.join(blocked, "customer_id", "left_semi")
    reached = trails.trace(spark, _t(spark, tables_dir, "wh_txn"), start, session.run_dir(spark, "trace"))
    return reached.join(accounts, "account_id", "left").select("account_id", "customer_id", "first_reached_at", "min_hops")


def run_circular_transfers(spark, tables_dir):
    """Round trips of money over two or three accounts."""
    return trails.round_trips(spark, _t(spark, tables_dir, "wh_txn"), session.run_dir(spark, "round-trips"))


def run_shared_contact_rings(spark, tables_dir):
    """Rings of stored customers tied together by shared phones or e-mail addresses."""
    return components.shared_contacts(spark, _t(spark, tables_dir, "wh_customer"))
