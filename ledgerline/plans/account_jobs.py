"""Accounts over time: late owners, and every version of an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import clean, quality
from ledgerline.plans import warehouse
from ledgerline.plans.warehouse import POSITION, SOURCE
from ledgerline.plans.warehouse_jobs import feeds_of, stored_store
from ledgerline.sources.sinks import materialize
from ledgerline.sources.store import WarehouseStore
from ledgerline.sources.tables import file_batches, read_feed, read_table

# What makes a new version of an account. Some files lack the balance, so it is not tracked.
TRACKED = ["customer_id", "type", "currency", "status", "opened_at", "branch_id"]


def load_with_late_owners(spark: SparkSession, store: WarehouseStore, feeds: warehouse.Feeds, target: str = "warehouse") -> DataFrame:
    """Load the pending customer and account files as if day by day, each file on the day it first arrived.

    An account row whose only fault is an owner nobody knows yet is held back, not refused: it stays in the store's
    ``held_accounts``, also between loads, until a load brings the owner. All days of a load are worked out
    together, as an owner is known from one day on. Returns the held rows, old and new: file_name, line_no, account_id,
    customer_id, held_on, loaded_on (null while they wait) and is_current (the account dimension holds this row).

    The dimension keeps the feed position of its rows, so that a row released late never replaces a newer one.
    """
    version = store.version() + 1
    stage = lambda rows, name: materialize(spark, rows, f"{store.root}/staging/v={version}/{name}")
    applied = store.applied_files(target).withColumn("target", F.lit(target))
    pending = stage(warehouse.pending_files(feeds.landing_files, feeds.loaded_files.select("file_name", "target").unionByName(applied), target)
                    .where("entity in ('customer', 'account')"), "pending")
    day = feeds.landing_files.groupBy("file_name").agg(F.to_date(F.min("arrived_at")).alias("day"))

    people = clean.standardize_customers(warehouse.pending_rows(feeds.customer, pending, "customer")).join(day, "file_name")
    people = stage(quality.with_rules(clean.first_values(people, "day"), "customer"), "customer")
    refused, people = quality.split_ruled(people, "customer")
    latest = people.groupBy("customer_id").agg(F.max_by(F.struct(*clean.CUSTOMER_COLS[1:]), "day").alias("_row"))
    # Stored customers are known from the start; the new ones from the first day with a row that can be loaded.
    known = (store.table("dim_customer").select("customer_id", F.lit("0001-01-01").cast("date").alias("day"))
             .unionByName(people.select("customer_id", "day")).groupBy("customer_id").agg(F.min("day").alias("known_from")))
    manifest = warehouse.write_dim_upsert(store, "dim_customer", warehouse.customer_dim_rows(latest.select("customer_id", "_row.*")), version)

    rows = clean.clean_accounts_lenient(warehouse.pending_rows(feeds.account, pending, "account")).distinct()
    rows = stage(quality.with_rules(rows.join(day, "file_name"), "account"), "account")
    refused_accounts, rows = quality.split_ruled(rows, "account")
    rows = rows.withColumn("balance", F.col("balance").cast("decimal(10,2)")).withColumnRenamed("day", "held_on")
    rows = rows.unionByName(store.table("held_accounts")).join(known, "customer_id", "left")
    rows = stage(rows.withColumn("loaded_on", F.greatest("held_on", "known_from")).withColumn(
        "loaded_on", F.when(F.col("known_from").isNotNull(), F.col("loaded_on"))), "owned")
    held = rows.where("loaded_on is null or loaded_on > held_on")

    dim = store.table("dim_account", extra=POSITION).select("account_id", F.struct(*POSITION).alias("_at"))
    last = warehouse.account_winners(rows.where("loaded_on is not null")).join(dim, "account_id", "left")
    winners = stage(last.where(F.col("_at").isNull() | F.col("_at._src_file").isNull() | (F.struct(*POSITION) > F.col("_at"))).drop("_at"), "winners")
    manifest += warehouse.write_dim_upsert(store, "dim_account", winners, version, extra=POSITION)
    manifest.append(store.write_whole("held_accounts", held.where("loaded_on is null").select(*store.table("held_accounts").columns), version))
    store.write_quarantine(quality.flag_first(refused.unionByName(refused_accounts)), version)
    store.record_applied(pending, target, version)
    store.commit(version, manifest)
    current = store.table("dim_account", extra=POSITION).select(*[F.col(a).alias(b) for a, b in zip(POSITION, SOURCE, strict=True)],
                                                                "account_id", F.lit(True).alias("_current"))
    return held.join(current, [*SOURCE, "account_id"], "left").select(
        *SOURCE, "account_id", "customer_id", "held_on", "loaded_on", F.coalesce("_current", F.lit(False)).alias("is_current"))


def account_versions(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Every version of each account, with the days from (``valid_from``) and before (``valid_to``) which it held.

    ``stored`` accounts come first, without a date. Of ``rows`` (clean accounts with ``batch_date``) the last of each
    day counts; it starts a new version if any tracked value differs from the version before.
    """
    keyed = rows.where("account_id is not null").groupBy("account_id", F.col("batch_date").alias("valid_from"))
    daily = keyed.agg(F.max_by(F.struct(*TRACKED), clean.source_order()).alias("_now"))
    first = stored.select("account_id", F.lit(None).cast("date").alias("valid_from"), F.struct(*TRACKED).alias("_now"))
    # A day holds one row of an account, so a window never has more rows than there are days.
    in_time = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("valid_from"))
    changed = (first.unionByName(daily).withColumn("_before", F.lag("_now").over(in_time))
               .where(F.col("_before").isNull() | ~F.col("_now").eqNullSafe(F.col("_before"))))
    return changed.select("account_id", "_now.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def run_retry_refused_accounts(spark, tables_dir):
    """Account rows of the pending files that had to wait for their owner, and what became of them."""
    return load_with_late_owners(spark, stored_store(spark, tables_dir), feeds_of(spark, tables_dir))


def run_account_history(spark, tables_dir):
    """All versions of every account, stored as a table and read back."""
    session.configure(spark)
    known = quality.known_customer_ids(read_table(spark, tables_dir, "wh_customer"),
                                       clean.clean_customers(read_feed(spark, tables_dir, "customer")))
    rows = quality.accepted(clean.clean_accounts_lenient(read_feed(spark, tables_dir, "account")), "account", known)
    dated = rows.join(file_batches(read_table(spark, tables_dir, "landing_files")).select("file_name", "batch_date"), "file_name")
    return materialize(spark, account_versions(read_table(spark, tables_dir, "wh_account"), dated),
                       f"{session.run_dir(spark, 'account-history')}/versions")
