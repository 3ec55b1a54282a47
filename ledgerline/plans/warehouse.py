"""Loading pending feed files into the star schema, with quarantine and a load report.

Order: customers, then accounts (whose owners must be known after the customer merge), then
transactions (unknown accounts are accepted, as the fact has no foreign keys). Each table is
merged by key with the last clean row in feed order winning; rows that break a load rule are
quarantined, or fail the batch when quarantine is off. New table versions, the quarantine and the
applied-file list are written first and the manifest last, so a failed run changes nothing and a
rerun applies only files still pending.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import clean, quality
from ledgerline.operators.partitions import txn_month
from ledgerline.operators.summary import build_summary, refresh_summary, summary_report
from ledgerline.operators.upsert import change_rows, last_per_key, merge_by_key
from ledgerline.sources.schemas import DIM_ACCOUNT, FACT_TXN
from ledgerline.sources.sinks import materialize
from ledgerline.sources.store import MERGED, WarehouseStore, part_name, part_value
from ledgerline.sources.tables import feed_rows, file_batches, spread

ENTITIES = ("customer", "account", "txn")
ACCOUNT_DIM_COLS = [f.name for f in DIM_ACCOUNT.fields]
FACT_COLS = [f.name for f in FACT_TXN.fields]
# Feed position as stored with accounts and streamed transactions, and the names that feed order goes by.
POSITION, SOURCE = ["_src_file", "_src_line"], ["file_name", "line_no"]


class LoadRejected(RuntimeError):
    """Raised when quarantine is off and a pending row breaks a load rule."""


def pending_files(landing_files: DataFrame, loaded_files: DataFrame, target: str) -> DataFrame:
    """Delivered files with no load recorded for ``target``: file_name, entity, batch_date.

    A file delivered twice is one row; a load recorded twice still counts as loaded.
    """
    loaded = loaded_files.where(F.col("target") == target).select("file_name").distinct()
    return file_batches(landing_files).join(loaded, "file_name", "left_anti")


def pending_rows(feed: DataFrame, pending: DataFrame, entity: str) -> DataFrame:
    """Feed rows of the files of ``entity`` in ``pending`` (text, null tokens applied)."""
    names = pending.where(F.col("entity") == entity).select("file_name")
    return feed_rows(spread(feed.join(names, "file_name", "left_semi"), scan=feed), entity)


# ----- batch preparation (pure) ------------------------------------------------------------
def customer_batch(rows: DataFrame) -> DataFrame:
    """Clean customers of the pending rows, with the file position of each id's first row."""
    return clean.clean_customers(rows, keep_first_row=True)


def customer_dim_rows(accepted: DataFrame) -> DataFrame:
    """Clean customers typed for the dimension: kyc renamed, phone as a number."""
    return accepted.select(
        "customer_id", "name", "dob", F.col("kyc_status").alias("kyc"), "email",
        F.regexp_replace("phone", "[^0-9]", "").try_cast("long").alias("phone"), "address", "country")


def account_winners(accepted: DataFrame) -> DataFrame:
    """The last accepted account row per id, typed for the dimension, with its feed position."""
    last = last_per_key(accepted, "account_id", [*clean.ACCOUNT_COLS, *SOURCE]).withColumnsRenamed(dict(zip(SOURCE, POSITION, strict=True)))
    return last.select(*[F.col(c).cast("decimal(10,2)").alias(c) if c == "balance" else F.col(c)
                         for c in ACCOUNT_DIM_COLS], *POSITION)


def txn_winners(accepted: DataFrame) -> DataFrame:
    """The last accepted transaction row per id, renamed for the fact."""
    last = last_per_key(accepted, "txn_id", clean.TXN_COLS)
    return last.select(
        "txn_id", "src_account_id", F.col("dst_account_id").alias("dest_account_id"), "amount", "currency",
        "channel", F.col("ts").alias("timestamp"), "status")


def txn_batch(rows: DataFrame) -> DataFrame:
    """Lenient clean transactions of the pending rows (exact repeats collapsed first)."""
    return clean.clean_transactions_lenient(rows)


@dataclass
class Feeds:
    customer: DataFrame
    account: DataFrame
    txn: DataFrame
    landing_files: DataFrame
    loaded_files: DataFrame


@dataclass
class LoadResult:
    version: int
    tables: dict[str, DataFrame] = field(default_factory=dict)
    report: DataFrame | None = None
    rejects: DataFrame | None = None


def staged(spark: SparkSession, store: WarehouseStore, version: int, batch: DataFrame, entity: str,
           known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Evaluate the load rules of a clean batch once, write it as the staged clean batch, and
    split it into violations and accepted rows (both read the written batch)."""
    ruled = materialize(spark, quality.with_rules(batch, entity, known),
                        f"{store.root}/staging/v={version}/{entity}")
    return quality.split_ruled(ruled, entity)


def _winner_counts(stored: DataFrame, winners: DataFrame, key: str) -> tuple[int, int]:
    stored_keys = stored.select(key).withColumn("_stored", F.lit(1))
    row = (winners.select(key).join(stored_keys, key, "left")
           .agg(F.count(F.lit(1)).alias("n"), F.count("_stored").alias("u")).first())
    return row["n"] - row["u"], row["u"]


def load_pending(spark: SparkSession, store: WarehouseStore, feeds: Feeds,
                 entities: tuple[str, ...] = ENTITIES, quarantine: bool = True,
                 target: str = "warehouse", with_summary: bool = False) -> LoadResult:
    """Apply every pending file of ``entities`` to the store as one new version.

    ``with_summary`` refreshes the stored daily summary with the same version; without it the summary
    stays behind the fact, and ``daily_report`` takes the months that changed from the fact.

    Returns the resulting tables, a per-entity report (n_before, n_inserted, n_updated,
    n_rejected, n_after) and the quarantined rows with ``is_first`` flags.
    """
    if store.changes("fact_txn") is not None:  # what a stream appended comes before this load
        merge_changes(spark, store, with_summary=store.table_version("daily_summary") >= 0)
    applied = store.applied_files(target).withColumn("target", F.lit(target))
    loaded = feeds.loaded_files.select("file_name", "target").unionByName(applied)
    version = store.version() + 1
    pending = materialize(spark, pending_files(feeds.landing_files, loaded, target)
                          .where(F.col("entity").isin(list(entities))), f"{store.root}/staging/v={version}/pending")
    manifest: list[tuple] = []
    rejects: list[DataFrame] = []
    report = []
    tables: dict[str, DataFrame] = {}

    customers = store.table("dim_customer")
    if "customer" in entities:
        batch = customer_batch(pending_rows(feeds.customer, pending, "customer"))
        rej, ok = staged(spark, store, version, batch, "customer")
        winners = customer_dim_rows(ok)
        n_ins, n_upd = _winner_counts(customers, winners, "customer_id")
        n_before = customers.count()
        manifest += write_dim_upsert(store, "dim_customer", winners, version)
        customers = store.table("dim_customer", written=manifest)
        rejects.append(rej)
        report.append(("customer", n_before, n_ins, n_upd, rej))
    tables["dim_customer"] = customers

    accounts = store.table("dim_account")
    if "account" in entities:
        batch = clean.clean_accounts_lenient(pending_rows(feeds.account, pending, "account"))
        known = quality.known_customer_ids(customers)
        rej, ok = staged(spark, store, version, batch, "account", known)
        winners = account_winners(ok)
        n_ins, n_upd = _winner_counts(accounts, winners, "account_id")
        n_before = accounts.count()
        manifest += write_dim_upsert(store, "dim_account", winners, version, extra=POSITION)
        accounts = store.table("dim_account", written=manifest)
        rejects.append(rej)
        report.append(("account", n_before, n_ins, n_upd, rej))
    tables["dim_account"] = accounts

    fact = store.table("fact_txn")
    if "txn" in entities:
        batch = txn_batch(pending_rows(feeds.txn, pending, "txn"))
        rej, ok = staged(spark, store, version, batch, "txn")
        winners = materialize(spark, txn_winners(ok), f"{store.root}/staging/v={version}/txn_winners")
        replaced = materialize(spark, replaced_rows(fact, winners), f"{store.root}/staging/v={version}/replaced")
        n_upd = replaced.count()
        n_ins = winners.count() - replaced.select("txn_id").distinct().count()
        n_before = fact.count()
        manifest += write_fact_upsert(store, fact, winners, version, replaced)
        if with_summary:
            manifest += follow_summary(store, winners, manifest, version)
        rejects.append(rej)
        report.append(("txn", n_before, n_ins, n_upd, rej))

    all_rejects = None
    if rejects:
        all_rejects = quality.flag_first(reduce_union(rejects))
        if not quarantine and all_rejects.limit(1).count() > 0:
            raise LoadRejected("pending rows break load rules and quarantine is off")
        loc = store.write_quarantine(all_rejects, version)
        all_rejects = spark.read.parquet(loc)
    rows = []
    for entity, n_before, n_ins, n_upd, rej in report:
        n_rej = all_rejects.where(F.col("entity") == entity).count() if all_rejects is not None else 0
        rows.append((entity, n_before, n_ins, n_upd, n_rej, n_before + n_ins))
    store.record_applied(pending, target, version)
    store.commit(version, manifest)
    tables["fact_txn"] = store.table("fact_txn")
    report_df = spark.createDataFrame(
        rows, "entity string, n_before long, n_inserted long, n_updated long, n_rejected long, n_after long")
    return LoadResult(version, tables, report_df, all_rejects)


def reduce_union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replaced_rows(fact: DataFrame, winners: DataFrame) -> DataFrame:
    """``txn_id`` and ``month`` of the stored rows that a winner replaces."""
    month = part_name(part_value("fact_txn")).alias("month")
    return fact.join(winners.select("txn_id"), "txn_id", "left_semi").select("txn_id", month)


def write_dim_upsert(store: WarehouseStore, table: str, winners: DataFrame, version: int,
                     extra: list[str] | None = None) -> list[tuple]:
    """Rewrite only the buckets of a dimension that hold a winner's key."""
    buckets = winners.select(part_name(part_value(table)).alias("part")).distinct()
    parts = sorted(r["part"] for r in buckets.collect())  # at most one row for each bucket
    if not parts:
        return []
    key = winners.columns[0]
    return store.write_parts(table, merge_by_key(store.table(table, extra=extra, parts=parts), winners, key), parts, version)


def write_fact_upsert(store: WarehouseStore, fact: DataFrame, winners: DataFrame, version: int,
                      replaced: DataFrame | None = None, extra: list[str] | None = None) -> list[tuple]:
    """Rewrite only the fact months an upsert touches: the old and the new month of each winner.

    The set of touched months is bounded by the calendar (one per month), so it is collected; only these months
    are read, and their rows are rebuilt as stored rows without a winner plus the winners. ``replaced`` saves
    a join with the fact where the caller has looked up the replaced rows already.
    """
    replaced = replaced_rows(fact, winners) if replaced is None else replaced
    new_months = winners.select(part_name(part_value("fact_txn")).alias("month"))
    months = sorted(r[0] for r in replaced.select("month").unionByName(new_months).distinct().collect())
    if not months:
        return []
    stored = store.table("fact_txn", extra=extra, parts=months)
    return store.write_parts("fact_txn", merge_by_key(stored, winners, "txn_id"), months, version)


def merge_changes(spark: SparkSession, store: WarehouseStore, with_summary: bool = True) -> None:
    """Fold the appended changes of the fact into the months they touch, each month once, as one new version.

    Per transaction the row latest in feed order wins, also against the stored row where that carries its
    position; so neither the order nor the number of the appended batches matters. With ``with_summary``
    the daily summary follows with the signed changes, or is built if the store has none yet.
    """
    version, manifest = store.version() + 1, []
    fact, changes = store.table("fact_txn", extra=POSITION), store.changes("fact_txn")
    if changes is not None:
        last = last_per_key(changes.withColumnsRenamed(dict(zip(POSITION, SOURCE, strict=True))), "txn_id", [*FACT_COLS, *SOURCE])
        last = last.withColumnsRenamed(dict(zip(SOURCE, POSITION, strict=True)))
        # Only keys, positions and months of the fact are read to find the replaced rows.
        stored = fact.select("txn_id", F.struct(*POSITION).alias("_at"), part_name(part_value("fact_txn")).alias("_old_month"))
        later = (last.join(stored, "txn_id", "left")
                 .where(F.col("_at").isNull() | F.col("_at._src_file").isNull() | (F.struct(*POSITION) > F.col("_at"))).drop("_at"))
        later = materialize(spark, later, f"{store.root}/staging/v={version}/winners")
        replaced = later.where("_old_month is not null").select("txn_id", F.col("_old_month").alias("month"))
        winners = later.drop("_old_month")
        manifest += [*write_fact_upsert(store, fact, winners, version, replaced, extra=POSITION), (version, "fact_txn", MERGED, None)]
        if with_summary:
            manifest += follow_summary(store, winners, manifest, version)
    elif with_summary and store.table_version("daily_summary") < 0:
        manifest.append(write_summary(store, build_summary(fact), version))
    if manifest:
        store.commit(version, manifest)


# ----- the stored daily summary --------------------------------------------------------------
def write_summary(store: WarehouseStore, summary: DataFrame, version: int) -> tuple:
    """Write the daily summary sorted by day and currency; returns its manifest row.

    It reflects every fact version up to its own.
    """
    return store.write_whole("daily_summary", summary.orderBy("txn_day", F.col("currency").asc_nulls_last()), version)


def store_summary(store: WarehouseStore) -> DataFrame:
    """Build the daily summary of the stored fact anew, as a version of its own."""
    version = store.version() + 1
    store.commit(version, [write_summary(store, build_summary(store.table("fact_txn")), version)])
    return store.table("daily_summary")


def follow_summary(store: WarehouseStore, winners: DataFrame, written: list[tuple], version: int) -> list[tuple]:
    """The summary for a fact upsert in progress: refreshed from the rows it replaces, or built if there is none, or
    one that lags the fact already."""
    at = store.table_version("daily_summary")
    if at < store.table_version("fact_txn"):
        return [write_summary(store, build_summary(store.table("fact_txn", written=written)), version)]
    months = sorted({part for _, table, part, _ in written if table == "fact_txn"} - {MERGED})
    if not months:
        return []
    changes = change_rows(store.table("fact_txn", parts=months), winners.select(*FACT_COLS))
    return [write_summary(store, refresh_summary(store.table("daily_summary"), changes), version)]


def daily_report(store: WarehouseStore) -> DataFrame:
    """Daily totals of the stored fact, from the summary for all months that no load has changed since."""
    at = store.table_version("daily_summary")
    changed = store.changed_parts("fact_txn", at) if at >= 0 else None
    if changed is None:
        return summary_report(build_summary(store.table("fact_txn")))
    summary, months = store.table("daily_summary"), sorted(changed)
    if months:
        month = part_name(txn_month(F.col("txn_day").cast("timestamp_ntz")))
        summary = summary.where(~month.isin(months)).unionByName(build_summary(store.table("fact_txn", parts=months)))
    return summary_report(summary)


def fact_changes(stored_fact: DataFrame, feeds: Feeds, target: str = "warehouse") -> DataFrame:
    """Signed change rows the pending transaction files would make to the stored fact."""
    pending = pending_files(feeds.landing_files, feeds.loaded_files, target)
    batch = txn_batch(pending_rows(feeds.txn, pending, "txn"))
    winners = txn_winners(quality.accepted(batch, "txn"))
    return change_rows(stored_fact, winners)


def upserted_fact(stored_fact: DataFrame, feeds: Feeds, target: str = "warehouse") -> DataFrame:
    """The fact after merging the pending transaction files (no write)."""
    pending = pending_files(feeds.landing_files, feeds.loaded_files, target)
    batch = txn_batch(pending_rows(feeds.txn, pending, "txn"))
    winners = txn_winners(quality.accepted(batch, "txn"))
    return merge_by_key(stored_fact.select(*FACT_COLS), winners, "txn_id")


def load_rejects(feeds: Feeds, stored_customers: DataFrame, target: str = "warehouse",
                 stage_dir: str | None = None) -> DataFrame:
    """Pending clean rows that break a load rule, each with its rules and an ``is_first`` flag.

    Known customers for the owner rule are the stored ones and those of the pending batch.
    Flagging reads the rejects twice (the earliest row per entity, then every row); with
    ``stage_dir`` they are written there once and both passes read the written copy.
    """
    pending = pending_files(feeds.landing_files, feeds.loaded_files, target)
    customers = customer_batch(pending_rows(feeds.customer, pending, "customer"))
    known = quality.known_customer_ids(stored_customers, customers)
    accounts = clean.clean_accounts_lenient(pending_rows(feeds.account, pending, "account"))
    txns = txn_batch(pending_rows(feeds.txn, pending, "txn"))
    rejects = reduce_union([quality.violations(customers, "customer"),
                            quality.violations(accounts, "account", known),
                            quality.violations(txns, "txn")])
    if stage_dir is not None:
        rejects = materialize(feeds.txn.sparkSession, rejects, stage_dir)
    return quality.flag_first(rejects)

