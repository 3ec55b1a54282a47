"""Adding new files to a graph that is kept between loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import clean
from ledgerline.operators import graph as g
from ledgerline.plans.warehouse import Feeds, pending_files, pending_rows
from ledgerline.plans.warehouse_jobs import feeds_of
from ledgerline.sources.graph_store import GraphStore
from ledgerline.sources.sinks import materialize
from ledgerline.sources.tables import read_table


def graph_of_warehouse(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                       stage: Callable[[DataFrame], DataFrame] | None = None) -> g.PropertyGraph:
    """The graph of the stored dimension and fact tables, whose keys are unique; ``stage`` as in ``build_graph``."""
    at = [F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")]
    customers = customers.select("customer_id", "name", "dob", F.col("kyc").alias("kyc_status"), "email",
                                 F.concat(F.lit("+"), F.col("phone").cast("string")).alias("phone"), "address", "country")
    txns = txns.select(*at, "txn_id", "src_account_id", F.col("dest_account_id").alias("dst_account_id"), "amount",
                       "currency", "channel", F.col("timestamp").alias("ts"), "status")
    return g.build_graph(customers, accounts.select(*at, *accounts.columns), txns, stage=stage)


def rows_of(graph: g.PropertyGraph) -> DataFrame:
    """Nodes and edges in one table: kind, name, src_id, dst_id, txn_id, created_at."""
    nodes = g.vertices(graph).select(F.lit("node").alias("kind"), F.col("label").alias("name"), F.col("id").alias("src_id"),
                                     *[F.lit(None).cast("string").alias(c) for c in ("dst_id", "txn_id")],
                                     F.lit(None).cast("timestamp_ntz").alias("created_at"))
    return nodes.unionByName(g.edges(graph).select(F.lit("edge").alias("kind"), F.col("type").alias("name"), "src_id", "dst_id",
                                                   "txn_id", "created_at"))


def mentioned(stored: g.PropertyGraph, customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> g.PropertyGraph:
    """The stored graph with only those customers, accounts and transactions that a batch names.

    Whether a node exists can then be answered without a shuffle of all stored ids.
    """
    ids = lambda *named: reduce(DataFrame.unionByName, [rows.select(F.col(c).alias("id")) for rows, c in named])
    only = lambda nodes, key, named: nodes.join(named, nodes[key] == named["id"], "left_semi")
    return replace(
        stored,
        customer=only(stored.customer, "customer_id", ids((customers, "customer_id"), (accounts, "customer_id"))),
        account=only(stored.account, "account_id", ids((accounts, "account_id"), (txns, "src_account_id"), (txns, "dst_account_id"))),
        transaction=only(stored.transaction, "txn_id", ids((txns, "txn_id"))))


def open_graph(spark: SparkSession, root: str, customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> GraphStore:
    """The graph stored below ``root``; one that does not exist yet starts from the warehouse tables."""
    store = GraphStore(spark, root)
    if store.version() < 0:
        store.add(graph_of_warehouse(customers, accounts, txns,
                                     stage=lambda between: materialize(spark, between, f"{store.root}/staging/between_accounts")))
    return store


def clean_pending(spark: SparkSession, store: GraphStore, feeds: Feeds, work_dir: str, target: str = "graph") -> dict[str, DataFrame] | None:
    """The files not yet applied to the graph (``pending``) and their clean rows; None if there are none."""
    applied = store.applied_files(target).withColumn("target", F.lit(target))
    loaded = feeds.loaded_files.select("file_name", "target").unionByName(applied)
    pending = materialize(spark, pending_files(feeds.landing_files, loaded, target), f"{work_dir}/pending")
    if pending.isEmpty():
        return None
    cleaners = {"customer": clean.clean_customers, "account": clean.clean_accounts_lenient, "txn": clean.clean_transactions_lenient}
    return {"pending": pending} | {
        entity: materialize(spark, cleaner(pending_rows(getattr(feeds, entity), pending, entity)), f"{work_dir}/{entity}")
        for entity, cleaner in cleaners.items()}


def add_batch(spark: SparkSession, store: GraphStore, batch: dict[str, DataFrame], work_dir: str) -> int:
    """Add clean rows to the stored graph, where they meet stored nodes as well as new ones; returns its new version."""
    rows = batch["customer"], batch["account"], batch["txn"]
    new = g.build_graph(*rows, stored=mentioned(store.added(), *rows),
                        stage=lambda between: materialize(spark, between, f"{work_dir}/between_accounts"))
    return store.add(new, batch["pending"])


def load_graph(spark: SparkSession, store: GraphStore, feeds: Feeds, work_dir: str) -> int | None:
    """Apply the pending files to the stored graph; returns the version they became, None if nothing was pending."""
    batch = clean_pending(spark, store, feeds, work_dir)
    return None if batch is None else add_batch(spark, store, batch, work_dir)


def run_graph_incremental_load(spark, tables_dir):
    """Apply the files pending for the graph to the graph of the stored warehouse; ``is_new`` marks what they added."""
    session.configure(spark)
    base = session.run_dir(spark, "graph-load")
    store = open_graph(spark, f"{base}/graph", *[read_table(spark, tables_dir, t) for t in ("wh_customer", "wh_account", "wh_txn")])
    version = load_graph(spark, store, feeds_of(spark, tables_dir), f"{base}/work")
    old = rows_of(store.added(last=version and version - 1)).withColumn("is_new", F.lit(False))
    return old if version is None else old.unionByName(rows_of(store.added(first=version)).withColumn("is_new", F.lit(True)))
