"""The whole batch in one Spark application: clean, load the graph, load the warehouse, retire.

Each step runs only if the previous one succeeded; the first failure stops the run and is
reported. Graph and warehouse each commit last, so a failed step leaves its target as it was, and the
next run applies just the files that are still missing there.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import clean
from ledgerline.operators.graph import edges, vertices
from ledgerline.plans import warehouse
from ledgerline.plans.graph_load import add_batch, clean_pending, open_graph
from ledgerline.plans.warehouse_jobs import feeds_of, stored_store
from ledgerline.sources.graph_store import GraphStore
from ledgerline.sources.sinks import export_iso_csv, materialize, read_csv_text
from ledgerline.sources.store import WarehouseStore
from ledgerline.sources.tables import read_feed

STEPS = ["clean", "graph", "warehouse", "retire"]
STEP_REPORT = "step string, status string, seconds double, detail string"


def run_batch(spark: SparkSession, feeds: warehouse.Feeds, store: WarehouseStore, graph: GraphStore, work_dir: str,
              quarantine: bool = True) -> DataFrame:
    """Run every step in order and return one report row per step (failed or skipped ones too).

    Graph and warehouse each take the files that they lack, also where a file waits for one of them only.
    """
    report = []
    state: dict = {}

    def clean_step():
        state["batch"] = clean_pending(spark, graph, feeds, f"{work_dir}/clean")
        return ", ".join(f"{k}={state['batch'][k].count()}" for k in warehouse.ENTITIES) if state["batch"] else "nothing pending"

    def graph_step():
        if state["batch"] is None:
            return "nothing pending"
        version = add_batch(spark, graph, state["batch"], f"{work_dir}/graph")
        new = vertices(graph.added(version)).select(F.col("label").alias("name")).unionByName(edges(graph.added(version)).select(F.col("type").alias("name")))
        counts = new.groupBy("name").agg(F.count("*").alias("n")).orderBy("name")
        return ", ".join(f"{r['name']} +{r['n']}" for r in counts.collect())

    def warehouse_step():
        res = warehouse.load_pending(spark, store, feeds, quarantine=quarantine)
        return ", ".join(f"{r.entity}: +{r.n_inserted} ~{r.n_updated} !{r.n_rejected}"
                         for r in res.report.collect())

    def retire_step():
        """Both stores recorded their files as applied; every delivered file must be among them now."""
        left = []
        for target, applied in (("graph", graph), ("warehouse", store)):
            loaded = feeds.loaded_files.select("file_name", "target").unionByName(
                applied.applied_files(target).withColumn("target", F.lit(target)))
            left.append(f"{target}={warehouse.pending_files(feeds.landing_files, loaded, target).count()}")
        return "still pending: " + ", ".join(left)

    failed = False
    for name, step in zip(STEPS, (clean_step, graph_step, warehouse_step, retire_step)):
        if failed:
            report.append((name, "skipped", 0.0, ""))
            continue
        t0 = time.time()
        try:
            detail = step()
            report.append((name, "ok", round(time.time() - t0, 3), detail))
        except Exception as exc:  # stop at the first failed step and report it
            failed = True
            report.append((name, "failed", round(time.time() - t0, 3), f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, STEP_REPORT)


def export_strict_csv(spark: SparkSession, customer_feed: DataFrame, account_feed: DataFrame,
                      txn_feed: DataFrame, out_dir: str) -> DataFrame:
    """Export the strict clean tables as ISO CSV; returns the transaction export read back."""
    customers = materialize(spark, clean.clean_customers(customer_feed), f"{out_dir}/_staged/customers")
    accounts = materialize(spark, clean.clean_accounts_strict(account_feed, customers), f"{out_dir}/_staged/accounts")
    txns = clean.clean_transactions_strict(txn_feed, accounts)
    export_iso_csv(customers, f"{out_dir}/customers")
    export_iso_csv(accounts.drop("file_name", "line_no"), f"{out_dir}/accounts")
    export_iso_csv(txns.drop("file_name", "line_no"), f"{out_dir}/transactions")
    return read_csv_text(spark, f"{out_dir}/transactions")


def run_end_to_end_load(spark, tables_dir):
    """The whole batch over the pending files, reported step by step."""
    session.configure(spark)
    base, store = session.run_dir(spark, "batch"), stored_store(spark, tables_dir)
    graph = open_graph(spark, f"{base}/stored-graph", *[store.table(t) for t in ("dim_customer", "dim_account", "fact_txn")])
    return run_batch(spark, feeds_of(spark, tables_dir), store, graph, base)


def run_iso_csv_export(spark, tables_dir):
    """Strict clean tables exported as ISO CSV; the transaction file as read back."""
    session.configure(spark)
    return export_strict_csv(spark, read_feed(spark, tables_dir, "customer"), read_feed(spark, tables_dir, "account"),
                             read_feed(spark, tables_dir, "txn"), session.run_dir(spark, "iso-export"))
