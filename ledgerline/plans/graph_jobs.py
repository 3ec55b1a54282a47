"""Runnable graph jobs: the property graph built from the whole feeds, cleaned leniently.

Node and edge tables are projections, distincts, last-row aggregates and semi joins of the three
clean inputs. A full build writes the clean inputs once and reads them back, since it runs one
write per node and edge table; jobs that need one small table compute straight from the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import clean
from ledgerline.operators import graph as g
from ledgerline.operators import paths, reconcile
from ledgerline.operators.quality import KEY
from ledgerline.operators.upsert import last_per_key
from ledgerline.plans import warehouse
from ledgerline.plans.warehouse_jobs import feeds_of
from ledgerline.sources.sinks import materialize
from ledgerline.sources.store import WarehouseStore
from ledgerline.sources.tables import read_feed


def clean_inputs(spark: SparkSession, tables_dir: str, base: str | None = None):
    """Clean customers, lenient clean accounts and transactions.

    With ``base`` they are written there once and read back, for jobs that run several actions
    over them; a single query needs no copy, since Spark reuses identical shuffles within a plan.
    """
    session.configure(spark)
    customers = clean.clean_customers(read_feed(spark, tables_dir, "customer"))
    accounts = clean.clean_accounts_lenient(read_feed(spark, tables_dir, "account"))
    txns = clean.clean_transactions_lenient(read_feed(spark, tables_dir, "txn"))
    if base is None:
        return customers, accounts, txns
    return (materialize(spark, customers, f"{base}/customers"), materialize(spark, accounts, f"{base}/accounts"),
            materialize(spark, txns, f"{base}/txns"))


def graph_of(spark: SparkSession, tables_dir: str, base: str | None = None) -> g.PropertyGraph:
    """The graph of the whole feeds; with ``base`` its inputs and shared parts are written there once."""
    inputs = clean_inputs(spark, tables_dir, base)
    if base is None:
        return g.build_graph(*inputs)
    return g.build_graph(*inputs, stage=lambda rows: materialize(spark, rows, f"{base}/between_accounts"))


def staged_graph(spark: SparkSession, tables_dir: str) -> g.PropertyGraph:
    """The graph for a query that reads several transaction tables: cleaning and account joins run once."""
    return graph_of(spark, tables_dir, session.run_dir(spark, "graph-parts"))


def write_graph(spark: SparkSession, graph: g.PropertyGraph, base: str) -> g.PropertyGraph:
    """Write every node table, every edge table and both union views; return the graph as read back."""
    nodes = {label: materialize(spark, df, f"{base}/nodes/{label}") for label, df in graph.nodes().items()}
    edges = {etype: materialize(spark, df, f"{base}/edges/{etype}") for etype, df in graph.edges().items()}
    written = g.PropertyGraph.of(nodes, edges)
    materialize(spark, g.vertices(written), f"{base}/vertices")
    materialize(spark, g.edges(written), f"{base}/all_edges")
    return written


def built_graph(spark: SparkSession, tables_dir: str) -> tuple[g.PropertyGraph, str]:
    """Build and write the whole graph; record every delivered file as applied to the graph."""
    base = session.run_dir(spark, "graph")
    written = write_graph(spark, graph_of(spark, tables_dir, f"{base}/clean"), base)
    landing = feeds_of(spark, tables_dir).landing_files
    (landing.select("file_name").distinct().withColumn("target", F.lit("graph"))
     .write.mode("overwrite").parquet(f"{base}/applied"))
    return written, base


def run_graph_build(spark, tables_dir):
    """Build the property graph and report the rows of every node and edge table."""
    graph, _ = built_graph(spark, tables_dir)
    parts = [df.select(F.lit("node").alias("kind"), F.lit(label).alias("name"), F.count(F.lit(1)).alias("n"))
             for label, df in graph.nodes().items()]
    parts += [df.select(F.lit("edge").alias("kind"), F.lit(etype).alias("name"), F.count(F.lit(1)).alias("n"))
              for etype, df in graph.edges().items()]
    return reduce(DataFrame.unionByName, parts)


def run_graph_customers(spark, tables_dir):
    """Customer nodes with their personal properties."""
    return graph_of(spark, tables_dir).customer


def run_graph_accounts_owns(spark, tables_dir):
    """Account nodes and the OWNS edges from existing customers."""
    graph = graph_of(spark, tables_dir)
    nodes = graph.account.select(
        F.lit("node").alias("kind"), "account_id", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("timestamp_ntz").alias("opened_at"), "type", "currency", "status")
    owns = graph.owns.select(
        F.lit("edge").alias("kind"), "account_id", "customer_id", "opened_at",
        *[F.lit(None).cast("string").alias(c) for c in ("type", "currency", "status")])
    return nodes.unionByName(owns)


def run_graph_transactions(spark, tables_dir):
    """Transaction nodes and their SENT and TO edges."""
    graph = staged_graph(spark, tables_dir)
    null_s = F.lit(None).cast("string")
    nodes = graph.transaction.select(F.lit("node").alias("kind"), "txn_id", null_s.alias("src_account_id"),
                                     null_s.alias("dst_account_id"), "amount", "currency", "ts", "channel",
                                     "status")
    props = [F.lit(None).cast("decimal(18,2)").alias("amount"), null_s.alias("currency"),
             F.lit(None).cast("timestamp_ntz").alias("ts"), null_s.alias("channel"), null_s.alias("status")]
    sent = graph.sent.select(F.lit("SENT").alias("kind"), "txn_id", "src_account_id",
                             null_s.alias("dst_account_id"), *props)
    to = graph.to.select(F.lit("TO").alias("kind"), "txn_id", null_s.alias("src_account_id"), "dst_account_id",
                         *props)
    return nodes.unionByName(sent).unionByName(to)


def run_graph_transfers(spark, tables_dir):
    """TRANSFERS_TO edges, one per transaction between two existing accounts."""
    return graph_of(spark, tables_dir).transfers_to


def run_graph_branches(spark, tables_dir):
    """OPENED_AT edges from accounts to their branches."""
    return graph_of(spark, tables_dir).opened_at


def run_graph_countries(spark, tables_dir):
    """IN_COUNTRY edges from customers to their standardised country."""
    return graph_of(spark, tables_dir).in_country


def run_graph_channels(spark, tables_dir):
    """Channel nodes from all transaction rows and VIA_CHANNEL edges of stored transactions."""
    graph = staged_graph(spark, tables_dir)
    nodes = graph.channel.select(F.lit("node").alias("kind"), F.lit(None).cast("string").alias("txn_id"), "channel")
    edges = graph.via_channel.select(F.lit("edge").alias("kind"), "txn_id", "channel")
    return nodes.unionByName(edges)


def run_graph_currencies(spark, tables_dir):
    """USES_CURRENCY edges from accounts to the currencies they hold."""
    return graph_of(spark, tables_dir).uses_currency


def run_graph_denominations(spark, tables_dir):
    """DENOMINATED_IN edges from stored transactions to existing Currency nodes."""
    return staged_graph(spark, tables_dir).denominated_in


def run_graph_vertices(spark, tables_dir):
    """All nodes as (label, id)."""
    return g.vertices(staged_graph(spark, tables_dir))


def run_graph_edges(spark, tables_dir):
    """All edges with typed endpoints."""
    return g.edges(staged_graph(spark, tables_dir))


def run_graph_unique_keys(spark, tables_dir):
    """Labels and ids held by more than one written node; empty for a correct build."""
    graph, _ = built_graph(spark, tables_dir)
    return g.duplicate_keys(graph.nodes())


def run_accounts_per_customer(spark, tables_dir):
    """Top five customers by owned accounts (OWNS edges)."""
    return g.accounts_per_customer(graph_of(spark, tables_dir), 5)


def run_cross_currency_transfers(spark, tables_dir):
    """Transactions whose sending and receiving accounts hold different currencies."""
    return g.cross_currency_transfers(staged_graph(spark, tables_dir))


def run_top_customers_by_amount(spark, tables_dir):
    """Top ten customers by amount sent from their accounts."""
    return g.top_customers_by_amount(staged_graph(spark, tables_dir), 10)


def run_multi_country_accounts(spark, tables_dir):
    """Accounts linked to more than one country through their owners."""
    return g.multi_country_accounts(graph_of(spark, tables_dir))


def full_load(spark, tables_dir):
    """The clean inputs, the warehouse built from the whole feeds, and the graph, by entity: clean rows, table, nodes."""
    base = session.run_dir(spark, "validation")
    clean_rows = clean_inputs(spark, tables_dir, f"{base}/clean")
    load = warehouse.load_pending(spark, WarehouseStore(spark, f"{base}/warehouse"), feeds_of(spark, tables_dir, with_loaded=False))
    graph = write_graph(spark, g.build_graph(
        *clean_rows, stage=lambda rows: materialize(spark, rows, f"{base}/between_accounts")), f"{base}/graph")
    tables = [load.tables[t] for t in ("dim_customer", "dim_account", "fact_txn")]
    return dict(zip(warehouse.ENTITIES, zip(clean_rows, tables, (graph.customer, graph.account, graph.transaction)), strict=True))


def run_load_validation(spark, tables_dir):
    """Reconcile clean ids with a full warehouse build and the graph, per entity."""
    rows = []
    for entity, (clean_df, wh, nodes) in full_load(spark, tables_dir).items():
        key = KEY[entity]
        ids = clean_df.select(key).where(F.col(key).isNotNull()).distinct()
        wh_ids = wh.select(key, F.lit(1).alias("_wh")).distinct()
        node_ids = nodes.select(key, F.lit(1).alias("_graph"))
        marked = ids.join(wh_ids, key, "left").join(node_ids, key, "left")
        stats = marked.agg(F.count(F.lit(1)), F.count(F.when(F.col("_wh").isNull(), 1)), F.count(F.when(F.col("_graph").isNull(), 1))).first()
        rows.append((entity, stats[0], wh.count(), nodes.count(), stats[1], stats[2]))
    return spark.createDataFrame(rows, "entity string, n_clean long, n_warehouse long, n_graph long, "
                                       "missing_warehouse long, missing_graph long")


def run_reconcile_values(spark, tables_dir):
    """Clean customers, accounts and transactions that warehouse or graph lack after a full load, or hold otherwise."""
    found = []
    for entity, (clean_df, wh, nodes) in full_load(spark, tables_dir).items():
        key = KEY[entity]
        rows = clean_df if entity == "customer" else last_per_key(clean_df, key, [c for c in clean_df.columns if c not in ("file_name", "line_no")])
        found.append(reconcile.compare_copies(spark, reconcile.plain(rows), key, {
            "warehouse": reconcile.plain(wh), "graph": reconcile.plain(nodes)}).select(F.lit(entity).alias("entity"), "*"))
    return reduce(DataFrame.unionByName, found)


def run_path_match(spark, tables_dir):
    """Customers linked by transfers between their accounts, with the number of ways from one to the other."""
    base = session.run_dir(spark, "paths")
    found = paths.match_paths(spark, graph_of(spark, tables_dir, f"{base}/clean"),
                              [paths.Hop("OWNS"), paths.Hop("TRANSFERS_TO"), paths.Hop("OWNS", "in")], f"{base}/edges")
    return found.select(F.col("from_id").alias("from_customer_id"), F.col("to_id").alias("to_customer_id"), "n_paths")
