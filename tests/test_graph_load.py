"""Loading new files into a stored graph, and state that can't be read, over made-up rows."""
import datetime as dt
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import partitions
from ledgerline.plans.graph_load import load_graph, open_graph, rows_of
from ledgerline.plans.pipeline import run_batch
from ledgerline.plans.warehouse import Feeds
from ledgerline.sources.graph_store import GraphStore
from ledgerline.sources.schemas import DIM_ACCOUNT, DIM_CUSTOMER, FACT_TXN
from ledgerline.sources.store import WarehouseStore
from tests.test_graph import ACCOUNT, CUSTOMER, TXN


DAY = dt.datetime(2021, 1, 1)


@pytest.fixture
def bank(spark):
    """Made-up warehouse tables: one customer with two accounts, and a transaction to an account nobody knows."""
    customers = spark.createDataFrame([("C-1", "Ann", None, None, None, 12025550100, None, "USA")], DIM_CUSTOMER)
    accounts = spark.createDataFrame([(a, "C-1", "CHECKING", None, "USD", "ACTIVE", DAY, "B-1") for a in ("A-1", "A-2")], DIM_ACCOUNT)
    return customers, accounts, spark.createDataFrame([("T-1", "A-1", "A-9", None, "USD", "ATM", DAY, "OK")], FACT_TXN)


@pytest.fixture
def feeds(spark):
    """Made-up files: a new account, two transactions, and a file that only the warehouse lacks."""
    account = spark.createDataFrame([("a", 2, "A-9", "C-1", "loan", "EUR", "1", "active", "2021-01-01", None)], ACCOUNT)
    txn = spark.createDataFrame([("t", 2, "T-2", "A-1", "A-9", "10", "USD", "WIRE", "2021-02-01T00:00:00", "ok"),
                                 ("t", 3, "T-3", "A-1", "A-404", "10", "USD", "WIRE", "2021-02-01T00:00:00", "ok"),
                                 ("w", 2, "T-4", "A-1", "A-2", "10", "USD", "WIRE", "2021-02-01T00:00:00", "ok")], TXN)
    landing = spark.createDataFrame([(f, e, DAY.date()) for f, e in (("a", "account"), ("t", "txn"), ("w", "txn"))],
                                    "file_name string, entity string, batch_date date")
    loaded = spark.createDataFrame([("w", "graph"), ("a", "warehouse")], "file_name string, target string")
    return Feeds(spark.createDataFrame([], CUSTOMER), account, txn, landing, loaded)


def files_below(root):
    return {str(f): f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}


def test_loads_add_to_a_stored_graph(spark, tmp_path, bank, feeds):
    store = open_graph(spark, str(tmp_path / "graph"), *bank)
    before = files_below(tmp_path / "graph")
    version = load_graph(spark, store, feeds, str(tmp_path / "work"))
    new = {(r["name"], r["src_id"], r["dst_id"]) for r in rows_of(store.added(version)).collect()}
    assert new == {("Account", "A-9", None), ("OWNS", "C-1", "A-9"), ("Transaction", "T-2", None), ("SENT", "A-1", "T-2"),
                   ("TO", "T-2", "A-9"), ("TRANSFERS_TO", "A-1", "A-9"), ("DENOMINATED_IN", "T-2", "USD"), ("Currency", "EUR", None),
                   ("USES_CURRENCY", "A-9", "EUR"), ("Channel", "WIRE", None), ("VIA_CHANNEL", "T-2", "WIRE")}
    # T-1 was stored without its account; that account's arrival does not bring it back.
    assert store.table("Transaction").count() == 1
    after = files_below(tmp_path / "graph")
    assert before.items() <= after.items()

    again = GraphStore(spark, store.root)  # as the next run finds it
    assert load_graph(spark, again, feeds, str(tmp_path / "second")) is None
    assert files_below(tmp_path / "graph") == after


def test_properties_follow_the_latest_load(spark, tmp_path, bank, feeds):
    store = open_graph(spark, str(tmp_path / "graph"), *bank)
    row = lambda name, currency: spark.createDataFrame([(name, 2, "A-1", "C-1", "loan", currency, "1", None, "2021-01-01", "B-1")], ACCOUNT)
    for name, currency in (("x", "EUR"), ("y", "USD"), ("z", "GBP")):
        feeds.account, feeds.landing_files = row(name, currency), feeds.landing_files.where("false").union(
            spark.createDataFrame([(name, "account", DAY.date())], feeds.landing_files.schema))
        load_graph(spark, store, feeds, str(tmp_path / name))
        account = {r.account_id: (r.currency, r.status) for r in store.table("Account").collect()}
        assert account == {"A-1": (currency, None), "A-2": ("USD", "ACTIVE")}
    assert {r.currency for r in store.table("USES_CURRENCY").where("account_id = 'A-1'").collect()} == {"USD", "EUR", "GBP"}


def test_batch_gives_each_target_the_files_it_lacks(spark, tmp_path, bank, feeds):
    for table, rows in zip(("dim_customer", "dim_account", "fact_txn"), bank):
        rows.write.parquet(str(tmp_path / table))
    store = WarehouseStore(spark, str(tmp_path / "warehouse"))
    store.bootstrap({t: str(tmp_path / t) for t in ("dim_customer", "dim_account", "fact_txn")})
    graph = open_graph(spark, str(tmp_path / "graph"), *bank)
    broken = replace(feeds, txn=feeds.txn.withColumn("txn_id", F.lit("T" * 31)))
    report = {r.step: r for r in run_batch(spark, broken, store, graph, str(tmp_path / "one"), quarantine=False).collect()}
    assert [r.status for r in report.values()] == ["ok", "ok", "failed", "skipped"] and "LoadRejected" in report["warehouse"].detail
    assert store.version() == 0 and graph.version() == 1
    # The graph has its files now; the warehouse still lacks both of its own.
    report = {r.step: r for r in run_batch(spark, feeds, store, graph, str(tmp_path / "two")).collect()}
    assert report["graph"].detail == "nothing pending" and report["retire"].detail == "still pending: graph=0, warehouse=0"
    assert {r.txn_id for r in store.table("fact_txn").collect()} == {"T-1", "T-2", "T-3", "T-4"}


def test_unreadable_state_is_an_error(spark, tmp_path, bank):
    store = open_graph(spark, str(tmp_path / "graph"), *bank)
    for file in Path(store.root, "manifest").rglob("*part-*"):
        file.unlink() if file.name.startswith(".") else file.write_bytes(b"damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        GraphStore(spark, store.root).version()


def test_rows_without_time_are_counted(spark):
    fact = spark.createDataFrame([(None,), (dt.datetime(2021, 1, 5),), (None,)], "timestamp timestamp_ntz")
    assert [tuple(r) for r in partitions.partition_counts(fact).collect()] == [(dt.date(2021, 1, 1), 1), (None, 2)]


def test_plain_local_session_writes(small_dir):
    code = ("from pyspark.sql import SparkSession; from ledgerline.plans.cleaning_jobs import run_clean_customers; "
            "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); "
            f"print('rows', run_clean_customers(s, {small_dir!r}).count())")
    done = subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).parent.parent, capture_output=True, text=True, timeout=120)
    assert "rows" in done.stdout, done.stderr[-2000:]
