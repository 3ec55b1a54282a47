"""Warehouse loads, the daily summary and the reports: laws and brute-force checks."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import partitions
from ledgerline.plans import reports, warehouse
from ledgerline.plans.warehouse_jobs import feeds_of, stored_store
from ledgerline.sources.schemas import DIM_CUSTOMER
from ledgerline.sources.store import BUCKETS, WarehouseStore
from ledgerline.sources.tables import read_table

FACT = ("txn_id string, src_account_id string, dest_account_id string, amount decimal(18,2), currency string, "
        "channel string, timestamp timestamp_ntz, status string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_currency_mismatch_three_valued(spark):
    # made-up accounts and transactions for the test
    accounts = spark.createDataFrame(
        [("A-U", "C", "t", None, "USD", None, None, None), ("A-E", "C", "t", None, "EUR", None, None, None),
         ("A-N", "C", "t", None, None, None, None, None)],
        "account_id string, customer_id string, type string, balance decimal(10,2), currency string, "
        "status string, opened_at timestamp_ntz, branch_id string")
    ts = dt.datetime(2021, 1, 1)
    fact = spark.createDataFrame([
        ("1", "A-U", "A-U", None, "USD", None, ts, None), ("2", "A-U", "A-U", None, "EUR", None, ts, None),
        ("3", "A-U", "A-E", None, "USD", None, ts, None), ("4", "A-N", "A-U", None, "USD", None, ts, None),
        ("5", "A-N", "A-E", None, "USD", None, ts, None), ("6", "A-X", "A-E", None, "USD", None, ts, None)], FACT)
    got = sorted(r.txn_id for r in reports.currency_mismatch(fact, accounts).collect())
    assert got == ["2", "3", "5"]


def test_month_partition_boundaries(spark):
    fact = spark.createDataFrame([
        ("1", "a", "b", None, None, None, dt.datetime(1970, 1, 1), None),
        ("2", "a", "b", None, None, None, dt.datetime(2019, 12, 31, 23, 59, 59), None),
        ("3", "a", "b", None, None, None, dt.datetime(2020, 1, 1), None),
        ("4", "a", "b", None, None, None, None, None)], FACT)
    months = {r.txn_id: r.txn_month for r in partitions.with_txn_month(fact).collect()}
    assert months == {"1": dt.date(2019, 12, 1), "2": dt.date(2019, 12, 1), "3": dt.date(2020, 1, 1), "4": None}
    assert {r.txn_id for r in partitions.month_rows(fact, dt.date(2019, 12, 1)).collect()} == {"1", "2"}


def test_partition_scan_prunes_and_pushes_down(spark, tmp_path):
    fact = spark.createDataFrame([("1", "a", "b", None, None, None, dt.datetime(2023, 3, 5), None),
                                  ("2", "a", "b", None, None, None, dt.datetime(2023, 4, 5), None)], FACT)
    partitions.write_by_month(fact, str(tmp_path / "fact"))
    stored = spark.read.parquet(str(tmp_path / "fact"))
    plan = partitions.month_rows(stored, dt.date(2023, 3, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in plan and "PushedFilters" in plan
    ranged = partitions.time_range(stored, dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 31))
    assert [r.txn_id for r in ranged.collect()] == ["1"]


def test_load_is_idempotent_and_last_version_wins(spark, small_dir):
    store = stored_store(spark, small_dir)
    feeds = feeds_of(spark, small_dir)
    first = warehouse.load_pending(spark, store, feeds)
    fact1 = rows_of(first.tables["fact_txn"])
    assert fact1 == rows_of(warehouse.upserted_fact(read_table(spark, small_dir, "wh_txn"), feeds))
    report = {r.entity: r for r in first.report.collect()}
    assert all(r.n_after == r.n_before + r.n_inserted for r in report.values())
    second = warehouse.load_pending(spark, store, feeds)
    assert {r.entity: (r.n_inserted, r.n_updated, r.n_rejected) for r in second.report.collect()} == {
        "customer": (0, 0, 0), "account": (0, 0, 0), "txn": (0, 0, 0)}
    assert rows_of(second.tables["fact_txn"]) == fact1


def test_versions_a_b_a_leave_b(spark, tmp_path):
    # made-up feed: one transaction id sent as A, then B, then A again in one file
    def txn(line, amount):
        return ("landing/txn/t_1.csv", line, "T-1", "A-1", "A-2", amount, "USD", "ATM", "2021-05-01T10:00:00", "OK")
    txn_feed = spark.createDataFrame([txn(2, "1.00"), txn(3, "2.00"), txn(4, "1.00")],
                                     "file_name string, line_no long, txn_id string, src_account_id string, "
                                     "dst_account_id string, amount string, currency string, channel string, "
                                     "ts string, status string")
    landing = spark.createDataFrame([("landing/txn/t_1.csv", "txn", dt.date(2021, 5, 2))],
                                    "file_name string, entity string, batch_date date")
    empty = spark.createDataFrame([], "file_name string, target string")
    none = spark.createDataFrame([], "file_name string, line_no long")
    feeds = warehouse.Feeds(none, none, txn_feed, landing, empty)
    fact = warehouse.upserted_fact(spark.createDataFrame([], FACT), feeds)
    assert [str(r.amount) for r in fact.collect()] == ["2.00"]


def test_moved_row_empties_its_old_month(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    v0 = spark.createDataFrame([("1", "a", "b", None, "USD", None, dt.datetime(2021, 1, 5), None),
                                ("2", "a", "b", None, "USD", None, dt.datetime(2021, 2, 5), None)], FACT)
    v0.write.parquet(str(tmp_path / "v0"))
    store.bootstrap({"fact_txn": str(tmp_path / "v0")})
    winners = spark.createDataFrame([("1", "a", "b", None, "USD", None, dt.datetime(2021, 2, 6), None)], FACT)
    manifest = warehouse.write_fact_upsert(store, store.table("fact_txn"), winners, 1)
    store.commit(1, manifest)
    assert {(m, loc is None) for _, _, m, loc in manifest} == {("2021-01-01", True), ("2021-02-01", False)}
    got = {r.txn_id: r.timestamp for r in store.table("fact_txn").collect()}
    assert got == {"1": dt.datetime(2021, 2, 6), "2": dt.datetime(2021, 2, 5)}


def test_daily_rollup_matches_brute_force(spark, small_dir):
    fact = read_table(spark, small_dir, "wh_txn")
    totals = {}
    for r in fact.collect():
        key = (r.timestamp.date() if r.timestamp else None, r.currency)
        s, n = totals.get(key, (None, 0))
        if r.amount is not None:
            s = r.amount if s is None else s + r.amount
        totals[key] = (s, n + 1)
    got = {(r.txn_day, r.currency): (r.total_amt, r.txn_cnt) for r in reports.daily_rollup(fact).collect()}
    assert got == totals


# ----- loads that fail, and reports after loads ------------------------------------------------
@pytest.fixture
def store(spark, tmp_path):
    """Made-up fact of two months."""
    rows = [("1", "a", "b", None, "USD", None, dt.datetime(2021, 1, 5), None), ("2", "a", "b", None, "USD", None, dt.datetime(2021, 2, 5), None)]
    spark.createDataFrame(rows, FACT).write.parquet(str(tmp_path / "v0"))
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.bootstrap({"fact_txn": str(tmp_path / "v0")})
    return store


def txn_files(spark, files):
    """Feeds with one made-up transaction a file: name -> (txn_id, time)."""
    rows = [(name, 2, i, "A-1", "A-2", "1.00", "USD", "ATM", ts, "OK") for name, (i, ts) in files.items()]
    feed = spark.createDataFrame(rows, "file_name string, line_no long, txn_id string, src_account_id string, dst_account_id string, "
                                       "amount string, currency string, channel string, ts string, status string")
    landing = spark.createDataFrame([(name, "txn", dt.date(2021, 5, 2)) for name in files], "file_name string, entity string, batch_date date")
    none = spark.createDataFrame([], "file_name string, line_no long")
    return warehouse.Feeds(none, none, feed, landing, spark.createDataFrame([], "file_name string, target string"))


def test_load_after_a_failed_one_repeats_no_row(spark, store, monkeypatch):
    first = {"f1": ("3", "2021-03-05T00:00:00"), "f2": ("4", "2021-04-05T00:00:00")}
    with monkeypatch.context() as broken:
        broken.setattr(WarehouseStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.load_pending(spark, store, txn_files(spark, first), entities=("txn",))
    # A later file moves transaction 3 to another month before the load is tried again.
    again = WarehouseStore(spark, store.root)
    warehouse.load_pending(spark, again, txn_files(spark, first | {"f3": ("3", "2021-05-05T00:00:00")}), entities=("txn",))
    assert sorted((r.txn_id, r.timestamp.month) for r in again.table("fact_txn").collect()) == [("1", 1), ("2", 2), ("3", 5), ("4", 4)]


def test_report_reads_only_changed_months_from_the_fact(spark, store):
    warehouse.store_summary(store)
    load = lambda files, **how: warehouse.load_pending(spark, store, txn_files(spark, files), entities=("txn",), **how)
    load({"f1": ("1", "2021-03-05T00:00:00")})
    report = warehouse.daily_report(store)
    assert rows_of(report) == rows_of(reports.daily_rollup(store.table("fact_txn")))
    assert {r.txn_day.month for r in report.collect()} == {2, 3}
    read = [f for f in report.inputFiles() if "daily_summary" not in f]
    assert read and all("txn_month=2021-03-01" in f or "v=2" in f for f in read)
    # A load that refreshes a summary which lags builds it anew; the next one applies its changes only.
    for name, ts in (("f2", "2021-04-05T00:00:00"), ("f3", "2021-02-07T00:00:00")):
        load({name: ("5", ts)}, with_summary=True)
        report = warehouse.daily_report(store)
        assert rows_of(report) == rows_of(reports.daily_rollup(store.table("fact_txn")))
        assert all("daily_summary" in f for f in report.inputFiles())


def test_a_small_load_rewrites_few_buckets(spark, tmp_path):
    ids = spark.range(2000).select(F.concat(F.lit("C-"), "id").alias("customer_id"))
    full = lambda rows: rows.select("customer_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in DIM_CUSTOMER.fields[1:]])
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.commit(0, warehouse.write_dim_upsert(store, "dim_customer", full(ids), 0))
    ten = full(ids.limit(9).union(spark.createDataFrame([("C-new",)], ids.schema)))
    written = warehouse.write_dim_upsert(store, "dim_customer", ten.withColumn("name", F.lit("Ann")), 1)
    store.commit(1, written)
    assert len(written) <= 10 < BUCKETS
    assert store.table("dim_customer").count() == 2001 and store.table("dim_customer").where("name = 'Ann'").count() == 10
