"""Sinks and streams: idempotent writes, and restarts that neither lose nor
repeat a file."""
import datetime as dt

from ledgerline.sources.sinks import write_dated_batches
from ledgerline.sources.store import WarehouseStore
from ledgerline.streaming import alerts, ingest

FACT = ("txn_id string, src_account_id string, dest_account_id string, amount decimal(18,2), currency string, "
        "channel string, timestamp timestamp_ntz, status string")
FEED = ("file_name string, line_no long, txn_id string, src_account_id string, dst_account_id string, "
        "amount string, currency string, channel string, ts string, status string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dated_batches_replace_only_written_dates(spark, tmp_path):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    first = spark.createDataFrame([("a", 1, d1), ("b", 1, d2)], "file_name string, line_no long, batch_date date")
    write_dated_batches(spark, first, str(tmp_path / "out"))
    again = spark.createDataFrame([("c", 1, d2)], "file_name string, line_no long, batch_date date")
    back = rows_of(write_dated_batches(spark, again, str(tmp_path / "out")))
    assert back == [("a", 1, d1), ("c", 1, d2)]
    assert rows_of(write_dated_batches(spark, again, str(tmp_path / "out"))) == back


def land(spark, landing, delivery, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{landing}/delivery={delivery}")


def txn(file_name, line, txn_id, amount, ts="2021-05-01T10:00:00"):
    return (file_name, line, txn_id, "A-1", "A-2", amount, "USD", "ATM", ts, "OK")


# made-up landing files for the test
FILES = {
    "f1": [txn("f1", 2, "T-1", "1.00"), txn("f1", 3, "T-1", "1.00"), txn("f1", 4, "T-2", "2.00")],
    "f2": [txn("f2", 2, "T-1", "3.00", "2019-05-01T10:00:00"), txn("f2", 3, "T-3", "bad")],
    "f3": [txn("f3", 2, "T-2", "4.00"), txn("f3", 3, "T-4", "5.00")],
}


def test_ingest_restart_neither_loses_nor_repeats(spark, tmp_path):
    landing, out, state = tmp_path / "landing", tmp_path / "clean", tmp_path / "state"
    files = spark.createDataFrame([("f1", "txn", dt.date(2021, 5, 2)), ("f2", "txn", dt.date(2021, 5, 3)),
                                   ("f3", "txn", dt.date(2021, 5, 4))], "file_name string, entity string, batch_date date")
    land(spark, landing, "f1", FILES["f1"])
    land(spark, landing, "f2", FILES["f2"])
    ingest.start_ingest(spark, str(landing), files, str(out), str(state), max_files_per_trigger=1).awaitTermination()
    land(spark, landing, "f3", FILES["f3"])
    land(spark, landing, "f1-again", FILES["f1"])
    ingest.start_ingest(spark, str(landing), files, str(out), str(state), max_files_per_trigger=1).awaitTermination()
    got = rows_of(ingest.ingested(spark, str(out)).select("file_name", "line_no", "txn_id"))
    assert got == [("f1", 2, "T-1"), ("f1", 4, "T-2"), ("f2", 2, "T-1"), ("f2", 3, "T-3"), ("f3", 2, "T-2"),
                   ("f3", 3, "T-4")]


def test_streaming_upsert_restart_equals_one_run(spark, tmp_path):
    def run(root, steps):
        store = WarehouseStore(spark, str(root / "store"))
        base = root / "base"
        spark.createDataFrame([("T-9", "A-1", "A-2", None, "USD", None, dt.datetime(2020, 1, 1), None)],
                              FACT).write.parquet(str(base))
        store.bootstrap({"fact_txn": str(base)})
        for names in steps:
            for name in names:
                land(spark, root / "landing", name, FILES[name])
            ingest.upsert_landed(spark, str(root / "landing"), store, str(root / "ck"), max_files_per_trigger=1)
        return store

    stepped = run(tmp_path / "a", [["f1"], ["f3", "f2"]])
    at_once = run(tmp_path / "b", [["f1", "f2", "f3"]])
    assert rows_of(stepped.table("fact_txn")) == rows_of(at_once.table("fact_txn"))
    assert rows_of(stepped.table("daily_summary")) == rows_of(at_once.table("daily_summary"))
    amounts = {r.txn_id: str(r.amount) for r in stepped.table("fact_txn").collect()}
    assert amounts == {"T-1": "3.00", "T-2": "4.00", "T-3": "None", "T-4": "5.00", "T-9": "None"}
    # Three batches came, and two of them touch the same month; the run rewrote it once.
    months = [e.part for e in at_once.entries() if e.table_name == "fact_txn" and e.location and "changes" not in e.location and e.part]
    assert len(months) == len(set(months)) > 0


def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    blocked = spark.createDataFrame([("A-2",)], "account_id string")
    # Made-up files; T-1 reaches the blocked account in the second one, and again later.
    rows = lambda name, *found: [(name, line, i, a, b, "1.00", "usd", None, None, None) for line, (i, a, b) in enumerate(found, 2)]
    files = {"f1": rows("f1", ("T-1", "A-1", "A-3"), ("T-2", "A-2", "A-2"), (None, "A-2", "A-1"), ("T-4", None, "A-1")),
             "f2": rows("f2", ("T-1", "A-2", "A-9"), ("T-3", None, "A-2")), "f3": rows("f3", ("T-1", "A-1", "A-2"), ("T-2", "A-1", "A-2"))}
    want = [("T-1", "f2", 2, True, False), ("T-2", "f1", 3, True, True), ("T-3", "f2", 3, False, True)]
    for steps in (["f1", "f2", "f3"],), (["f1"], ["f2"], ["f3"]), (["f3"], ["f1", "f2"]):
        base = tmp_path / str(len(steps)) / steps[0][0]
        for names in steps:
            for name in names:
                land(spark, base / "landing", name, files[name])
                land(spark, base / "landing", f"{name}-again", files[name])
            alerts.start_alerts(spark, str(base / "landing"), blocked, str(base / "out"), str(base / "state"), 3).awaitTermination()
        assert rows_of(alerts.alerts(spark, str(base / "out")).select("txn_id", "file_name", "line_no", "src_blocked", "dst_blocked")) == want


def test_ingested_files_are_archived(spark, tmp_path):
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    files = spark.createDataFrame([(f, "txn", dt.date(2021, 5, 2)) for f in FILES], "file_name string, entity string, batch_date date")
    for names in (["f1"], ["f2"], ["f3"]):  # a batch archives the files of the batch before
        land(spark, landing, names[0], FILES[names[0]])
        ingest.start_ingest(spark, str(landing), files, str(tmp_path / "clean"), str(tmp_path / "state"), archive_dir=str(archive)).awaitTermination()
    assert {"delivery=f1"} <= {f.parent.name for f in archive.rglob("*.parquet")}
    assert not list((landing / "delivery=f1").glob("*.parquet"))
    assert ingest.ingested(spark, str(tmp_path / "clean")).count() == 6


def test_a_batch_writes_each_date_once(spark, tmp_path):
    names = [f"f{i}" for i in range(12)]
    files = spark.createDataFrame([(n, "txn", dt.date(2021, 5, 1 + i % 3)) for i, n in enumerate(names)], "file_name string, entity string, batch_date date")
    spark.createDataFrame([txn(n, line, f"T-{n}-{line}", "1.00") for n in names for line in range(2, 22)], FEED).write.parquet(str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with more rows than one task takes
    try:
        ingest.start_ingest(spark, str(tmp_path / "landing"), files, str(tmp_path / "clean"), str(tmp_path / "state")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ingest.ingested(spark, str(tmp_path / "clean")).count() == 240
    assert len(list((tmp_path / "clean").rglob("*.parquet"))) == 3
