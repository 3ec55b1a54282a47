"""Delivered CSV texts read by header name and checked against the feeds, on made-up files."""
import datetime as dt

from ledgerline.plans import warehouse_jobs
from ledgerline.sources.deliveries import FIELDS, check_against_feeds, delivered_lines
from ledgerline.sources.tables import FEED_FIELDS

EARLY, LATE = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)


def feed(spark, entity, rows):
    fields = FEED_FIELDS[entity]
    return spark.createDataFrame([(r["file_name"], r["line_no"], *(r.get(f) for f in fields)) for r in rows],
                                 "file_name string, line_no long, " + ", ".join(f"{f} string" for f in fields))


def test_layouts_quotes_and_feed_check(spark):
    # made-up deliveries: an account layout without balance, and a transaction layout with unnamed columns
    files = spark.createDataFrame([
        ("a.csv", EARLY, 'account_id,opened_at,status\nA-1, 2021 ,NULL\nA-2,"x, ""y""",OPEN\n'),
        ("a.csv", LATE, 'account_id,opened_at,status\nA-1, 2021 ,NULL\n'),
        ("t.csv", EARLY, "txn_id,amount,,\nT-1,5,,\nT-2,,,\nT-3,7,,\n")], "file_name string, arrived_at timestamp_ntz, content string")
    feeds = {"customer": feed(spark, "customer", []),
             "account": feed(spark, "account", [
                 {"file_name": "a.csv", "line_no": 2, "account_id": "A-1", "opened_at": " 2021 ", "balance": "not in the header"},
                 {"file_name": "a.csv", "line_no": 3, "account_id": "A-2", "opened_at": "x", "status": "OPEN"}]),
             "txn": feed(spark, "txn", [{"file_name": "t.csv", "line_no": 2, "txn_id": "T-1", "amount": "5"},
                                        {"file_name": "t.csv", "line_no": 3, "txn_id": "T-2", "amount": "NaN"}])}
    out = check_against_feeds(delivered_lines(files), feeds)
    assert out.columns == ["file_name", "arrived_at", "line_no", *FIELDS, "in_feed"]
    got = {(r.file_name, r.arrived_at, r.line_no): (r.account_id or r.txn_id, r.opened_at or r.amount, r.status, r.in_feed) for r in out.collect()}
    assert got == {
        ("a.csv", EARLY, 2): ("A-1", " 2021 ", None, True), ("a.csv", LATE, 2): ("A-1", " 2021 ", None, True),
        ("a.csv", EARLY, 3): ("A-2", 'x, "y"', "OPEN", False), ("t.csv", EARLY, 2): ("T-1", "5", None, True),
        ("t.csv", EARLY, 3): ("T-2", None, None, True), ("t.csv", EARLY, 4): ("T-3", "7", None, False)}


def test_most_delivered_lines_are_in_the_feeds(spark, small_dir):
    lines = warehouse_jobs.run_raw_csv_scan(spark, small_dir)
    counts = {r.in_feed: r["count"] for r in lines.groupBy("in_feed").count().collect()}
    assert counts[True] > 50 * counts.get(False, 0)


def test_report_after_a_load_ignores_the_old_summary(spark, small_dir):
    got = [tuple(r) for r in warehouse_jobs.run_summary_read_stale(spark, small_dir).collect()]
    fact = warehouse_jobs.run_upsert_transactions(spark, small_dir)
    assert got == [tuple(r) for r in warehouse_jobs.reports.daily_rollup(fact).collect()]
    assert got != [tuple(r) for r in warehouse_jobs.run_summary_read(spark, small_dir).collect()]
