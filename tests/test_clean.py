"""Cleaners checked against brute-force Python over small rows built here (odd rows included)."""
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.operators import clean
from ledgerline.sources.tables import feed_rows, read_feed

CUSTOMER = ("file_name string, line_no long, customer_id string, name string, dob string, kyc_status string, "
            "email string, phone string, address string, country string")
TXN = ("file_name string, line_no long, txn_id string, src_account_id string, dst_account_id string, "
       "amount string, currency string, channel string, ts string, status string")


def test_first_non_null_per_column(spark):
    # made-up customer rows for the test
    rows = [
        ("f1", 2, " c-1 ", "ann  lee", None, "verified", None, None, "1 Main  St", "usa"),
        ("f1", 3, "C-1", "Other Name", "2/3/1991", None, "A@B.COM", "(202) 555-0143", None, None),
        ("f0", 9, "c-1", None, None, None, None, None, None, "Peru"),
        ("f1", 4, None, "no id", None, None, None, None, None, None),
        ("f2", 2, "C-2", "NA", "", "", "", "", "", ""),
    ]
    out = {r.customer_id: r for r in clean.clean_customers(feed_rows(spark.createDataFrame(rows, CUSTOMER),
                                                                     "customer")).collect()}
    assert set(out) == {"C-1", "C-2"}
    c1 = out["C-1"]
    assert (c1.name, c1.kyc_status, c1.email, c1.phone, c1.address, c1.country) == (
        "Ann Lee", "VERIFIED", "a@b.com", "+12025550143", "1 Main St", "Peru")
    assert str(c1.dob) == "1991-02-03"
    assert out["C-2"].name is None and out["C-2"].country is None


def test_clean_customers_matches_brute_force(spark, small_dir):
    feed = read_feed(spark, small_dir, "customer")
    std = clean.standardize_customers(feed).collect()
    groups = defaultdict(list)
    for r in std:
        if r.customer_id is not None:
            groups[r.customer_id].append(r)
    expected = {}
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r.file_name, r.line_no))
        expected[key] = tuple(next((getattr(r, c) for r in rs if getattr(r, c) is not None), None)
                              for c in clean.CUSTOMER_COLS[1:])
    got = {r.customer_id: tuple(r[1:]) for r in clean.clean_customers(feed).collect()}
    assert got == expected


def test_exact_repeats_collapse_to_first(spark, small_dir):
    feed = read_feed(spark, small_dir, "txn")
    std = clean.standardize_transactions(feed).collect()
    first = {}
    counts = defaultdict(int)
    for r in sorted(std, key=lambda r: (r.file_name, r.line_no)):
        key = tuple(r[2:])
        counts[key] += 1
        first.setdefault(key, (r.file_name, r.line_no))
    got = clean.collapse_exact_repeats(clean.standardize_transactions(feed), clean.TXN_COLS, "n_copies").collect()
    assert len(got) == len(first)
    for r in got:
        key = tuple(r[2:10])
        assert first[key] == (r.file_name, r.line_no)
        assert counts[key] == r.n_copies


def test_repeats_differing_only_in_case_are_one(spark):
    # made-up transaction rows for the test
    rows = [("f", 2, "t-1", "a-1", "a-2", "5", "usd", "atm", "2021-01-01T00:00:00", "ok"),
            ("f", 3, " T-1 ", "A-1", "A-2", "$5.00", "USD", "ATM ", "2021-01-01 00:00:00", "OK"),
            ("f", 4, "T-1", "A-1", "A-2", "6", "USD", "ATM", "2021-01-01T00:00:00", "OK")]
    out = clean.clean_transactions_lenient(feed_rows(spark.createDataFrame(rows, TXN), "txn")).collect()
    assert sorted((r.line_no, str(r.amount)) for r in out) == [(2, "5.00"), (4, "6.00")]


def test_strict_cascade_drops_dependants(spark):
    # made-up rows: account A-9 belongs to an unknown customer, T-9 uses it
    customers = spark.createDataFrame([("c", 2, "C-1", "x", None, None, None, None, None, None)], CUSTOMER)
    accounts = spark.createDataFrame(
        [("a", 2, "A-1", "C-1", "checking", "gbp", "1", "active", "2021-01-01", "B-1"),
         ("a", 3, "A-2", "c-1", "savings", "eur", "2", "none", "soon", "B-1"),
         ("a", 4, "A-9", "C-404", "loan", "usd", "3", "active", "2021-01-01", "B-2"),
         ("a", 5, "A-1", "C-1", "checking", "gbp", "1", "active", "2021-01-01", "B-1")],
        "file_name string, line_no long, account_id string, customer_id string, type string, currency string, "
        "balance string, status string, opened_at string, branch_id string")
    txns = spark.createDataFrame(
        [("t", 2, "T-1", "A-1", "A-2", "5", "gbp", "atm", "2021-01-01T00:00:00+01:00", "ok"),
         ("t", 3, "T-9", "A-1", "A-9", "5", "usd", "atm", "2021-01-01T00:00:00", "ok"),
         ("t", 4, "T-2", "A-1", "A-2", "bad", "usd", "atm", "2021-01-01T00:00:00", "ok")], TXN)
    c, a, t = clean.strict_cascade(feed_rows(customers, "customer"), feed_rows(accounts, "account"),
                                   feed_rows(txns, "txn"))
    accts = {(r.account_id, r.line_no, r.currency) for r in a.collect()}
    assert accts == {("A-1", 2, "USD"), ("A-2", 3, "EUR")}
    assert [r.opened_at for r in a.where(F.col("account_id") == "A-2").collect()] == [None]
    rows = t.collect()
    assert [(r.txn_id, r.currency, str(r.ts)) for r in rows] == [("T-1", "USD", "2020-12-31 23:00:00")]


def test_cleaning_of_transactions_compiles_and_builds_no_lists(spark, capsys):
    feed = feed_rows(spark.createDataFrame([], TXN), "txn")
    for strict in (False, True):
        clean.standardize_transactions(feed, strict).explain("codegen")
        code = capsys.readouterr().out
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000  # the JVM never compiles longer methods
        assert "regexp_extract_all" not in code  # a list of numbers for every row took most of the time
