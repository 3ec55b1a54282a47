"""Late owners and account versions against plain versions on small made-up rows."""
import datetime as dt
import random

from ledgerline.plans.account_jobs import TRACKED, account_versions, load_with_late_owners
from ledgerline.plans.warehouse import Feeds
from ledgerline.sources.store import WarehouseStore
from tests.test_graph import ACCOUNT, CUSTOMER

D = [dt.datetime(2021, 1, d) for d in range(1, 10)]


def customer(file, line, i, name="Ann"):
    return (file, line, i, name, None, None, None, None, None, None)


def account(file, line, i, owner, kind="loan"):
    return (file, line, i, owner, kind, "USD", "1", None, "2021-01-01", None)


# Made-up files: name -> (entity, day it arrived, rows)
FILES = {
    "a1": ("account", 1, [account("a1", 2, "A-1", "C-1"), account("a1", 2, "A-1", "C-1"), account("a1", 3, "A-2", "C-2"), account("a1", 4, "A-3", "C-9"),
                          account("a1", 5, "A-4", "C-0"), account("a1", 6, "A-5", None)]),
    "c2": ("customer", 2, [customer("c2", 2, "C-1"), customer("c2", 3, "C-2", "x" * 201)]),
    "a3": ("account", 3, [account("a3", 2, "A-1", "C-0", "newer"), account("a3", 3, "A-6", "C-2"), account("a3", 4, "A-7", "C-2", "k" * 31)]),
    "c4": ("customer", 4, [customer("c4", 2, "C-2")]),
}
WANT = {  # held_on, loaded_on, is_current
    ("a1", 2): (1, 2, False), ("a1", 3): (1, 4, True), ("a1", 4): (1, None, False), ("a3", 3): (3, 4, True),
}


def feeds(spark, names):
    chosen = [(n, *FILES[n]) for n in names]
    rows = lambda entity, schema: spark.createDataFrame([r for _, e, _, found in chosen if e == entity for r in found], schema)
    landing = spark.createDataFrame([(n, e, D[0].date(), D[day]) for n, e, day, _ in chosen] + [(n, e, D[0].date(), D[8]) for n, e, _, _ in chosen],
                                    "file_name string, entity string, batch_date date, arrived_at timestamp_ntz")
    return Feeds(rows("customer", CUSTOMER), rows("account", ACCOUNT), None, landing, spark.createDataFrame([], "file_name string, target string"))


def store_at(spark, path):
    store = WarehouseStore(spark, str(path / "store"))
    store.commit(0, [store.write_whole("dim_customer", spark.createDataFrame(
        [("C-0", *[None] * 7)], store.table("dim_customer").schema), 0)])
    return store


def outcome(rows):
    day = lambda d: d and (d - D[0].date()).days
    return {(r.file_name, r.line_no): (day(r.held_on), day(r.loaded_on), r.is_current) for r in rows.collect()}


def test_accounts_wait_for_their_owner(spark, tmp_path):
    once = store_at(spark, tmp_path / "once")
    assert outcome(load_with_late_owners(spark, once, feeds(spark, FILES))) == WANT
    # The same files in two loads: what waits stays in the store, and leaves it when the owner comes.
    twice = store_at(spark, tmp_path / "twice")
    load_with_late_owners(spark, twice, feeds(spark, ["a1", "c2", "a3"]))
    assert {r.account_id for r in twice.table("held_accounts").collect()} == {"A-2", "A-3", "A-6"}
    late = outcome(load_with_late_owners(spark, twice, feeds(spark, FILES)))
    assert late == {k: v for k, v in WANT.items() if k != ("a1", 2)}
    for store in (once, twice):
        assert {(r.account_id, r.type) for r in store.table("dim_account").collect()} == {
            ("A-1", "Newer"), ("A-2", "Loan"), ("A-4", "Loan"), ("A-6", "Loan")}
        assert [r.account_id for r in store.table("held_accounts").collect()] == ["A-3"]


def plain_versions(stored, rows):
    out = []
    for i in {r[0] for r in stored} | {r[0] for r in rows}:
        steps = [(None, r[1]) for r in stored if r[0] == i]
        for day in sorted({r[1] for r in rows if r[0] == i}):
            steps.append((day, max((r for r in rows if r[:2] == (i, day)), key=lambda r: r[2:4])[4]))
        kept = [s for n, s in enumerate(steps) if not n or s[1] != steps[n - 1][1]]
        out += [(i, owner, start, end) for (start, owner), end in zip(kept, [s[0] for s in kept[1:]] + [None])]
    return sorted(out, key=str)


def test_versions_equal_plain_history(spark):
    pick = random.Random(6)
    stored = [(f"A-{i}", pick.choice(["C-1", None])) for i in range(6)]
    rows = [(f"A-{pick.randrange(12)}", D[pick.randrange(5)].date(), pick.choice("fg"), line, pick.choice(["C-1", "C-2", None])) for line in range(80)]
    rest = "".join(f", {c} {'timestamp_ntz' if c == 'opened_at' else 'string'}" for c in TRACKED[1:])
    blank = [None] * (len(TRACKED) - 1)
    got = account_versions(
        spark.createDataFrame([(*r, *blank) for r in stored], "account_id string, customer_id string" + rest),
        spark.createDataFrame([(*r, *blank) for r in rows], "account_id string, batch_date date, file_name string, line_no long, customer_id string" + rest))
    found = [(r.account_id, r.customer_id, r.valid_from, r.valid_to) for r in got.collect()]
    assert sorted(found, key=str) == plain_versions(stored, rows)
