"""Graph existence rules and reports over small made-up feeds."""
import datetime as dt

from ledgerline.operators import graph as g
from ledgerline.operators import clean
from ledgerline.sources.sinks import materialize
from ledgerline.sources.tables import feed_rows

ACCOUNT = ("file_name string, line_no long, account_id string, customer_id string, type string, currency string, "
           "balance string, status string, opened_at string, branch_id string")
TXN = ("file_name string, line_no long, txn_id string, src_account_id string, dst_account_id string, "
       "amount string, currency string, channel string, ts string, status string")
CUSTOMER = ("file_name string, line_no long, customer_id string, name string, dob string, kyc_status string, "
            "email string, phone string, address string, country string")


def build(spark, stage=None):
    # made-up feeds for the test
    customers = spark.createDataFrame([("c", 2, "C-1", "ann", None, None, None, None, None, "USA"),
                                       ("c", 3, "C-2", "bob", None, None, None, None, None, "Peru")], CUSTOMER)
    accounts = spark.createDataFrame([
        ("a", 2, "A-1", "C-1", "checking", "USD", "1", "active", "2021-01-01", "B-1"),
        ("a", 3, "A-2", "C-404", "savings", "EUR", "1", "active", "2021-01-01", "B-04"),
        ("a", 4, "A-1", "C-1", "checking", "USD", "1", "active", "2022-01-01", "B-4"),
        ("a", 5, "A-3", "C-2", "loan", "usd", "1", "active", "2021-01-01", None),
        ("a", 6, "A-3", "C-1", "loan", "usd", "1", "active", "2021-01-01", None)], ACCOUNT)
    txns = spark.createDataFrame([
        ("t", 2, "T-1", "A-1", "A-2", "10", "GBP", "ATM", "2021-02-01T00:00:00", "ok"),
        ("t", 3, "T-2", "A-1", "A-404", "20", "USD", "WIRE", "2021-02-01T00:00:00", "ok"),
        ("t", 4, "T-1", "A-1", "A-3", "30", "USD", "ATM", "2021-02-01T00:00:00", "ok"),
        ("t", 5, "T-3", "A-3", "A-1", None, "EUR", "POS", "2021-02-01T00:00:00", "ok")], TXN)
    return g.build_graph(clean.clean_customers(feed_rows(customers, "customer")),
                         clean.clean_accounts_lenient(feed_rows(accounts, "account")),
                         clean.clean_transactions_lenient(feed_rows(txns, "txn")), stage=stage)


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_existence_rules(spark):
    graph = build(spark)
    assert keys(graph.account, "account_id") == [("A-1",), ("A-2",), ("A-3",)]
    assert keys(graph.owns, "customer_id", "account_id", "opened_at") == [
        ("C-1", "A-1", dt.datetime(2021, 1, 1)), ("C-1", "A-1", dt.datetime(2022, 1, 1)),
        ("C-1", "A-3", dt.datetime(2021, 1, 1)), ("C-2", "A-3", dt.datetime(2021, 1, 1))]
    assert keys(graph.transaction, "txn_id") == [("T-1",), ("T-3",)]
    assert [str(r.amount) for r in graph.transaction.where("txn_id = 'T-1'").collect()] == ["30.00"]
    assert keys(graph.to, "txn_id", "dst_account_id") == [("T-1", "A-2"), ("T-1", "A-3"), ("T-3", "A-1")]
    assert keys(graph.channel, "channel") == [("ATM",), ("POS",), ("WIRE",)]
    assert keys(graph.via_channel, "txn_id", "channel") == [("T-1", "ATM"), ("T-3", "POS")]
    assert keys(graph.currency, "currency") == [("EUR",), ("USD",)]
    assert keys(graph.denominated_in, "txn_id", "currency") == [("T-1", "USD"), ("T-3", "EUR")]
    assert keys(graph.opened_at, "account_id", "branch_id") == [("A-1", "B-1"), ("A-1", "B-4"), ("A-2", "B-04")]
    assert g.duplicate_keys(graph.nodes()).count() == 0


def test_only_repeated_transactions_are_grouped_again(spark, tmp_path):
    staged = []

    def stage(rows):
        staged.append(materialize(spark, rows, str(tmp_path / "between")))
        return staged[0]

    plain, graph = build(spark), build(spark, stage)
    assert {(r["txn_id"], r["_repeated"]) for r in staged[0].collect()} == {("T-1", True), ("T-3", False)}
    tables = lambda of: {**of.nodes(), **of.edges()}
    for name, rows in tables(plain).items():
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, tables(graph)[name].collect())), name


def test_single_transactions_are_not_looked_up_again(spark, tmp_path):
    # made-up feeds for the test
    customers = spark.createDataFrame([("c", 2, "C-1", *[None] * 7)], CUSTOMER)
    accounts = spark.createDataFrame([("a", 2, "A-1", "C-1", None, "USD", *[None] * 4), ("a", 3, "A-2", "C-1", None, "EUR", *[None] * 4)], ACCOUNT)
    txns = spark.createDataFrame([("t", 2, "T-1", "A-1", "A-2", "1", "USD", "ATM", None, None), ("t", 3, "T-1", "A-1", "A-404", "1", "EUR", "WEB", None, None),
                                  ("t", 4, "T-2", "A-1", "A-2", "1", "USD", "POS", None, None), ("t", 5, "T-3", "A-1", "A-404", "1", "USD", "POS", None, None)], TXN)
    feeds = [feed_rows(df, name) for df, name in ((customers, "customer"), (accounts, "account"), (txns, "txn"))]
    graph = g.build_graph(clean.clean_customers(feeds[0]), clean.clean_accounts_lenient(feeds[1]), clean.clean_transactions_lenient(feeds[2]),
                          stage=lambda rows: materialize(spark, rows, str(tmp_path / "between")))
    # A further row of an existing transaction counts, also where its own accounts do not exist.
    assert keys(graph.via_channel, "txn_id", "channel") == [("T-1", "ATM"), ("T-1", "WEB"), ("T-2", "POS")]
    assert keys(graph.denominated_in, "txn_id", "currency") == [("T-1", "EUR"), ("T-1", "USD"), ("T-2", "USD")]
    # Only further rows are grouped, so rows of single transactions come straight from the staged ones.
    assert "Union" in graph.via_channel._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_keys_are_reported(spark):
    nodes = {"Branch": spark.createDataFrame([("B-1",), ("B-2",), ("B-1",), ("B-1",)], "branch_id string"),
             "Channel": spark.createDataFrame([("ATM",), ("B-1",)], "channel string")}
    assert [tuple(r) for r in g.duplicate_keys(nodes).collect()] == [("Branch", "B-1", 3)]


def test_reports(spark):
    graph = build(spark)
    assert keys(g.accounts_per_customer(graph), "customer_id", "accounts_owned") == [("C-1", 3), ("C-2", 1)]
    assert keys(g.cross_currency_transfers(graph), "txn_id", "src_account_id", "dst_account_id") == [
        ("T-1", "A-1", "A-2")]
    top = {r.customer_id: str(r.total_txn) for r in g.top_customers_by_amount(graph).collect()}
    assert top == {"C-1": "60.00", "C-2": "0.00"}
    assert keys(g.multi_country_accounts(graph), "account_id", "n_countries") == [("A-3", 2)]
    assert g.vertices(graph).count() == 2 + 3 + 2 + 3 + 2 + 3 + 2


def test_replace_edges_keeps_only_latest(spark):
    # made-up feeds: account A-1 changes owner and opening time; T-1 is re-sent with a new endpoint
    customers = spark.createDataFrame([("c", 2, "C-1", "ann", None, None, None, None, None, None),
                                       ("c", 3, "C-2", "bob", None, None, None, None, None, None)], CUSTOMER)
    accounts = spark.createDataFrame([
        ("a", 2, "A-1", "C-1", "checking", "USD", "1", "active", "2021-01-01", "B-1"),
        ("a", 3, "A-1", "C-2", "checking", "EUR", "1", "active", "2022-01-01", "B-2"),
        ("a", 4, "A-2", "C-1", "loan", "USD", "1", "active", "2021-01-01", None),
        ("a", 5, "A-3", "C-1", "loan", "USD", "1", "active", "2021-01-01", None)], ACCOUNT)
    txns = spark.createDataFrame([
        ("t", 2, "T-1", "A-1", "A-2", "10", "USD", "ATM", "2021-02-01T00:00:00", "ok"),
        ("t", 3, "T-1", "A-1", "A-3", "10", "USD", "ATM", "2021-02-01T00:00:00", "ok")], TXN)
    args = (clean.clean_customers(feed_rows(customers, "customer")),
            clean.clean_accounts_lenient(feed_rows(accounts, "account")),
            clean.clean_transactions_lenient(feed_rows(txns, "txn")))
    kept = g.build_graph(*args)
    replaced = g.build_graph(*args, replace_edges=True)
    assert len(keys(kept.owns, "customer_id", "account_id")) == 4
    assert keys(replaced.owns, "customer_id", "account_id") == [("C-1", "A-2"), ("C-1", "A-3"), ("C-2", "A-1")]
    assert keys(replaced.to, "txn_id", "dst_account_id") == [("T-1", "A-3")]
    assert keys(replaced.uses_currency, "account_id", "currency") == [("A-1", "EUR"), ("A-2", "USD"), ("A-3", "USD")]
