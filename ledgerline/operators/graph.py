"""The property graph of customers, accounts and transactions as node and edge DataFrames.

Nodes: Customer, Account, Transaction, Branch, Country, Channel, Currency. Edges: OWNS
(Customer -> Account), SENT (Account -> Transaction), TO (Transaction -> Account), TRANSFERS_TO
(Account -> Account, one per transaction), OPENED_AT (Account -> Branch), IN_COUNTRY
(Customer -> Country), VIA_CHANNEL (Transaction -> Channel), USES_CURRENCY (Account -> Currency)
and DENOMINATED_IN (Transaction -> Currency).

The graph is built from cleaned rows: ``customers`` (one row per customer), ``accounts`` (every
clean account row, in feed order by ``file_name, line_no``) and ``txns`` (every clean
transaction row). Nodes are keyed and take their properties from the last row of their key.
Edges are distinct on their identity and accumulate: a later row with a new owner, endpoint or
opening time adds an edge and never removes the old one. Existence rules differ by edge: OWNS
needs a Customer node, a Transaction needs both Account nodes, VIA_CHANNEL and DENOMINATED_IN
need the Transaction (and Currency) node, while Channel nodes come from every row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.upsert import last_per_key

NODE_KEYS = {
    "Customer": "customer_id", "Account": "account_id", "Transaction": "txn_id", "Branch": "branch_id",
    "Country": "country", "Channel": "channel", "Currency": "currency",
}

# Edge type -> label and column of its source, label and column of its destination.
EDGE_SHAPE = {
    "OWNS": ("Customer", "customer_id", "Account", "account_id"),
    "SENT": ("Account", "src_account_id", "Transaction", "txn_id"),
    "TO": ("Transaction", "txn_id", "Account", "dst_account_id"),
    "TRANSFERS_TO": ("Account", "src_account_id", "Account", "dst_account_id"),
    "OPENED_AT": ("Account", "account_id", "Branch", "branch_id"),
    "IN_COUNTRY": ("Customer", "customer_id", "Country", "country"),
    "VIA_CHANNEL": ("Transaction", "txn_id", "Channel", "channel"),
    "USES_CURRENCY": ("Account", "account_id", "Currency", "currency"),
    "DENOMINATED_IN": ("Transaction", "txn_id", "Currency", "currency"),
}


def identity(name: str) -> list[str]:
    """The columns that tell apart the nodes of a label or the edges of a type; the others are properties."""
    if name in NODE_KEYS:
        return [NODE_KEYS[name]]
    _, src, _, dst = EDGE_SHAPE[name]
    return [src, dst, *({"OWNS": ["opened_at"], "TRANSFERS_TO": ["txn_id"]}.get(name, []))]


@dataclass
class PropertyGraph:
    """Node tables (one per label) and edge tables (one per type)."""

    customer: DataFrame
    account: DataFrame
    transaction: DataFrame
    branch: DataFrame
    country: DataFrame
    channel: DataFrame
    currency: DataFrame
    owns: DataFrame
    sent: DataFrame
    to: DataFrame
    transfers_to: DataFrame
    opened_at: DataFrame
    in_country: DataFrame
    via_channel: DataFrame
    uses_currency: DataFrame
    denominated_in: DataFrame

    def nodes(self) -> dict[str, DataFrame]:
        return {"Customer": self.customer, "Account": self.account, "Transaction": self.transaction,
                "Branch": self.branch, "Country": self.country, "Channel": self.channel,
                "Currency": self.currency}

    def edges(self) -> dict[str, DataFrame]:
        return {"OWNS": self.owns, "SENT": self.sent, "TO": self.to, "TRANSFERS_TO": self.transfers_to,
                "OPENED_AT": self.opened_at, "IN_COUNTRY": self.in_country,
                "VIA_CHANNEL": self.via_channel, "USES_CURRENCY": self.uses_currency,
                "DENOMINATED_IN": self.denominated_in}

    @classmethod
    def of(cls, nodes: dict[str, DataFrame], edges: dict[str, DataFrame]) -> PropertyGraph:
        """A graph from its tables by node label and edge type."""
        return cls(nodes["Customer"], nodes["Account"], nodes["Transaction"], nodes["Branch"], nodes["Country"],
                   nodes["Channel"], nodes["Currency"], edges["OWNS"], edges["SENT"], edges["TO"], edges["TRANSFERS_TO"],
                   edges["OPENED_AT"], edges["IN_COUNTRY"], edges["VIA_CHANNEL"], edges["USES_CURRENCY"],
                   edges["DENOMINATED_IN"])


def _ids(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    return df.select(F.col(col).alias(alias or col)).where(F.col(alias or col).isNotNull()).distinct()


def qualifying_txns(txns: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Transaction rows with an id whose source and destination are both Account nodes.

    Account ids grow with the data, so the semi joins are left to adaptive execution: it
    broadcasts the ids only when their measured size is small and otherwise splits the partition
    of a hot source account.
    """
    rows = txns.where(F.col("txn_id").isNotNull())
    rows = rows.join(account_ids.withColumnRenamed("account_id", "src_account_id"), "src_account_id", "left_semi")
    return rows.join(account_ids.withColumnRenamed("account_id", "dst_account_id"), "dst_account_id", "left_semi")


def mark_repeated(rows: DataFrame, txns: DataFrame) -> DataFrame:
    """``rows`` with ``_repeated``: whether more than one row of ``txns`` has the id.

    Nearly all transactions come in one row. Their nodes and edges are then plain projections, and only the
    others need to be grouped, once for each table.
    """
    ids = txns.groupBy(F.col("txn_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return rows.join(ids, F.col("txn_id") == F.col("_id"), "left").withColumn("_repeated", F.col("_id").isNotNull()).drop("_id", "_n")


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Only the last row in feed order of each non-null key (all columns kept)."""
    cols = [c for c in rows.columns if c != key]
    return last_per_key(rows, key, [key, *cols]).select(*rows.columns)


def build_graph(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                replace_edges: bool = False, stored: PropertyGraph | None = None,
                stage: Callable[[DataFrame], DataFrame] | None = None) -> PropertyGraph:
    """All node and edge tables of the graph (lazy DataFrames).

    With ``stored`` the rows are a batch for a graph that exists already: a node exists for them if it
    is stored or the batch creates it. The result holds the batch's own nodes and edges only.

    ``stage`` may write the transactions between existing accounts and read them back. Six tables come from
    them: both account joins then run once, apart from any aggregate, so that a busy account's rows can be split,
    and so does the search for repeated ids.

    By default edges accumulate over every row of a key. With ``replace_edges`` an account's and a
    transaction's edges come from its last row only, so a changed owner, opening time, branch,
    currency or endpoint replaces the old edge.
    """
    all_txns = txns
    if replace_edges:
        accounts = latest_rows(accounts, "account_id")
        txns = latest_rows(txns, "txn_id")
    customer = customers.select("customer_id", "name", "dob", F.col("kyc_status").alias("kyc"), "email", "phone",
                                "address")
    account = last_per_key(accounts, "account_id", ["account_id", "type", "currency", "status"])
    known = lambda label, own: own if stored is None else own.unionByName(
        stored.nodes()[label].select(NODE_KEYS[label])).distinct()
    account_ids = known("Account", account.select("account_id"))
    customer_ids = known("Customer", customers.select("customer_id"))
    owns = accounts.where(F.col("account_id").isNotNull()).join(customer_ids, "customer_id", "left_semi")
    owns = owns.select("customer_id", "account_id", "opened_at").distinct()

    qualifying = qualifying_txns(txns, account_ids)
    qualifying = qualifying.withColumn("_repeated", F.lit(True)) if stage is None else stage(mark_repeated(qualifying, txns))
    single, repeated = qualifying.where("not _repeated"), qualifying.where("_repeated")
    props = ["txn_id", "amount", "currency", "ts", "channel", "status"]
    transaction = single.select(*props).unionByName(last_per_key(repeated, "txn_id", props))
    sent, to = [single.select(*ends).unionByName(repeated.select(*ends).distinct())
                for ends in (("src_account_id", "txn_id"), ("txn_id", "dst_account_id"))]
    transfer = ["src_account_id", "dst_account_id", "txn_id", "amount", "currency", "status"]
    last = last_per_key(repeated.withColumn("_edge", F.struct(*transfer[:3])), "_edge", ["_edge", *transfer[3:]])
    transfers_to = single.select(*transfer).unionByName(last.select(*[f"_edge.{c}" for c in transfer[:3]], *transfer[3:]))

    opened_at = accounts.where(F.col("account_id").isNotNull() & F.col("branch_id").isNotNull()).select(
        "account_id", "branch_id").distinct()
    branch = _ids(opened_at, "branch_id")
    in_country = customers.where(F.col("country").isNotNull()).select("customer_id", "country")
    country = _ids(in_country, "country")
    channel = _ids(all_txns, "channel")
    # Rows of existing transactions. One that came in a single row is known from its accounts; only repeated ids, and
    # those of a stored graph, have further rows to look up.
    if stored is None:
        alone, ids = single, repeated.select("txn_id").distinct()
    else:
        alone, ids = single.where(F.lit(False)), known("Transaction", transaction.select("txn_id"))
    others = txns.where(F.col("txn_id").isNotNull()).join(ids, "txn_id", "left_semi")
    of_stored = lambda column: alone.select("txn_id", column).unionByName(others.select("txn_id", column).distinct()).where(F.col(column).isNotNull())
    via_channel = of_stored("channel")
    uses_currency = accounts.where(F.col("account_id").isNotNull() & F.col("currency").isNotNull()).select(
        "account_id", "currency").distinct()
    currency = _ids(uses_currency, "currency")
    denominated_in = of_stored("currency").join(known("Currency", currency), "currency", "left_semi").select("txn_id", "currency")
    return PropertyGraph(customer, account, transaction, branch, country, channel, currency, owns, sent, to,
                         transfers_to, opened_at, in_country, via_channel, uses_currency, denominated_in)


# ----- union views ---------------------------------------------------------------------------
def vertices(graph: PropertyGraph) -> DataFrame:
    """One row per node: ``label`` and ``id`` (the node's key)."""
    parts = [df.select(F.lit(label).alias("label"), F.col(NODE_KEYS[label]).alias("id"))
             for label, df in graph.nodes().items()]
    return reduce(DataFrame.unionByName, parts)


def typed_edges(etype: str, rows: DataFrame) -> DataFrame:
    """Edges of one type with typed endpoints, ``txn_id`` (TRANSFERS_TO) and ``created_at`` (OWNS)."""
    src_label, src_col, dst_label, dst_col = EDGE_SHAPE[etype]
    return rows.select(
        F.lit(etype).alias("type"), F.lit(src_label).alias("src_label"), F.col(src_col).alias("src_id"),
        F.lit(dst_label).alias("dst_label"), F.col(dst_col).alias("dst_id"),
        (F.col("txn_id") if etype == "TRANSFERS_TO" else F.lit(None).cast("string")).alias("txn_id"),
        (F.col("opened_at") if etype == "OWNS" else F.lit(None).cast("timestamp_ntz")).alias("created_at"))


def edges(graph: PropertyGraph) -> DataFrame:
    """One row per edge of any type."""
    return reduce(DataFrame.unionByName, [typed_edges(etype, rows) for etype, rows in graph.edges().items()])


def duplicate_keys(nodes: dict[str, DataFrame]) -> DataFrame:
    """Labels and ids held by more than one node: label, id, n_nodes. A correct graph has none."""
    parts = [df.groupBy(F.col(NODE_KEYS[label]).alias("id")).agg(F.count(F.lit(1)).alias("n_nodes"))
             .where(F.col("n_nodes") > 1).select(F.lit(label).alias("label"), "id", "n_nodes")
             for label, df in nodes.items()]
    return reduce(DataFrame.unionByName, parts)


# ----- graph reports ---------------------------------------------------------------------------
def accounts_per_customer(graph: PropertyGraph, n: int = 5) -> DataFrame:
    """Top ``n`` customers by OWNS edges (zero included), then name (nulls last), then id."""
    owned = graph.owns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts_owned"))
    out = graph.customer.select("customer_id", F.col("name").alias("customer_name")).join(owned, "customer_id", "left")
    out = out.select("customer_id", "customer_name",
                     F.coalesce("accounts_owned", F.lit(0)).cast("long").alias("accounts_owned"))
    return out.orderBy(F.col("accounts_owned").desc(), F.col("customer_name").asc_nulls_last(),
                       F.col("customer_id").asc()).limit(n)


def cross_currency_transfers(graph: PropertyGraph) -> DataFrame:
    """Paths Account a SENT t TO Account b where a's and b's currencies are set and differ.

    Each side is joined to its account currency first (dropping null currencies), so the final
    join on the transaction id only pairs edges that can qualify; a transaction with several
    SENT or TO edges gives one row per path.
    """
    ccy = graph.account.where(F.col("currency").isNotNull()).select("account_id", "currency")
    sent = graph.sent.join(ccy.select(F.col("account_id").alias("src_account_id"),
                                      F.col("currency").alias("src_ccy")), "src_account_id")
    to = graph.to.join(ccy.select(F.col("account_id").alias("dst_account_id"),
                                  F.col("currency").alias("dst_ccy")), "dst_account_id")
    paths = sent.join(to, "txn_id").where(F.col("src_ccy") != F.col("dst_ccy"))
    return paths.select("txn_id", "src_account_id", "dst_account_id", "src_ccy", "dst_ccy")


def top_customers_by_amount(graph: PropertyGraph, n: int = 10) -> DataFrame:
    """Top ``n`` customers by the amount sent from accounts they own (null amounts count 0).

    SENT edges are first reduced to one row per account (combined map-side, so the busiest
    account is never a hot join key), then multiplied out over OWNS edges: a customer with two
    OWNS edges to one account counts its transactions twice. Customers without a path are absent.
    """
    amounts = graph.transaction.select("txn_id", F.coalesce("amount", F.lit(0)).alias("amount"))
    per_account = (graph.sent.join(amounts, "txn_id")
                   .groupBy(F.col("src_account_id").alias("account_id"))
                   .agg(F.sum("amount").alias("sent")))
    per_customer = (graph.owns.select("customer_id", "account_id").join(per_account, "account_id")
                    .groupBy("customer_id").agg(F.sum("sent").alias("total_txn")))
    out = per_customer.join(graph.customer.select("customer_id", "name"), "customer_id", "left")
    return (out.select("customer_id", "name", F.col("total_txn").cast("decimal(28,2)").alias("total_txn"))
            .orderBy(F.col("total_txn").desc(), F.col("customer_id").asc()).limit(n))


def multi_country_accounts(graph: PropertyGraph) -> DataFrame:
    """Accounts whose owners (OWNS) are in more than one country (IN_COUNTRY)."""
    owners = graph.owns.select("customer_id", "account_id").distinct()
    reach = owners.join(graph.in_country, "customer_id").select("account_id", "country").distinct()
    return (reach.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_countries"))
            .where(F.col("n_countries") > 1))
