"""Analytical reports over the stored star schema (fact ``wh_txn``-shaped, dimensions by key).

Join strategy: the account dimension grows with the data, so nothing here forces a broadcast.
Adaptive execution broadcasts a side only when its measured size is under the threshold and
otherwise keeps the sort-merge join, splitting the partition of a hot account (one source account
carries about a tenth of all transactions). Aggregating reports reduce the fact per account
*before* joining it to a dimension, so a hot key is combined map-side and never reaches a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.partitions import time_range

MONEY_SUM_TYPE = "decimal(28,2)"
FACT_COLS = ["txn_id", "src_account_id", "dest_account_id", "amount", "currency", "channel", "timestamp",
             "status"]


def _account_side(accounts: DataFrame, key: str, prefix: str) -> DataFrame:
    return accounts.select(
        F.col("account_id").alias(key),
        F.col("currency").alias(f"{prefix}_ccy"),
        F.col("customer_id").alias(f"{prefix}_customer_id"),
    )


def txn_with_accounts(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transaction with both accounts' currency and owner; unknown endpoints drop out."""
    txns = fact.select("txn_id", "src_account_id", "dest_account_id", "amount", "timestamp",
                       F.col("currency").alias("txn_ccy"))
    joined = (txns.join(_account_side(accounts, "src_account_id", "src"), "src_account_id")
              .join(_account_side(accounts, "dest_account_id", "dest"), "dest_account_id"))
    return joined.select("txn_id", "src_account_id", "dest_account_id", "amount", "timestamp", "txn_ccy",
                         "src_ccy", "dest_ccy", "src_customer_id", "dest_customer_id")


def currency_mismatch(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions whose currency differs from the source's or the destination's account.

    Plain ``!=`` under three-valued logic: a comparison with a null account currency is unknown,
    so such a row is kept only when the other comparison is true.
    """
    src = accounts.select(F.col("account_id").alias("src_account_id"), F.col("currency").alias("src_ccy"))
    dest = accounts.select(F.col("account_id").alias("dest_account_id"), F.col("currency").alias("dest_ccy"))
    txns = fact.select("txn_id", "src_account_id", "dest_account_id", F.col("currency").alias("txn_ccy"),
                       "timestamp")
    joined = txns.join(src, "src_account_id").join(dest, "dest_account_id")
    mismatch = (F.col("txn_ccy") != F.col("src_ccy")) | (F.col("txn_ccy") != F.col("dest_ccy"))
    return joined.where(mismatch).select("txn_id", "txn_ccy", "src_ccy", "dest_ccy", "timestamp")


def currency_mismatch_range(fact: DataFrame, accounts: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Currency mismatches among transactions with ``lo <= timestamp <= hi``.

    The bounds are applied to the fact before the joins, so they reach the Parquet scan (and prune
    month partitions when the fact carries ``txn_month``).
    """
    return currency_mismatch(time_range(fact, lo, hi), accounts)


def daily_totals(fact: DataFrame, with_amount_count: bool = False) -> DataFrame:
    """Sum and row count per calendar day (no zone shift) and currency; null is its own group."""
    aggs = [F.sum("amount").cast(MONEY_SUM_TYPE).alias("total_amt"), F.count(F.lit(1)).alias("txn_cnt")]
    if with_amount_count:
        aggs.append(F.count("amount").alias("amt_cnt"))
    return fact.groupBy(F.to_date("timestamp").alias("txn_day"), "currency").agg(*aggs)


def report_order(df: DataFrame) -> DataFrame:
    """Day ascending, row count descending, then currency ascending with nulls last."""
    return df.orderBy(F.col("txn_day").asc_nulls_last(), F.col("txn_cnt").desc(), F.col("currency").asc_nulls_last())


def daily_rollup(fact: DataFrame) -> DataFrame:
    """The daily report: totals per day and currency in report order."""
    return report_order(daily_totals(fact))


def daily_rollup_first_n(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the daily report: the earliest days, not the largest totals."""
    return daily_rollup(fact).limit(n)


def customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every customer with each account it owns, plus one row with null account for the others.

    Built as an inner join plus an anti join against the distinct owners, so a customer owning
    many accounts is split by adaptive skew handling rather than held by the outer side.
    """
    cust = customers.select("customer_id", "name")
    owned = accounts.select("customer_id", "account_id", F.col("type").alias("account_type"))
    pairs = cust.join(owned, "customer_id")
    owners = accounts.select("customer_id").distinct()
    alone = (cust.join(owners, "customer_id", "left_anti")
             .select("customer_id", "name", F.lit(None).cast("string").alias("account_id"),
                     F.lit(None).cast("string").alias("account_type")))
    return pairs.select("customer_id", "name", "account_id", "account_type").unionByName(alone)


def customer_360(customers: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer: accounts owned and the count and sum of money sent and received through them.

    The fact is first reduced to one row per account and direction (map-side combined), then
    joined to account owners and summed per customer.
    """
    owners = accounts.select("account_id", "customer_id")

    def flow(key: str, prefix: str) -> DataFrame:
        per_account = fact.groupBy(F.col(key).alias("account_id")).agg(
            F.count(F.lit(1)).alias(f"n_{prefix}"), F.sum("amount").alias(f"amt_{prefix}"))
        return (per_account.join(owners, "account_id")
                .groupBy("customer_id")
                .agg(F.sum(f"n_{prefix}").alias(f"n_{prefix}"), F.sum(f"amt_{prefix}").alias(f"amt_{prefix}")))

    n_accounts = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    out = (customers.select("customer_id", "name")
           .join(n_accounts, "customer_id", "left")
           .join(flow("src_account_id", "sent"), "customer_id", "left")
           .join(flow("dest_account_id", "received"), "customer_id", "left"))
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    return out.select(
        "customer_id", "name",
        F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
        F.coalesce("n_sent", F.lit(0)).cast("long").alias("n_sent"),
        F.coalesce(F.col("amt_sent").cast(MONEY_SUM_TYPE), zero).alias("amt_sent"),
        F.coalesce("n_received", F.lit(0)).cast("long").alias("n_received"),
        F.coalesce(F.col("amt_received").cast(MONEY_SUM_TYPE), zero).alias("amt_received"),
    )
