"""Table cleaners for the customer, account and transaction feeds.

Two profiles exist. *Lenient* keeps every account row, keeps orphans and unknown currencies, and
turns unreadable times into the epoch. *Strict* keeps only USD and EUR, converts times to UTC,
drops exact repeats and cascades key checks: customers, then accounts, then transactions.

Input feeds carry ``file_name`` and ``line_no`` (source order) and text fields with missing-value
tokens already null (see :func:`ledgerline.sources.tables.feed_rows`). Order-dependent rules never
use ``first()`` or ``dropDuplicates``: they aggregate with an explicit ``(file_name, line_no)``
ordering, which Spark combines map-side, so a hot key is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_country,
    clean_email,
    clean_name,
    clean_phone,
    clean_status,
    clean_type,
    collapse_whitespace,
    currency_lenient_account,
    currency_lenient_txn,
    currency_strict,
    parse_amount,
    parse_birth_date,
    upper_code,
    with_parsed_time,
)

CUSTOMER_COLS = ["customer_id", "name", "dob", "kyc_status", "email", "phone", "address", "country"]
ACCOUNT_COLS = ["account_id", "customer_id", "type", "currency", "balance", "status", "opened_at",
                "branch_id"]
TXN_COLS = ["txn_id", "src_account_id", "dst_account_id", "amount", "currency", "channel", "ts",
            "status"]
# Transactions missing any of these cannot be loaded by the strict profile.
TXN_REQUIRED = ["txn_id", "src_account_id", "dst_account_id", "amount", "currency", "ts"]


def source_order() -> Column:
    """The feed order: file name, then line number."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def standardize_customers(feed: DataFrame) -> DataFrame:
    """Per-row customer standardisation; one output row per feed row."""
    return feed.select(
        "file_name", "line_no",
        upper_code("customer_id").alias("customer_id"),
        clean_name(F.col("name")).alias("name"),
        parse_birth_date(F.col("dob")).alias("dob"),
        upper_code("kyc_status").alias("kyc_status"),
        clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        collapse_whitespace("address").alias("address"),
        clean_country("country").alias("country"),
    )


def clean_customers(feed: DataFrame, keep_first_row: bool = False) -> DataFrame:
    """One row per customer id, each column its first non-null value in feed order.

    Columns of one output row may come from different feed rows. Rows without an id are dropped.
    With ``keep_first_row`` the file name and line number of the id's earliest row are kept as
    ``file_name`` and ``line_no``.
    """
    out = first_values(standardize_customers(feed))
    return out if keep_first_row else out.select(*CUSTOMER_COLS)


def first_values(rows: DataFrame, *within: str) -> DataFrame:
    """One row per customer id (``within`` each value of further columns): each column's first non-null value in feed
    order, and the file name and line number of the earliest row."""
    order = source_order()
    aggs = [F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in CUSTOMER_COLS[1:]]
    out = rows.where(F.col("customer_id").isNotNull()).groupBy(*within, "customer_id").agg(*aggs, F.min(order).alias("_first"))
    return out.select(*within, F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"), *CUSTOMER_COLS)


def standardize_accounts(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Per-row account standardisation. Strict relabels currencies and converts times to UTC."""
    currency = currency_strict(F.col("currency")) if strict else currency_lenient_account(F.col("currency"))
    rows = feed.select(
        "file_name", "line_no",
        upper_code("account_id").alias("account_id"),
        upper_code("customer_id").alias("customer_id"),
        clean_type("type").alias("type"),
        currency.alias("currency"),
        parse_amount(F.col("balance")).alias("balance"),
        clean_status("status").alias("status"),
        F.col("opened_at").alias("_opened_text"),
        upper_code("branch_id").alias("branch_id"),
    )
    return with_parsed_time(rows, "_opened_text", "opened_at", utc=strict).select("file_name", "line_no",
                                                                                  *ACCOUNT_COLS)


def standardize_transactions(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Per-row transaction standardisation, before any de-duplication."""
    currency = currency_strict(F.col("currency")) if strict else currency_lenient_txn(F.col("currency"))
    rows = feed.select(
        "file_name", "line_no",
        upper_code("txn_id").alias("txn_id"),
        upper_code("src_account_id").alias("src_account_id"),
        upper_code("dst_account_id").alias("dst_account_id"),
        parse_amount(F.col("amount")).alias("amount"),
        currency.alias("currency"),
        upper_code("channel").alias("channel"),
        F.col("ts").alias("_ts_text"),
        upper_code("status").alias("status"),
    )
    return with_parsed_time(rows, "_ts_text", "ts", utc=strict).select("file_name", "line_no", *TXN_COLS)


def collapse_exact_repeats(rows: DataFrame, data_cols: list[str], count_col: str | None = None,
                           keep_if: Column | None = None) -> DataFrame:
    """Rows equal in every data column (nulls equal) become their first row in feed order.

    The first row's ``file_name`` and ``line_no`` are kept; ``count_col`` adds the group size.
    Grouping aggregates map-side, so a group holding a large share of the rows is combined before
    the shuffle. ``keep_if`` (a condition on data columns) keeps only the groups meeting it; it is
    evaluated as an aggregate so the optimizer cannot push it below the parsing projection, which
    would evaluate the parsers twice.
    """
    aggs = [F.min(source_order()).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    if keep_if is not None:
        aggs.append(F.max(keep_if).alias("_keep"))
    out = rows.groupBy(*data_cols).agg(*aggs)
    if keep_if is not None:
        out = out.where(F.col("_keep"))
    cols = [F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"),
            *data_cols]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)


def clean_accounts_lenient(feed: DataFrame, dedupe: bool = False) -> DataFrame:
    """Every account row standardised; duplicates, orphans and unknown currencies stay.

    Duplicates do no harm downstream (an upsert keeps one row per key); ``dedupe=True`` collapses
    rows identical after cleaning to their first occurrence.
    """
    rows = standardize_accounts(feed, strict=False)
    return collapse_exact_repeats(rows, ACCOUNT_COLS) if dedupe else rows


def clean_transactions_lenient(feed: DataFrame) -> DataFrame:
    """Standardise, then collapse rows identical after cleaning to their first occurrence."""
    return collapse_exact_repeats(standardize_transactions(feed, strict=False), TXN_COLS)


def clean_accounts_strict(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Strict accounts: standardise, collapse exact repeats, keep accounts of clean customers."""
    rows = collapse_exact_repeats(standardize_accounts(feed, strict=True), ACCOUNT_COLS)
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return rows.join(ids, "customer_id", "left_semi").select("file_name", "line_no", *ACCOUNT_COLS)


def complete() -> Column:
    """True when the id, both endpoints, the amount, the currency and the time are present."""
    cond = F.lit(True)
    for c in TXN_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop transactions missing the id, an endpoint, the amount, the currency or the time."""
    return rows.dropna(subset=TXN_REQUIRED)


def clean_transactions_strict(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Strict transactions: collapse repeats, keep those between two clean accounts, drop incomplete.

    All three steps depend only on the cleaned values, so they commute. The collapse, which also applies the
    completeness rule, runs first: no aggregate then reuses the partitioning of a join by account,
    and adaptive execution can split the partition of a busy one.
    """
    rows = collapse_exact_repeats(standardize_transactions(feed, strict=True), TXN_COLS, keep_if=complete())
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    for end in ("src_account_id", "dst_account_id"):
        rows = rows.join(ids.withColumnRenamed("account_id", end), end, "left_semi")
    return rows.select("file_name", "line_no", *TXN_COLS)


def strict_cascade(customer_feed: DataFrame, account_feed: DataFrame, txn_feed: DataFrame):
    """Strict cleaning of customers, then accounts, then transactions, each checked against the last."""
    customers = clean_customers(customer_feed)
    accounts = clean_accounts_strict(account_feed, customers)
    txns = clean_transactions_strict(txn_feed, accounts)
    return customers, accounts, txns
