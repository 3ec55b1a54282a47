"""Runnable cleaning jobs: each takes a session and a tables folder and returns a DataFrame.

The tables folder holds the landing feeds (``customer_feed``, ``account_feed``, ``txn_feed``)
and the manifests (``landing_files``, ``loaded_files``) as Parquet. Jobs that produce clean
batches write them under the shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.functions import (
    clean_country,
    clean_email,
    clean_name,
    clean_phone,
    clean_status,
    clean_type,
    collapse_whitespace,
    currency_lenient_txn,
    currency_strict,
    parse_amount,
    parse_birth_date,
    upper_code,
    with_parsed_time,
)
from ledgerline.operators import clean
from ledgerline.sources.sinks import materialize, write_dated_batches
from ledgerline.sources.tables import raw_feed_scan, read_feed, read_table, with_batch_date


def _feed(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    session.configure(spark)
    return read_feed(spark, tables_dir, entity)


def _per_row(spark, tables_dir, entity, **cols) -> DataFrame:
    feed = _feed(spark, tables_dir, entity)
    return feed.select("file_name", "line_no", *[expr.alias(name) for name, expr in cols.items()])


def run_raw_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction feed rows as text, null tokens applied, with source order and batch date."""
    session.configure(spark)
    return raw_feed_scan(read_table(spark, tables_dir, "txn_feed"), read_table(spark, tables_dir, "landing_files"))


def run_normalize_ids(spark, tables_dir):
    """Transaction and account ids of the transaction feed, stripped and upper-cased."""
    return _per_row(spark, tables_dir, "txn", txn_id=upper_code("txn_id"),
                    src_account_id=upper_code("src_account_id"), dst_account_id=upper_code("dst_account_id"))


def run_normalize_codes(spark, tables_dir):
    """Channel and status codes of the transaction feed, stripped and upper-cased."""
    return _per_row(spark, tables_dir, "txn", channel=upper_code("channel"), status=upper_code("status"))


def run_null_status_sentinel(spark, tables_dir):
    """Account status stripped and upper-cased, with NONE turned into null."""
    return _per_row(spark, tables_dir, "account", status=clean_status("status"))


def run_collapse_whitespace(spark, tables_dir):
    """Customer names and addresses with white-space runs squeezed and ends stripped."""
    return _per_row(spark, tables_dir, "customer", name=collapse_whitespace("name"),
                    address=collapse_whitespace("address"))


def run_title_case_names(spark, tables_dir):
    """Customer names and account types title-cased after every non-letter."""
    names = _feed(spark, tables_dir, "customer").select(
        F.lit("customer").alias("entity"), "file_name", "line_no", clean_name(F.col("name")).alias("value"))
    types = _feed(spark, tables_dir, "account").select(
        F.lit("account").alias("entity"), "file_name", "line_no", clean_type("type").alias("value"))
    return names.unionByName(types)


def run_normalize_email(spark, tables_dir):
    """Customer e-mail addresses stripped and lower-cased."""
    return _per_row(spark, tables_dir, "customer", email=clean_email("email"))


def run_normalize_phone(spark, tables_dir):
    """Customer phone numbers as +1 and ten digits, or null."""
    return _per_row(spark, tables_dir, "customer", phone=clean_phone("phone"))


def run_normalize_country(spark, tables_dir):
    """Customer countries with every United States spelling turned into USA."""
    return _per_row(spark, tables_dir, "customer", country=clean_country("country"))


def run_currency_lenient(spark, tables_dir):
    """Transaction currencies, lenient profile."""
    return _per_row(spark, tables_dir, "txn", currency=currency_lenient_txn(F.col("currency")))


def run_currency_strict(spark, tables_dir):
    """Transaction currencies, strict profile."""
    return _per_row(spark, tables_dir, "txn", currency=currency_strict(F.col("currency")))


def run_parse_amount(spark, tables_dir):
    """Transaction amounts parsed to decimal(18,2)."""
    return _per_row(spark, tables_dir, "txn", amount=parse_amount(F.col("amount")))


def run_parse_birth_date(spark, tables_dir):
    """Customer birth dates parsed, year-first or month-first."""
    return _per_row(spark, tables_dir, "customer", dob=parse_birth_date(F.col("dob")))


def run_timestamp_lenient(spark, tables_dir):
    """Transaction times as wall clocks; unreadable ones become the epoch."""
    rows = _per_row(spark, tables_dir, "txn", _ts_text=F.col("ts"))
    return with_parsed_time(rows, "_ts_text", "ts").select("file_name", "line_no", "ts")


def run_timestamp_utc(spark, tables_dir):
    """Transaction times converted to UTC; unreadable ones are null."""
    rows = _per_row(spark, tables_dir, "txn", _ts_text=F.col("ts"))
    return with_parsed_time(rows, "_ts_text", "ts", utc=True).select("file_name", "line_no", "ts")


def run_clean_customers(spark, tables_dir):
    """Clean customer batch: one row per customer, first non-null value of each column."""
    out = clean.clean_customers(_feed(spark, tables_dir, "customer"))
    return materialize(spark, out, session.run_dir(spark, "clean-customers"))


def run_clean_accounts_lenient(spark, tables_dir):
    """Clean account batch, lenient profile."""
    out = clean.clean_accounts_lenient(_feed(spark, tables_dir, "account"))
    return materialize(spark, out, session.run_dir(spark, "clean-accounts"))


def run_clean_transactions_lenient(spark, tables_dir):
    """Clean transaction batch, lenient profile."""
    out = clean.clean_transactions_lenient(_feed(spark, tables_dir, "txn"))
    return materialize(spark, out, session.run_dir(spark, "clean-transactions"))


def _strict_accounts(spark, tables_dir, base):
    customers = materialize(spark, clean.clean_customers(_feed(spark, tables_dir, "customer")),
                            f"{base}/customer")
    accounts = materialize(spark, clean.clean_accounts_strict(_feed(spark, tables_dir, "account"), customers),
                           f"{base}/account")
    return customers, accounts


def _strict_tables(spark, tables_dir):
    base = session.run_dir(spark, "strict")
    customers, accounts = _strict_accounts(spark, tables_dir, base)
    txns = materialize(spark, clean.clean_transactions_strict(_feed(spark, tables_dir, "txn"), accounts),
                       f"{base}/txn")
    return customers, accounts, txns


def run_clean_accounts_strict(spark, tables_dir):
    """Strict account table, checked against the clean customers."""
    return _strict_accounts(spark, tables_dir, session.run_dir(spark, "strict"))[1]


def run_clean_transactions_strict(spark, tables_dir):
    """Strict transaction table, checked against the strict accounts."""
    return _strict_tables(spark, tables_dir)[2]


def run_strict_cascade(spark, tables_dir):
    """Strict cleaning of all three feeds, reporting the rows of each clean table."""
    customers, accounts, txns = _strict_tables(spark, tables_dir)
    counts = [t.select(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("n_rows"))
              for name, t in (("customer", customers), ("account", accounts), ("txn", txns))]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def run_row_count_report(spark, tables_dir):
    """Raw rows read and lenient clean rows written, per entity."""
    out = None
    cleaners = {
        "customer": clean.clean_customers,
        "account": clean.clean_accounts_lenient,
        "txn": clean.clean_transactions_lenient,
    }
    for entity, cleaner in cleaners.items():
        feed = _feed(spark, tables_dir, entity)
        raw = feed.select(F.lit(entity).alias("entity"), F.lit(1).alias("n_raw"), F.lit(0).alias("n_clean"))
        cleaned = cleaner(feed).select(F.lit(entity).alias("entity"), F.lit(0).alias("n_raw"),
                                       F.lit(1).alias("n_clean"))
        both = raw.unionByName(cleaned)
        out = both if out is None else out.unionByName(both)
    return out.groupBy("entity").agg(F.sum("n_raw").cast("long").alias("n_raw"),
                                     F.sum("n_clean").cast("long").alias("n_clean"))


def run_drop_incomplete_txns(spark, tables_dir):
    """Strictly standardised transactions, repeats collapsed, without incomplete rows."""
    rows = clean.standardize_transactions(_feed(spark, tables_dir, "txn"), strict=True)
    return clean.collapse_exact_repeats(rows, clean.TXN_COLS, keep_if=clean.complete())


def run_drop_exact_duplicates(spark, tables_dir):
    """Lenient clean transactions with the size of each group of identical rows."""
    rows = clean.standardize_transactions(_feed(spark, tables_dir, "txn"))
    return clean.collapse_exact_repeats(rows, clean.TXN_COLS, count_col="n_copies")


def run_dated_batch_sink(spark, tables_dir):
    """Lenient clean transactions written as one folder per file batch date, read back."""
    rows = clean.clean_transactions_lenient(_feed(spark, tables_dir, "txn"))
    dated = with_batch_date(rows, read_table(spark, tables_dir, "landing_files"))
    dated = dated.select("file_name", "line_no", "batch_date", *clean.TXN_COLS)
    return write_dated_batches(spark, dated, session.run_dir(spark, "dated-batches"))
