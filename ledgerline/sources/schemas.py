"""Schemas of the warehouse tables (star schema) and of the load bookkeeping tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


DIM_CUSTOMER = _schema(
    ("customer_id", StringType()), ("name", StringType()), ("dob", DateType()), ("kyc", StringType()),
    ("email", StringType()), ("phone", LongType()), ("address", StringType()), ("country", StringType()),
)
DIM_ACCOUNT = _schema(
    ("account_id", StringType()), ("customer_id", StringType()), ("type", StringType()),
    ("balance", DecimalType(10, 2)), ("currency", StringType()), ("status", StringType()),
    ("opened_at", TimestampNTZType()), ("branch_id", StringType()),
)
FACT_TXN = _schema(
    ("txn_id", StringType()), ("src_account_id", StringType()), ("dest_account_id", StringType()),
    ("amount", DecimalType(18, 2)), ("currency", StringType()), ("channel", StringType()),
    ("timestamp", TimestampNTZType()), ("status", StringType()),
)
DAILY_SUMMARY = _schema(
    ("txn_day", DateType()), ("currency", StringType()), ("total_amt", DecimalType(28, 2)),
    ("txn_cnt", LongType()), ("amt_cnt", LongType()),
)
# Account rows whose owner has not arrived yet, and the day they came.
HELD_ACCOUNTS = _schema(("file_name", StringType()), ("line_no", LongType()), *[(f.name, f.dataType) for f in DIM_ACCOUNT.fields],
                        ("held_on", DateType()))
TABLE_SCHEMAS = {"held_accounts": HELD_ACCOUNTS, "dim_customer": DIM_CUSTOMER, "dim_account": DIM_ACCOUNT, "fact_txn": FACT_TXN,
                 "daily_summary": DAILY_SUMMARY}

# One row per table part a committed version wrote. ``part`` is null for a whole table, the
# ``yyyy-MM-dd`` of a fact month, 'null' for fact rows without a timestamp, or the number of a
# dimension's bucket; a null ``location`` marks a part that became empty.
MANIFEST = _schema(
    ("version", IntegerType()), ("table_name", StringType()), ("part", StringType()),
    ("location", StringType()),
)
APPLIED_FILES = _schema(("file_name", StringType()), ("target", StringType()), ("version", IntegerType()))

# Node tables by label and edge tables by type, as a stored graph keeps them.
GRAPH_TABLES = {
    "Customer": "customer_id string, name string, dob date, kyc string, email string, phone string, address string",
    "Account": "account_id string, type string, currency string, status string",
    "Transaction": "txn_id string, amount decimal(18,2), currency string, ts timestamp_ntz, channel string, status string",
    "Branch": "branch_id string",
    "Country": "country string",
    "Channel": "channel string",
    "Currency": "currency string",
    "OWNS": "customer_id string, account_id string, opened_at timestamp_ntz",
    "SENT": "src_account_id string, txn_id string",
    "TO": "txn_id string, dst_account_id string",
    "TRANSFERS_TO": "src_account_id string, dst_account_id string, txn_id string, amount decimal(18,2), currency string, status string",
    "OPENED_AT": "account_id string, branch_id string",
    "IN_COUNTRY": "customer_id string, country string",
    "VIA_CHANNEL": "txn_id string, channel string",
    "USES_CURRENCY": "account_id string, currency string",
    "DENOMINATED_IN": "txn_id string, currency string",
}
