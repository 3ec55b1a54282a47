"""Data-quality checks that stand in for database constraints.

Instead of a database refusing a row, each check returns a violations table, so a load can
quarantine the offending rows and go on, or fail the batch when quarantine is off.

Load rules (widths in UTF-8 bytes, as the warehouse column types allow):

* customer: id not null and at most 20; name 200, kyc_status 20, email 200, address 400, country 60
* account: id and customer_id not null and at most 20, customer known; type 30, currency 4,
  status 20, branch_id 20; balance must fit decimal(10,2)
* txn: id not null and at most 30; both account ids not null and at most 20; currency 10,
  channel 30, status 20
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Column width limits per entity and the columns that must be present.
WIDTHS = {
    "customer": {"customer_id": 20, "name": 200, "kyc_status": 20, "email": 200, "address": 400,
                 "country": 60},
    "account": {"account_id": 20, "customer_id": 20, "type": 30, "currency": 4, "status": 20,
                "branch_id": 20},
    "txn": {"txn_id": 30, "src_account_id": 20, "dst_account_id": 20, "currency": 10, "channel": 30,
            "status": 20},
}
REQUIRED = {
    "customer": ["customer_id"],
    "account": ["account_id", "customer_id"],
    "txn": ["txn_id", "src_account_id", "dst_account_id"],
}
KEY = {"customer": "customer_id", "account": "account_id", "txn": "txn_id"}
BALANCE_TYPE = "decimal(10,2)"
REJECT_COLS = ["entity", "file_name", "line_no", "key", "rules"]


def _rule_list(entity: str, known_flag: Column | None = None) -> Column:
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[entity]]
    rules += [F.when(F.octet_length(c) > n, F.lit(f"too_long:{c}")) for c, n in WIDTHS[entity].items()]
    if entity == "account":
        rules.append(F.when(F.col("balance").isNotNull() & F.col("balance").try_cast(BALANCE_TYPE).isNull(),
                            F.lit("too_wide:balance")))
        if known_flag is not None:
            rules.append(F.when(F.col("customer_id").isNotNull() & ~known_flag, F.lit("unknown_customer")))
    return F.array_sort(F.array_distinct(F.filter(F.array(*rules), lambda r: r.isNotNull())))


def known_customer_ids(*sources: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of any number of customer tables."""
    ids = None
    for src in sources:
        part = src.select("customer_id").where(F.col("customer_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def with_known_flag(accounts: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Mark each account row whose customer is known (``_known``)."""
    marked = known_ids.select("customer_id", F.lit(True).alias("_known"))
    return accounts.join(marked, "customer_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def with_rules(rows: DataFrame, entity: str, known_ids: DataFrame | None = None) -> DataFrame:
    """Add ``rules``: the sorted distinct names of the load rules a clean row breaks."""
    if entity == "account" and known_ids is not None:
        rows = with_known_flag(rows, known_ids)
        return rows.withColumn("rules", _rule_list(entity, F.col("_known"))).drop("_known")
    return rows.withColumn("rules", _rule_list(entity))


def violations(rows: DataFrame, entity: str, known_ids: DataFrame | None = None) -> DataFrame:
    """One row per clean row breaking at least one rule: entity, file_name, line_no, key, rules."""
    ruled = with_rules(rows, entity, known_ids)
    return ruled.where(F.size("rules") > 0).select(
        F.lit(entity).alias("entity"), "file_name", "line_no", F.col(KEY[entity]).alias("key"), "rules")


def split_ruled(ruled: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Violations and accepted rows of a batch that already carries ``rules``."""
    bad = ruled.where(F.size("rules") > 0).select(
        F.lit(entity).alias("entity"), "file_name", "line_no", F.col(KEY[entity]).alias("key"), "rules")
    return bad, ruled.where(F.size("rules") == 0).drop("rules")


def accepted(rows: DataFrame, entity: str, known_ids: DataFrame | None = None) -> DataFrame:
    """The clean rows that pass every load rule, columns unchanged."""
    ruled = with_rules(rows, entity, known_ids)
    return ruled.where(F.size("rules") == 0).drop("rules")


def flag_first(rejects: DataFrame) -> DataFrame:
    """Add ``is_first``: true for exactly one row per entity, the earliest in feed order.

    The earliest position per entity is a three-row aggregate; copies of one feed line are told
    apart by a window over that line only, so no task ever holds a whole entity.
    """
    order = F.struct("file_name", "line_no")
    firsts = rejects.groupBy("entity").agg(F.min(order).alias("_min"))
    copy_no = F.row_number().over(Window.partitionBy("entity", "file_name", "line_no").orderBy("key"))
    out = (rejects.join(F.broadcast(firsts), "entity", "left")
           .withColumn("is_first", (order == F.col("_min")) & (copy_no == 1)))
    return out.select(*REJECT_COLS, "is_first")


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are null or held by more than one row: table_name, key_value, n_rows."""
    counts = table.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"), "key_value", "n_rows")


def orphan_accounts(accounts: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Account rows whose owner is null or not a known customer."""
    marked = with_known_flag(accounts, known_ids)
    return marked.where(F.col("customer_id").isNull() | ~F.col("_known")).select(
        "file_name", "line_no", "account_id", "customer_id")
