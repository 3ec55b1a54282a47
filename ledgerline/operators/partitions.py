"""Monthly partitioning of the transaction fact.

``txn_month`` is the first day of the month of ``timestamp``; every time before 2020 (the epoch
default included) shares one catch-all partition, 2019-12-01. Filters are written on
``timestamp`` so they reach the Parquet scan, and, when the fact carries ``txn_month`` as a
partition column, the same bounds are clamped onto it so whole months are pruned.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATCH_ALL_MONTH = dt.date(2019, 12, 1)
FIRST_MONTH_START = dt.datetime(2020, 1, 1)


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _date(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def txn_month(ts: Column) -> Column:
    """First day of the month, with every time before 2020 in the 2019-12-01 partition."""
    return F.when(ts < _ntz(FIRST_MONTH_START), _date(CATCH_ALL_MONTH)).when(
        ts.isNotNull(), F.trunc(F.to_date(ts), "month"))


def clamp_month(value: dt.datetime) -> dt.date:
    """The partition a timestamp falls in."""
    if value < FIRST_MONTH_START:
        return CATCH_ALL_MONTH
    return dt.date(value.year, value.month, 1)


def next_month(month: dt.date) -> dt.date:
    return dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)


def with_txn_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("txn_month", txn_month(F.col("timestamp")))


def time_range(fact: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with ``lo <= timestamp <= hi`` (inclusive); null times drop out."""
    cond = F.col("timestamp").between(_ntz(lo), _ntz(hi))
    if "txn_month" in fact.columns:
        cond = cond & F.col("txn_month").between(_date(clamp_month(lo)), _date(clamp_month(hi)))
    return fact.where(cond)


def _within(ts: Column, month: dt.date) -> Column:
    """Whether ``ts`` lies in one monthly partition, as bounds that reach the Parquet scan."""
    if month == CATCH_ALL_MONTH:
        return ts < _ntz(FIRST_MONTH_START)
    end = next_month(month)
    return (ts >= _ntz(dt.datetime(month.year, month.month, 1))) & (ts < _ntz(dt.datetime(end.year, end.month, 1)))


def in_months(ts: Column, months: list[str | None]) -> Column:
    """Whether ``ts`` lies in any of the ``yyyy-MM-dd`` months; None stands for rows without a time."""
    return reduce(Column.__or__, [ts.isNull() if m is None else _within(ts, dt.date.fromisoformat(m)) for m in months])


def month_rows(fact: DataFrame, month: dt.date) -> DataFrame:
    """The rows of one monthly partition.

    Written as a range on ``timestamp`` so the Parquet reader skips row groups; a partitioned fact
    additionally prunes to the one ``txn_month`` folder.
    """
    cond = _within(F.col("timestamp"), month)
    if "txn_month" in fact.columns:
        cond = cond & (F.col("txn_month") == _date(month))
    return fact.where(cond)


def partition_counts(fact: DataFrame) -> DataFrame:
    """Rows per monthly partition in partition order, those without a time last; empty months are absent."""
    keyed = fact if "txn_month" in fact.columns else with_txn_month(fact)
    return (keyed.groupBy("txn_month").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("txn_month").asc_nulls_last()))


def write_by_month(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the fact partitioned by ``txn_month``.

    The rebalance hint shuffles rows so each task writes few months, while adaptive execution
    splits a large month over several tasks and merges small ones, keeping file sizes even.
    """
    keyed = fact if "txn_month" in fact.columns else with_txn_month(fact)
    (keyed.hint("rebalance", "txn_month")
     .sortWithinPartitions("txn_month", "timestamp")
     .write.mode(mode).partitionBy("txn_month").parquet(path))
