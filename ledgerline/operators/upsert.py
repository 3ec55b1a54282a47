"""Keyed upserts (insert or overwrite by key) and the signed change rows they produce.

A merge is a pure function of the stored table and a batch: the batch is reduced to its last row
per key in feed order (``max_by`` over ``(file_name, line_no)``, combined map-side), stored rows
whose key is not in the batch are kept unchanged and every winner replaces its stored row in all
columns, nulls included. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.clean import source_order

CHANGE_COLS = ["timestamp", "currency", "amount"]


def last_per_key(batch: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per non-null key: the last row in feed order, all ``cols`` taken from it."""
    latest = F.max_by(F.struct(*cols), source_order()).alias("_row")
    return (batch.where(F.col(key).isNotNull()).groupBy(key).agg(latest)
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols if c != key]))


def merge_by_key(stored: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Stored rows without a winner, unchanged, plus every winner (one row per key).

    The anti join shuffles the stored table once on the key; keys are unique on both sides, so no
    partition of this join can be skewed.
    """
    cols = stored.columns
    kept = stored.join(winners.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(winners.select(*cols))


def change_rows(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Signed change rows of a fact upsert: +1 with new values, -1 with the replaced values.

    Only winners can change the fact, so they are joined to the stored rows of their keys; a
    winner equal to its stored row in timestamp, currency and amount (nulls equal) emits nothing.
    """
    old = stored.select("txn_id", *[F.col(c).alias(f"_old_{c}") for c in CHANGE_COLS],
                        F.lit(True).alias("_stored"))
    paired = winners.select("txn_id", *CHANGE_COLS).join(old, "txn_id", "left")
    same = F.lit(True)
    for c in CHANGE_COLS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = paired.where(F.col("_stored").isNull() | ~same)
    plus = changed.select("txn_id", F.lit(1).alias("sign"), *CHANGE_COLS)
    minus = changed.where(F.col("_stored").isNotNull()).select(
        "txn_id", F.lit(-1).alias("sign"), *[F.col(f"_old_{c}").alias(c) for c in CHANGE_COLS])
    return plus.unionByName(minus)
