"""Delivered CSV files kept as whole texts, one row per delivery, and their lines checked against the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import null_tokens
from ledgerline.sources.tables import feed_rows

FIELDS = ["customer_id", "name", "dob", "kyc_status", "email", "phone", "address", "country", "account_id", "type", "balance",
          "opened_at", "branch_id", "txn_id", "src_account_id", "dst_account_id", "amount", "currency", "channel", "ts", "status"]


def delivered_lines(deliveries: DataFrame) -> DataFrame:
    """The lines below the header of ``deliveries(file_name, arrived_at, content)``, with fields by header name.

    Each file is read by its own header (kept in ``header``), so layouts may differ in the order and choice of
    fields. Unnamed columns are dropped, missing fields and missing-value tokens are null. ``line_no``
    counts from 1 at the header.
    """
    files = deliveries.select("file_name", "arrived_at", F.split("content", "\n").alias("lines"))
    files = files.withColumn("header", F.transform(F.split(F.get("lines", F.lit(0)), ","), F.trim))
    widest = files.agg(F.max(F.size("header"))).first()[0] or 1
    columns = [f"c{k}" for k in range(widest)]
    parsed = F.from_csv("line", ", ".join(f"{c} string" for c in columns), {"quote": '"', "escape": '"'})
    lines = (files.select("file_name", "arrived_at", "header", F.posexplode("lines").alias("at", "line"))
             .where("at > 0 and line <> ''").withColumn("parsed", parsed)
             .withColumn("values", F.array(*[F.col(f"parsed.{c}") for c in columns])))
    field = lambda name: F.get("values", (F.array_position("header", name) - 1).cast("int"))
    return lines.select("file_name", "arrived_at", (F.col("at") + 1).cast("long").alias("line_no"), "header",
                        *[null_tokens(field(name)).alias(name) for name in FIELDS])


def check_against_feeds(lines: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """``lines`` with ``in_feed``: whether a feed has that line with the same value in every field of the header.

    ``feeds`` holds the raw feed of each entity. Only feed rows of delivered files are shuffled.
    """
    names = lines.select("file_name").distinct()
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [feed_rows(feed.join(names, "file_name", "left_semi"), entity) for entity, feed in feeds.items()])
    known = known.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", F.struct(*[c for c in FIELDS if c in known.columns]).alias("feed"))
    agrees = [~F.array_contains("header", c) | F.col(c).eqNullSafe(F.col(f"feed.{c}")) for c in known.schema["feed"].dataType.names]
    same = F.col("feed").isNotNull() & reduce(lambda a, b: a & b, agrees)
    return lines.join(known, ["file_name", "line_no"], "left").select(
        "file_name", "arrived_at", "line_no", *FIELDS, same.alias("in_feed"))
