"""Landing CSV files read into feed rows (``file_name``, ``line_no``, text fields by header name).

Files of one entity may come in several layouts: alternate account files put ``opened_at``
before ``status`` and have no ``balance``; alternate transaction files end in unnamed empty
columns. Spark applies one header to every file of a read, so each layout (its header line, as
recorded in ``landing_files``) is read on its own, unnamed columns are dropped, and the layouts
are combined by column name. Every field is read as nullable text; missing-value tokens are
handled later by :func:`ledgerline.sources.tables.feed_rows`.

``line_no`` is the record's number in its file, counting the header as line 1. Spark reads a
file in splits, and rows are numbered without gathering a file in one task: rows are counted per
(file, split), a running sum over the splits of each file (one row per split) gives each split's
offset, and a row adds its position within the split, which ``monotonically_increasing_id``
preserves because a split is read in order within one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import FEED_FIELDS


def _read_layout(spark: SparkSession, paths: list[str], header: str, fields: list[str]) -> DataFrame:
    names = [h.strip() for h in header.split(",")]
    raw = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"')
           .option("escape", '"').option("nullValue", None).option("emptyValue", "")
           .option("mode", "PERMISSIVE").csv(paths))
    kept = [(col, name) for col, name in zip(raw.columns, names) if name]
    rows = raw.select(*[F.col(f"`{col}`").cast("string").alias(name) for col, name in kept],
                      F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_pos"))
    for field in fields:
        if field not in rows.columns:
            rows = rows.withColumn(field, F.lit(None).cast("string"))
    return rows.select("_path", "_split", "_pos", *fields)


def read_landing_csv(spark: SparkSession, files: DataFrame, entity: str) -> DataFrame:
    """Feed rows of the CSV files listed in ``files`` (columns ``path``, ``file_name``, ``header``).

    ``path`` is where the file lies, ``file_name`` its name in the landing manifest and ``header``
    its header line. The list of files is metadata and is read to the driver to plan one read per
    layout; the rows themselves never are.
    """
    fields = FEED_FIELDS[entity]
    listing = files.select("path", "file_name", "header").distinct().collect()
    by_header: dict[str, list[str]] = {}
    for row in listing:
        by_header.setdefault(row["header"], []).append(row["path"])
    parts = [_read_layout(spark, paths, header, fields) for header, paths in by_header.items()]
    rows = reduce(DataFrame.unionByName, parts).withColumn("_path", _bare_path(F.col("_path")))
    per_split = rows.groupBy("_path", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = rows.join(offsets.drop("_n"), ["_path", "_split"]).withColumn(
        "line_no", (F.col("_before") + F.col("_pos") - F.col("_first") + 2).cast("long"))
    names = spark.createDataFrame([(r["path"], r["file_name"]) for r in listing], "path string, file_name string")
    names = names.select(_bare_path(F.col("path")).alias("_path"), "file_name")
    resolved = numbered.join(names, "_path", "left")
    return resolved.select(F.coalesce("file_name", "_path").alias("file_name"), "line_no", *fields)


def _bare_path(c):
    """A file path without its ``file:`` scheme, so listed and read paths compare equal."""
    return F.regexp_replace(c, "^file:(//)?", "")
