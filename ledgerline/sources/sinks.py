"""Sinks: Parquet tables, dated clean batches, ISO CSV exports and JDBC export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet (optionally partitioned) and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    Used where one result feeds several later steps: they read the written table instead of
    recomputing the plan, and a lost executor does not force a recomputation from the feeds.
    """
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)  # known, so no file is opened to find out


def write_dated_batches(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by ``batch_date``, replacing only the dates being written.

    Dynamic partition overwrite leaves every other batch date in place, so writing the same input
    twice leaves the same rows. Returns the table as read back.
    """
    (rows.hint("rebalance", "batch_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path))
    back = spark.read.parquet(path)
    return back.select(*rows.columns)


def export_iso_csv(df: DataFrame, path: str) -> str:
    """Headed, double-quoted CSV with ISO dates and UTC ``Z`` timestamps; null fields are empty.

    Timestamps are wall clocks already in UTC, so they are formatted, not converted. Decimals
    print plainly with their scale (``1234.50``).
    """
    out = []
    for field in df.schema.fields:
        name, kind = field.name, field.dataType.simpleString()
        if kind.startswith("timestamp"):
            out.append(F.date_format(F.col(name), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(name))
        elif kind == "date":
            out.append(F.date_format(F.col(name), "yyyy-MM-dd").alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    (df.select(*out).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export back as nullable text columns."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("inferSchema", False).option("nullValue", "").csv(path))


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, mode: str = "append") -> None:
    """Send a merged table to a relational database in batches of ``batch_size`` rows.

    Each Spark partition opens one connection and inserts its rows in JDBC batches; the number of
    partitions bounds the number of concurrent connections.
    """
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url=url, table=table, properties=properties or {}))
