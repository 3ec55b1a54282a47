"""A versioned folder of warehouse tables with one writer and a commit manifest.

Layout under ``root``::

    tables/<table>/v=<n>/...      data written by version n (partitioned by month or bucket)
    quarantine/v=<n>/             rows a load refused, with the rules they broke
    applied/v=<n>/                files applied by version n, per target
    manifest/v=<n>/               what version n wrote; written last, it is the commit

The fact is copy-on-write per month and the dimensions per hash bucket of their key: a load rewrites
only the parts it touches, and the manifest records which version holds each part. Streams append
changes instead, which one merge folds into the parts they touch. A crash before the manifest is
written leaves the previous version current; the next attempt clears what the failed one left
behind. Later versions never overwrite earlier folders, so readers are never disturbed.

The manifest and the applied-file lists are metadata (one row per table part or file), so they
are read to the driver; table data never is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators.partitions import in_months, txn_month
from ledgerline.sources.schemas import APPLIED_FILES, MANIFEST, TABLE_SCHEMAS

NO_PART = "null"
# Manifest marks in place of a part: appended changes, and the point up to which they are merged.
CHANGES, MERGED = "changes", "merged"
# Buckets of a dimension. A stored part names its bucket, so the number holds for the life of a store.
BUCKETS = 64
PART_COLUMN = {"fact_txn": "txn_month", "dim_customer": "bucket", "dim_account": "bucket"}


def part_value(table: str) -> Column:
    """The month of a fact row, or the bucket of a dimension row."""
    if table == "fact_txn":
        return txn_month(F.col("timestamp"))
    return F.pmod(F.xxhash64(TABLE_SCHEMAS[table].fields[0].name), F.lit(BUCKETS)).cast("int")


def part_name(value: Column) -> Column:
    """A part as the manifest names it; fact rows without a time have one of their own."""
    return F.coalesce(value.cast("string"), F.lit(NO_PART))


def _fields(names: list[str]) -> list[StructField]:
    """Bookkeeping columns: names of files, and numbers."""
    return [StructField(c, StringType() if c.endswith("file") else LongType()) for c in names]


@dataclass
class ManifestEntry:
    version: int
    table_name: str
    part: str | None
    location: str | None


class VersionedStore:
    """Tables under one root folder that grow by versions; what no manifest names does not count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[ManifestEntry] | None = None

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def entries(self) -> list[ManifestEntry]:
        """Committed manifest rows. Read once, then kept current by this (single) writer."""
        if self._entries is None:
            path = f"{self.root}/manifest"
            rows = self.spark.read.schema(MANIFEST).parquet(path).collect() if self._exists(path) else []
            self._entries = [ManifestEntry(r.version, r.table_name, r.part, r.location) for r in rows]
        return list(self._entries)

    def version(self) -> int:
        return max((e.version for e in self.entries()), default=-1)

    def applied_files(self, target: str) -> DataFrame:
        """Files recorded as applied to ``target`` by committed versions."""
        path = f"{self.root}/applied"
        committed = self.version()
        if committed < 0 or not self._exists(path):
            return self.spark.createDataFrame([], APPLIED_FILES).select("file_name")
        applied = self.spark.read.schema(APPLIED_FILES).parquet(path)
        return applied.where((F.col("target") == target) & (F.col("version") <= committed)).select("file_name")

    def _write(self, df: DataFrame, path: str, by: list[str] | None = None) -> str:
        """Write below a folder of the version in progress. A failed attempt at the same version may have left
        files of other partitions there, so the folder is replaced whole, whatever the session's setting."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*(by or [])).parquet(path)
        return path

    def record_applied(self, files: DataFrame, target: str, version: int) -> None:
        self._write(files.select("file_name", F.lit(target).alias("target"), F.lit(version).alias("version")),
                    f"{self.root}/applied/v={version}")

    def commit(self, version: int, rows: list[tuple]) -> None:
        """Write the manifest of ``version``: from now on it is the current version."""
        self._write_manifest(version, rows)

    def _write_manifest(self, version: int, rows: list[tuple]) -> None:
        current = self.entries()
        self._write(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{self.root}/manifest/v={version}")
        self._entries = current + [ManifestEntry(*r) for r in rows]


class WarehouseStore(VersionedStore):
    """Versioned star-schema tables under one root folder."""

    # ----- reading -------------------------------------------------------------------------
    def table_version(self, name: str) -> int:
        """The last version that changed ``name``: what a summary of the table has to reflect."""
        return max((e.version for e in self.entries() if e.table_name == name and e.part != CHANGES), default=-1)

    def changed_parts(self, name: str, after: int) -> set[str] | None:
        """Parts of ``name`` written since version ``after``; None if the whole table was."""
        newer = [e for e in self.entries() if e.table_name == name and e.version > after]
        return None if any(e.part is None for e in newer) else {e.part for e in newer} - {CHANGES, MERGED}

    def table(self, name: str, extra: list[str] | None = None, parts: list[str] | None = None,
              written: list[tuple] = ()) -> DataFrame:
        """The current rows of ``name`` (``dim_customer``, ``dim_account``, ``fact_txn`` or
        ``daily_summary``), or of some ``parts`` of it only.

        ``extra`` names bookkeeping columns some versions carry (null where a version lacks them).
        ``written`` are manifest rows of the version being written, to read it before its commit.
        """
        schema = TABLE_SCHEMAS[name]
        extra = extra or []
        cols = [f.name for f in schema.fields] + extra
        entries = sorted((e for e in [*self.entries(), *[ManifestEntry(*r) for r in written]]
                          if e.table_name == name and e.part not in (CHANGES, MERGED)), key=lambda e: e.version)
        wholes = [e for e in entries if e.part is None]
        base_version = wholes[-1].version if wholes else -1
        base = self.spark.read.parquet(wholes[-1].location) if wholes else self.spark.createDataFrame([], schema)
        base = base.withColumns({f.name: F.lit(None).cast(f.dataType) for f in _fields(extra) if f.name not in base.columns})
        overrides = {e.part: e for e in entries if e.part is not None and e.version > base_version}
        if parts is not None:
            overrides, base = ({p: e for p, e in overrides.items() if p in parts},
                               self._only(name, base, [p for p in parts if p not in overrides]))
        elif overrides:
            base = base.where(~part_name(part_value(name)).isin(list(overrides)))
        found = [base.select(*cols)]
        by_place: dict[str, list[str]] = {}
        for part, e in overrides.items():
            if e.location is not None:
                by_place.setdefault(e.location, []).append(part)
        for place, held in sorted(by_place.items()):
            rows = self.spark.read.schema(StructType([*schema.fields, *_fields(extra),
                                                      StructField(PART_COLUMN[name], StringType())])).parquet(place)
            found.append(rows.where(part_name(F.col(PART_COLUMN[name])).isin(held)).select(*cols))
        return reduce(DataFrame.unionByName, found)

    @staticmethod
    def _only(name: str, rows: DataFrame, parts: list[str]) -> DataFrame:
        """Rows of some parts; months also as ranges of time, which reach the Parquet scan."""
        if not parts:
            return rows.where(F.lit(False))
        if name == "fact_txn":
            rows = rows.where(in_months(F.col("timestamp"), [None if p == NO_PART else p for p in parts]))
        return rows.where(part_name(part_value(name)).isin(parts))

    def changes(self, name: str) -> DataFrame | None:
        """Changes of ``name`` that were appended since the last merge; None if there are none."""
        own = [e for e in self.entries() if e.table_name == name]
        merged = max((e.version for e in own if e.part == MERGED), default=-1)
        places = [e.location for e in own if e.part == CHANGES and e.version > merged]
        return self.spark.read.parquet(*places) if places else None

    # ----- writing -------------------------------------------------------------------------
    def bootstrap(self, locations: dict[str, str], applied: DataFrame | None = None) -> None:
        """Register existing Parquet tables (read in place, not copied) as version 0."""
        if self.version() >= 0:
            return
        if applied is not None:
            (applied.select("file_name", "target", F.lit(0).alias("version"))
             .write.mode("append").parquet(f"{self.root}/applied/v=0"))
        rows = [(0, table, None, loc) for table, loc in locations.items()]
        self._write_manifest(0, rows)

    def location(self, table: str, version: int) -> str:
        return f"{self.root}/tables/{table}/v={version}"

    def write_whole(self, table: str, df: DataFrame, version: int) -> tuple:
        """Write a whole new version of a table; returns its manifest row."""
        return version, table, None, self._write(df, self.location(table, version))

    def write_parts(self, table: str, df: DataFrame, parts: list[str], version: int) -> list[tuple]:
        """Write the full new content of the given parts; returns their manifest rows.

        ``df`` holds every row of those parts. A part with no rows left is recorded as empty.
        """
        column = PART_COLUMN[table]
        df = df.withColumn(column, part_value(table)).hint("rebalance", column)
        df = df.sortWithinPartitions(column, *(["timestamp"] if table == "fact_txn" else []))
        loc = self._write(df, self.location(table, version), [column])
        present = self._partition_values(loc, column)
        return [(version, table, p, loc if p in present else None) for p in parts]

    def write_changes(self, table: str, df: DataFrame, version: int) -> tuple:
        """Append changes of a table, to be merged later; returns their manifest row."""
        return version, table, CHANGES, self._write(df, f"{self.root}/tables/{table}-changes/v={version}")

    def _partition_values(self, path: str, column: str) -> set[str]:
        """Values of ``column`` that have a partition folder under ``path`` (a listing, no scan)."""
        if not self._exists(path):
            return set()
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        values = set()
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{column}="):
                value = jvm.org.apache.hadoop.fs.Path(name).getName().split("=", 1)[1]
                values.add(NO_PART if value == "__HIVE_DEFAULT_PARTITION__" else value)
        return values

    def write_quarantine(self, rejects: DataFrame, version: int) -> str:
        return self._write(rejects, f"{self.root}/quarantine/v={version}")
