"""A stored property graph that loads add to.

Every table keeps the rows that each version added; later versions never touch them. A load appends what the
graph lacks: new nodes and edges, and, apart from them, new properties of nodes and edges that arrive again.
The vertex and edge views are unions over these parts, so they need no copy of their own and no shuffle.

Layout under ``root``: ``<label or type>/v=<n>/changed=<0|1>/``, beside the applied files and the manifest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import PropertyGraph, identity
from ledgerline.sources.schemas import GRAPH_TABLES
from ledgerline.sources.store import VersionedStore


class GraphStore(VersionedStore):
    """A property graph under one root folder, with the files that were applied to it."""

    def _parts(self, name: str) -> DataFrame:
        rows = self.spark.read.schema(f"{GRAPH_TABLES[name]}, v int, changed int").parquet(f"{self.root}/{name}")
        return rows.where(F.col("v") <= self.version())

    def added(self, first: int = 0, last: int | None = None) -> PropertyGraph:
        """Nodes and edges that the versions ``first`` to ``last`` added, with the properties they had then."""
        between = F.col("v").between(first, self.version() if last is None else last)
        tables = {name: self._parts(name).where(between & (F.col("changed") == 0)).drop("v", "changed") for name in GRAPH_TABLES}
        return PropertyGraph.of(tables, tables)

    def table(self, name: str) -> DataFrame:
        """All nodes of a label, or edges of a type, with their latest properties."""
        parts, key = self._parts(name), identity(name)
        rows = parts.where("changed = 0").drop("v", "changed")
        props = [c for c in rows.columns if c not in key]
        if not props:
            return rows
        now = parts.where("changed = 1").groupBy(key).agg(F.max_by(F.struct(*props), "v").alias("_now"))
        latest = [F.when(F.col("_now").isNull(), F.col(c)).otherwise(F.col(f"_now.{c}")).alias(c) for c in props]
        return rows.join(now, key, "left").select(*key, *latest)

    def graph(self) -> PropertyGraph:
        """The whole graph as it stands."""
        tables = {name: self.table(name) for name in GRAPH_TABLES}
        return PropertyGraph.of(tables, tables)

    def _news(self, name: str, batch: DataFrame) -> DataFrame:
        """Rows of a batch that the graph lacks, and those that change properties (``changed`` = 1).

        Stored rows are first reduced to those that arrive again, so that a small batch shuffles no stored table.
        """
        key = identity(name)
        if self.version() < 0:
            return batch.withColumn("changed", F.lit(0))
        stored = self.table(name).withColumnsRenamed({c: f"_{c}" for c in batch.columns})

        def same(columns: list[str]) -> Column:
            return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])

        again = stored.join(batch.select(*key), same(key), "left_semi").withColumn("_stored", F.lit(1))
        return (batch.join(again, same(key), "left").where(F.col("_stored").isNull() | ~same(batch.columns))
                .select(*batch.columns, F.coalesce("_stored", F.lit(0)).alias("changed")))

    def add(self, batch: PropertyGraph, files: DataFrame | None = None, target: str = "graph") -> int:
        """Add a graph, and record ``files(file_name)`` as applied to ``target``, in one new version.

        Nodes come before the edges that need them, and the manifest last: a failed load leaves the graph as it was.
        """
        version = self.version() + 1
        write = lambda item: (version, item[0], None, self._write(
            self._news(*item), f"{self.root}/{item[0]}/v={version}", ["changed"]))
        with ThreadPoolExecutor(4) as pool:  # tables do not need each other, and most are small
            written = [*pool.map(write, batch.nodes().items())]
            written += pool.map(write, batch.edges().items())
        if files is not None:
            self.record_applied(files, target, version)
        self.commit(version, written)
        return version
