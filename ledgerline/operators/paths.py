"""Paths through the property graph: which nodes a sequence of edges links, and in how many ways."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.graph import PropertyGraph, typed_edges
from ledgerline.sources.sinks import materialize

ENDS = ["from_label", "from_id", "to_label", "to_id"]


@dataclass(frozen=True)
class Hop:
    """One step of a path: an edge type, followed from source to destination (``out``), back (``in``) or either way (``any``)."""

    edge: str
    way: str = "out"


def _step(edges: DataFrame, way: str, label: str | None) -> DataFrame:
    """Where one hop leads: its ends and ``n`` parallel edges; with ``label`` one row an edge, named in that column.

    An edge from a node to itself is one step, also where it may be followed either way.
    """
    end = lambda a, b: [F.col(f"{a}_label").alias("from_label"), F.col(f"{a}_id").alias("from_id"),
                        F.col(f"{b}_label").alias("to_label"), F.col(f"{b}_id").alias("to_id"), F.col("edge")]
    rows = edges.withColumn("edge", F.struct("src_id", "dst_id", "txn_id", "created_at"))
    loop = (F.col("src_label") == F.col("dst_label")) & (F.col("src_id") == F.col("dst_id"))
    steps = {"out": lambda: rows.select(*end("src", "dst")), "in": lambda: rows.select(*end("dst", "src")),
             "any": lambda: rows.select(*end("src", "dst")).unionByName(rows.where(~loop).select(*end("dst", "src")))}[way]()
    if label is None:
        return steps.groupBy(*ENDS).agg(F.count("*").alias("n"))
    return steps.select(*ENDS, F.col("edge").alias(label), F.lit(1).cast("long").alias("n"))


def match_paths(spark: SparkSession, graph: PropertyGraph, hops: list[Hop], work_dir: str) -> DataFrame:
    """``(from_label, from_id, to_label, to_id, n_paths)`` for every pair of nodes that ``hops`` link.

    A path takes one edge for each hop and no edge twice; it may pass a node again. Parallel edges give paths of their own.

    Matching starts at the hop with the fewest edges and grows towards the side with fewer. Paths are counted, not
    listed: partial paths with the same ends are one row, apart from edges that a hop still to come could take again.
    """
    kinds = Counter(hop.edge for hop in hops)
    tables = {kind: materialize(spark, typed_edges(kind, graph.edges()[kind]), f"{work_dir}/{kind}") for kind in kinds}
    size = {kind: table.count() for kind, table in tables.items()}
    step = lambda i: _step(tables[hops[i].edge], hops[i].way, f"edge_{i}" if kinds[hops[i].edge] > 1 else None)
    first = last = min(range(len(hops)), key=lambda i: size[hops[i].edge])
    found = step(first)
    while last - first + 1 < len(hops):
        forward = first == 0 or last + 1 < len(hops) and size[hops[last + 1].edge] <= size[hops[first - 1].edge]
        i = last + 1 if forward else first - 1
        taken = [c for c in found.columns if c.startswith("edge_") and hops[int(c[5:])].edge == hops[i].edge]
        new = step(i).withColumnsRenamed({c: f"_{c}" for c in [*ENDS, "n"]})
        near, far, kept = ("to", "from", "to") if forward else ("from", "to", "from")
        meet: list[Column] = [F.col(f"{near}_{x}") == F.col(f"_{far}_{x}") for x in ("label", "id")]
        meet += [~F.col(c).eqNullSafe(F.col(f"edge_{i}")) for c in taken]
        found = found.join(new, reduce(Column.__and__, meet)).withColumns(
            {f"{kept}_{x}": F.col(f"_{kept}_{x}") for x in ("label", "id")} | {"n": F.col("n") * F.col("_n")})
        first, last = min(first, i), max(last, i)
        ahead = {hop.edge for hop in [*hops[:first], *hops[last + 1:]]}
        used = [c for c in found.columns if c.startswith("edge_") and hops[int(c[5:])].edge in ahead]
        found = found.groupBy(*ENDS, *used).agg(F.sum("n").alias("n"))
    return found.groupBy(*ENDS).agg(F.sum("n").alias("n_paths"))
