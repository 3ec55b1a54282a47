"""Connected components of a link table, by alternating star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; component is its smallest node.

    Each round links the larger neighbours of every node to its smallest neighbour, then the
    smaller ones likewise, so paths shrink by half while no link is lost. Minima are combined before the
    shuffle and joined back, so a node with very many neighbours is never gathered in one task.
    Self-links only name a node. Rounds are written to the shared folder.
    """
    links = staged(spark, links.select(F.col("u").cast("long"), F.col("v").cast("long"))
                   .where("u is not null and v is not null").distinct(), "links")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    tree = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    before = None
    while True:
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        tree = staged(spark, small, "components")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = tree.groupBy("u").agg(F.min("v").alias("m"))
    return (nodes.join(roots, nodes["node"] == roots["u"], "left")
            .select("node", F.coalesce("m", "node").alias("component")))
