"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import clean_email
from ledgerline.session import run_dir
from ledgerline.sources.sinks import materialize


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links(u, v)``; ``group`` is the smallest node that links lead to.

    Each round moves the larger neighbours of every node to its smallest one, then the smaller ones likewise: a long
    chain halves each time, and no link is lost. Minima are combined before the shuffle and joined back, so a
    node with very many neighbours is never gathered in one task. Rounds are written to the shared folder.
    """
    base = run_dir(spark, "groups")
    down = lambda rows: rows.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    tree = materialize(spark, down(links), f"{base}/0")
    state, turn = None, 0
    while True:
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, turn = now, turn + 1
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = materialize(spark, down(small.unionByName(least.select("u", F.col("m").alias("v")))), f"{base}/{turn}")
    alone = links.select(F.explode(F.array("u", "v")).alias("node")).where("node is not null").distinct()
    roots = tree.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("group"))
    return alone.join(roots, "node", "left").select("node", F.coalesce("group", "node").alias("group"))


def shared_contacts(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Rings of customers who share phones or e-mail addresses, also through others: customer_id, ring_id, n_customers.

    Addresses compare in lower case without outer white space. Customers who share nothing are left out.
    """
    contacts = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), F.col("phone").cast("string").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.nullif(clean_email("email"), F.lit("")).alias("value")))).alias("contact"))
    contacts = contacts.where("contact.value is not null")
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = contacts.join(first, "contact").select(F.col("customer_id").alias("u"), F.col("first").alias("v"))
    rings = connected_groups(spark, links.where("u <> v")).select(F.col("node").alias("customer_id"), F.col("group").alias("ring_id"))
    return rings.join(rings.groupBy("ring_id").agg(F.count("*").alias("n_customers")), "ring_id").select(
        "customer_id", "ring_id", "n_customers")
