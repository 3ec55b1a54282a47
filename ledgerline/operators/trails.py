"""Suspicious money flows over stored transactions: trails from given accounts, and round trips.

Only transactions with a time can be put in order, so those without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import materialize

# The stored stand-in for a missing time, and a time before every transaction.
NO_TIME = "timestamp_ntz'1970-01-01 00:00:00'"
BEGINNING = "timestamp_ntz'0001-01-01 00:00:00'"


def timed_moves(fact: DataFrame) -> DataFrame:
    """``(txn_id, src, dest, at)`` of the transactions that have a time."""
    return fact.where(f"timestamp <> {NO_TIME}").select(
        "txn_id", F.col("src_account_id").alias("src"), F.col("dest_account_id").alias("dest"), F.col("timestamp").alias("at"))


def trace(spark: SparkSession, fact: DataFrame, start: DataFrame, path: str) -> DataFrame:
    """Accounts that money from the ``start(account_id)`` accounts can have reached.

    ``(account_id, first_reached_at, min_hops)``; the start accounts themselves are left out. Round n extends
    only the trails that reached an account earlier than before in round n - 1, and writes what it
    finds below ``path``. After it, every account's time is the earliest over at most n transactions, so the
    round that first finds an account gives its fewest hops.
    """
    moves = materialize(spark, timed_moves(fact).select("src", "dest", "at").distinct(), f"{path}/moves")
    log, hops = f"{path}/reached", 0
    found = start.select("account_id", F.expr(BEGINNING).alias("at")).distinct()
    while True:
        found.write.parquet(f"{log}/hops={hops}")
        last = spark.read.schema("account_id string, at timestamp_ntz").parquet(f"{log}/hops={hops}")
        reached = spark.read.schema("account_id string, at timestamp_ntz, hops int").parquet(log)
        if last.isEmpty():
            break
        before = reached.groupBy("account_id").agg(F.min("at").alias("before"))
        found = (moves.join(last.select(F.col("account_id").alias("src"), F.col("at").alias("since")), "src")
                 .where("at > since").groupBy(F.col("dest").alias("account_id")).agg(F.min("at").alias("at"))
                 .join(before, "account_id", "left").where("before is null or at < before").select("account_id", "at"))
        hops += 1
    return (reached.where("hops > 0").groupBy("account_id")
            .agg(F.min("at").alias("first_reached_at"), F.min("hops").alias("min_hops")))


def round_trips(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Rings of two or three transfers, each later than the one before, that end where they began.

    Rings of three are looked for among pairs of accounts first, however many transfers a pair has. Each
    circle of accounts is found at its account with the fewest neighbours: a busy account then never
    combines all its senders with all its receivers.
    """
    moves = timed_moves(fact).where("src <> dest")
    back = moves.select(F.col("txn_id").alias("txn_2"), F.col("src").alias("dest"), F.col("dest").alias("src"), F.col("at").alias("returned_at"))
    nothing = F.lit(None).cast("string")
    two = moves.join(back, ["src", "dest"]).where("returned_at > at").select(
        F.col("txn_id").alias("txn_1"), "txn_2", nothing.alias("txn_3"), F.col("src").alias("account_1"),
        F.col("dest").alias("account_2"), nothing.alias("account_3"), F.col("at").alias("started_at"), "returned_at")

    pairs = materialize(spark, moves.groupBy("src", "dest").agg(F.max("at").alias("last")), f"{path}/pairs")
    size = pairs.select(F.explode(F.array("src", "dest")).alias("account")).groupBy("account").count()
    rank = lambda side: size.select(F.col("account").alias(side), F.struct("count", "account").alias(f"{side}_rank"))
    ranked = materialize(spark, pairs.join(rank("src"), "src").join(rank("dest"), "dest"), f"{path}/ranked")
    leaving = ranked.where("src_rank < dest_rank").select(F.col("src").alias("a"), F.col("dest").alias("b"), F.col("last").alias("ab"))
    coming = ranked.where("dest_rank < src_rank").select(F.col("dest").alias("a"), F.col("src").alias("c"), F.col("last").alias("ca"))
    closing = pairs.select(F.col("src").alias("b"), F.col("dest").alias("c"), F.col("last").alias("bc"))
    circles = leaving.join(coming, "a").where("b <> c").join(closing, ["b", "c"])

    # A circle can begin at any of its accounts. The last transfers of the pairs ahead end hopeless rings early.
    turn = lambda p, q, r: F.struct(F.col(p).alias("p"), F.col(q).alias("q"), F.col(r).alias("r"),
                                    F.col(q + r).alias("last_2"), F.col(r + p).alias("last_3"))
    turns = circles.select(F.explode(F.array(turn("a", "b", "c"), turn("b", "c", "a"), turn("c", "a", "b"))).alias("t")).select("t.*")
    step = lambda n, src, dest: moves.select(F.col("txn_id").alias(f"txn_{n}"), F.col("src").alias(src), F.col("dest").alias(dest), F.col("at").alias(f"at_{n}"))
    three = (turns.join(step(1, "p", "q"), ["p", "q"]).where("at_1 < last_2")
             .join(step(2, "q", "r"), ["q", "r"]).where("at_2 > at_1 and at_2 < last_3")
             .join(step(3, "r", "p"), ["r", "p"]).where("at_3 > at_2"))
    return two.unionByName(three.select(
        "txn_1", "txn_2", "txn_3", F.col("p").alias("account_1"), F.col("q").alias("account_2"), F.col("r").alias("account_3"),
        F.col("at_1").alias("started_at"), F.col("at_3").alias("returned_at")))
