"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes under rotations learned from a sample (iterative quantisation). A code
is cut into substrings, each with an index of its own. If two codes differ in at most r bits, one of
their m substrings differs in at most r // m bits, so probing these buckets finds every code within the
radius. What is found is ranked by exact inner products of the original vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

SAMPLE_ROWS = 10_000
CODE_BITS = 128
SUBSTRING_BITS = 8
# Part of a sample's true neighbours that must lie within the radius; what the search finds follows it.
TARGET_RECALL = 0.97
BLOCK_ROWS = 8_192

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Codec(NamedTuple):
    """Mean and rotations of the codes, the longest vector's length, and the search radius in bits."""

    mean: np.ndarray
    rotations: np.ndarray
    longest: float
    radius: int

    def codes(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Codes as bytes. Rows are padded to equal length, so that the nearest by angle is the one
        with the largest inner product; queries are scaled instead."""
        size = np.linalg.norm(vectors, axis=1)
        if queries:
            wide = np.c_[vectors / size[:, None], np.zeros(len(vectors))]
        else:
            wide = np.c_[vectors / self.longest, np.sqrt(np.maximum(0, 1 - (size / self.longest) ** 2))]
        return np.packbits((wide - self.mean) @ self.rotations > 0, axis=1)


def _rotation(x: np.ndarray, bits: int, rng: np.random.Generator) -> np.ndarray:
    """Iterative quantisation: principal axes, then the rotation that moves points nearest to +-1 corners."""
    _, _, axes = np.linalg.svd(x, full_matrices=False)
    axes = axes[:bits].T
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(20):
        u, _, v = np.linalg.svd(np.sign(x @ axes @ turn).T @ (x @ axes))
        turn = (u @ v).T
    return axes @ turn


def learn(sample: np.ndarray, longest: float, k: int) -> Codec:
    """Rotations and radius from a sample: the radius covers ``TARGET_RECALL`` of its own neighbours."""
    rng = np.random.default_rng(7)
    size = np.linalg.norm(sample, axis=1)
    wide = np.c_[sample / longest, np.sqrt(np.maximum(0, 1 - (size / longest) ** 2))]
    mean = wide.mean(axis=0)
    parts, have = [], 0
    while have < CODE_BITS:
        parts.append(_rotation(wide - mean, min(wide.shape[1], CODE_BITS - have), rng))
        have += parts[-1].shape[1]
    codec = Codec(mean, np.concatenate(parts, axis=1), longest, CODE_BITS)
    some = sample[:200]
    scores = some @ sample.T
    scores[np.arange(len(some)), np.arange(len(some))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    found, all_ = codec.codes(some, True), codec.codes(sample, False)
    apart = np.bitwise_count(found[:, None, :] ^ all_[near]).sum(axis=2)
    return codec._replace(radius=int(np.quantile(apart, TARGET_RECALL)))


def within(queries: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (query, code) within ``radius`` bits, through one index for each byte of the codes."""
    found = np.zeros((len(queries), len(codes)), bool)
    reach = radius // codes.shape[1]
    for part in range(codes.shape[1]):
        order = np.argsort(codes[:, part], kind="stable")
        starts = np.searchsorted(codes[order, part], np.arange(257))
        probes = _DISTANCE[queries[:, part]] <= reach
        for value in np.flatnonzero(np.diff(starts)):
            asking = np.flatnonzero(probes[:, value])
            if len(asking):
                found[np.ix_(asking, order[starts[value]:starts[value + 1]])] = True
    q, c = np.nonzero(found)
    words = lambda x: np.ascontiguousarray(x).view(np.uint64)
    near = np.concatenate([np.bitwise_count(words(queries)[a] ^ words(codes)[b]).sum(axis=1) <= radius
                           for a, b in zip(np.array_split(q, 1 + len(q) // 2_000_000), np.array_split(c, 1 + len(c) // 2_000_000), strict=True)])
    return q[near], c[near]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product for each query.

    Both tables hold ``(vec_id, embedding)``. A query's own row is no candidate; ties go to the smaller
    vec_id. Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part, nor do rows without id. Rows that share a vec_id count once. A query that
    finds fewer than ``k`` within the radius is asked again without one. Queries and rows meet in blocks.
    """
    sound = lambda df: (df.where("vec_id is not null and embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
                        .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
                        .groupBy("vec_id").agg(F.min("v").alias("v")))
    rows = staged(spark, sound(vectors), "vectors")
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == width["n"])
    asked = sound(queries).where(F.size("v") == width["n"])
    longest = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("v").toArrow()
    codec = learn(_matrix(sample["v"]), longest, k)
    first = staged(spark, _search(rows, asked, codec, k), "neighbours")
    short = asked.join(first.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k), "vec_id", "left_anti")
    rest = _search(rows, short, codec._replace(radius=CODE_BITS), k)
    again = short.select(F.col("vec_id").alias("query_id"))
    return first.join(again, "query_id", "left_anti").unionByName(rest).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, asked: DataFrame, codec: Codec, k: int) -> DataFrame:
    blocks = lambda df: max(1, -(-df.count() // BLOCK_ROWS))
    of_rows, of_queries = blocks(rows), blocks(asked)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "v", block(of_queries).cast("int").alias("qb"), every(of_rows).alias("rb"))
    right = rows.select("vec_id", "v", every(of_queries).alias("qb"), block(of_rows).cast("int").alias("rb"))

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not queries.num_rows or not block.num_rows:
            return empty
        qid, cid, codes, all_ = np.asarray(queries["vec_id"]), np.asarray(block["vec_id"]), _matrix(queries["v"]), _matrix(block["v"])
        out = [empty]
        for part in np.array_split(np.arange(len(qid)), 1 + len(qid) // 512):
            q, c = within(codec.codes(codes[part], True), codec.codes(all_, False), codec.radius)
            q = part[q]
            own = qid[q] != cid[c]
            q, c = q[own], c[own]
            score = np.concatenate([np.einsum("ij,ij->i", codes[a], all_[b]) for a, b in zip(
                np.array_split(q, 1 + len(q) // 200_000), np.array_split(c, 1 + len(c) // 200_000), strict=True)])
            order = np.lexsort((cid[c], -score, q))
            q, c, score = q[order], c[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pa.table({"query_id": qid[q[best]], "vec_id": cid[c[best]], "score": score[best]}))
        return pa.concat_tables(out)

    found = left.groupBy("qb", "rb").cogroup(right.groupBy("qb", "rb")).applyInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
