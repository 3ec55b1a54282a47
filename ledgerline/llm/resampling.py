"""Importance resampling: draw the documents whose word features look like those of a target corpus.

Features are runs of consecutive words, hashed into buckets by CRC-32. A bucket's gain says how much more
frequent it is in the target texts than in the corpus; a document weighs the sum of its features' gains.
Noise added to the weights (one fixed draw a document) turns the highest scores into a random sample, without
replacement, whose chances follow the weights.

Checksums are computed for whole arrays: the distinct features of a block are grouped by length into
byte matrices, and all checksums of a matrix advance together, column by column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.textkernel import pieces, utf8

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
_BLOCK = 500_000
# Longer features are rare; a matrix as wide as the longest would take one step for each of its bytes.
_WIDEST = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc32_rows(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a byte matrix."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the spans [start, end) of ``data``, which hold no zero bytes."""
    out, length = np.empty(len(start), np.uint32), end - start
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order], prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        which, size = order[a:b], int(length[order[a]])
        if size > _WIDEST:
            out[which] = [zlib.crc32(data[s:s + size]) for s in start[which].tolist()]
            continue
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[start[which]])
        distinct, back = np.unique(rows.view(f"S{size}").ravel(), return_inverse=True)
        out[which] = crc32_rows(distinct.view(np.uint8).reshape(-1, size))[back]
    return out


def features(texts: pa.Array, words: int, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and blocks of ``(row, bucket)`` for every feature of up to ``words`` words."""
    data, offsets = utf8(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cut = np.flatnonzero(edge)
    start, end = cut[:-1], cut[1:]
    keep = inside[start] if len(data) else np.zeros(0, bool)
    start, end = start[keep], end[keep]
    row = np.searchsorted(offsets, start, "right") - 1
    if words > 1:  # the words again with one space after each, so that every run of words is a span
        size = end - start
        moved = np.cumsum(size + 1) - size - 1
        spaced = np.full(int((size + 1).sum()), 32, np.uint8)
        spaced[np.flatnonzero(inside) + np.repeat(moved - start, size)] = data[inside]
        data, start, end = spaced, moved, moved + size

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for run in range(words):
            for a in range(0, len(start) - run, _BLOCK):
                first = np.arange(a, min(a + _BLOCK, len(start) - run))
                first = first[row[first] == row[first + run]]
                if len(first):
                    yield row[first], checksums(data, start[first], end[first + run]) % np.uint32(buckets)

    return np.bincount(row, minlength=len(offsets) - 1), blocks()


def bucket_counts(texts: DataFrame, words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                for _, bucket in features(part.column("text"), words, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (texts.select("text").where("text is not null").mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[np.asarray(rows["bucket"])] = np.asarray(rows["n"])
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's smoothed shares in target and corpus, in whole thousandths."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, words: int = 1) -> DataFrame:
    """``docs`` as ``(doc_id, n_words, n_features, weight)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                n_words, blocks = features(part.column("text"), words, len(gain))
                n, weight = np.zeros((2, part.num_rows), np.int64)
                for row, bucket in blocks:
                    n += np.bincount(row, minlength=part.num_rows)
                    weight += np.bincount(row, gain[bucket], part.num_rows).astype(np.int64)
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, (n_words, n, weight))],
                                      ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, words: int = 1, buckets: int = BUCKETS,
             percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; ``rank`` counts the drawn ones from 1.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn, highest score first, ties to
    the smaller doc_id. A null or empty text has no features and weight 0. Documents without id have no
    score and are never drawn; rows that share an id are scored, and may be drawn, one by one.
    An empty target leaves all weights to the corpus' own frequencies.
    """
    gain = gains(bucket_counts(docs, words, buckets), bucket_counts(target, words, buckets))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
              .cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = staged(spark, weigh(docs, gain, words).withColumn("score", (F.col("weight") + noise).cast("long")), "scores")
    able = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = scored.where(able).count() * percent // 100
    # Sorted ranges are written with each row's place in its range; a range starts after all rows before it.
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = staged(spark, scored.where(able).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranks")
    ranges = ranges.withColumn("part", F.shiftright("place", 33))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    ranked = (ranges.join(F.broadcast(starts), "part")  # one row for each range
              .withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    cols = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*cols, "rank").unionByName(scored.where(~able).select(*cols, F.lit(None).cast("long").alias("rank")))
