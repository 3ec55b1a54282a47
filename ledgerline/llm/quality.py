"""Text quality by a logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader (FTRL-proximal) updates on shards of a
bounded sample, whose weights are then averaged. A text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.sampling import labelled_sample
from ledgerline.llm.staging import once
from ledgerline.llm.textkernel import MARK, mix, pieces, split_words

SAMPLE_ROWS = 20_000
SHARD_ROWS = 2_500
SLOT_BITS = 18
ROUNDS = 3
GOOD_FROM = 0.3
# FTRL-proximal: learning rate (alpha, beta), L1 and L2.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5
# Relative frequencies are small; this brings a text's feature values to about one in all.
SCALE = 4.0

_LINE, _WORD, _TITLE, _CAPS, _AGAIN = (mix(np.array([k], np.uint64))[0] for k in range(21, 26))


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every n-gram of each text, repeats included.

    Words and punctuation marks count by themselves and in pairs. In addition n-grams of up to three run over the
    text's outline, in which a word is only lower case, capitalised, all capitals or the same as
    the word before: that tells prose from tables, shouting and stuttering in any language.
    """
    words = split_words(texts)
    if not len(words.row):
        return words.row, words.row
    mark = words.kind == MARK
    head = words.data[words.start]
    second = words.data[np.minimum(words.start + 1, words.end - 1)]
    upper = lambda b: (b >= 65) & (b <= 90)
    outline = np.where(mark, words.hash, np.where(upper(head) & upper(second) & (words.end - words.start > 1), _CAPS,
                                                  np.where(upper(head), _TITLE, _WORD)))
    ids = np.flatnonzero(~mark)
    same = np.zeros(len(mark), bool)
    same[ids[1:]] = (words.hash[ids[1:]] == words.hash[ids[:-1]]) & (words.row[ids[1:]] == words.row[ids[:-1]])
    outline[same] = _AGAIN
    lines = np.r_[0, np.cumsum(words.data == 10)][words.start]
    outline = np.where(np.r_[True, lines[1:] != lines[:-1]], mix(outline + _LINE), outline)
    rows, found = [words.row], [words.hash]
    for stream, size, salt in ((words.hash, 2, 1), (outline, 1, 2), (outline, 2, 3), (outline, 3, 4)):
        last = max(0, len(stream) - size + 1)
        inside = words.row[:last] == words.row[size - 1:][:last]
        joined = np.full(last, salt, np.uint64)
        for k in range(size):
            joined = joined * np.uint64(0x100000001B3) + stream[k:k + last]
        rows.append(words.row[:last][inside])
        found.append(mix(joined[inside]))
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def ftrl(texts: pa.Array, labels: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (the bias last) after so many passes over the texts in the given order."""
    row, slot = grams(texts)
    size = np.maximum(1, np.bincount(row, minlength=len(texts)))
    key, count = np.unique(row * (1 << SLOT_BITS) + slot, return_counts=True)
    row, slot = key >> SLOT_BITS, key & ((1 << SLOT_BITS) - 1)
    value = SCALE * count / size[row]
    at = np.searchsorted(row, np.arange(len(texts) + 1))
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(i):
        zi = z[i]
        w = (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        return np.where(np.abs(zi) <= L1, 0.0, w)

    for _ in range(rounds):
        for k, label in enumerate(labels):
            i = np.r_[slot[at[k]:at[k + 1]], 1 << SLOT_BITS]
            x = np.r_[value[at[k]:at[k + 1]], 1.0]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(np.arange(len(z)))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights from at most ``rows`` documents of ``labels(doc_id, quality)``, the bias last.

    Without labels all weights are zero and every text scores one half.
    """
    sample = labelled_sample(spark, docs, labels, "quality", rows)
    shards = max(1, sample.count() // SHARD_ROWS)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("order").combine_chunks()
        w = ftrl(table["text"].combine_chunks(), np.asarray(table["label"]))
        slot = np.flatnonzero(w)
        return pa.table({"slot": slot, "weight": w[slot]})

    parts = (sample.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "label", "text",
                           F.xxhash64("doc_id", F.lit(1)).alias("order"))
             .groupBy("shard").applyInArrow(run, "slot long, weight double"))
    mean = parts.groupBy("slot").agg((F.sum("weight") / shards).alias("weight")).toArrow()
    weights = np.zeros((1 << SLOT_BITS) + 1)
    weights[np.asarray(mean["slot"])] = np.asarray(mean["weight"])
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; null and empty texts get the score of the bias.

    The other columns stay; an input column named ``score`` is replaced.
    """
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [np.zeros(0)]
            for part in pieces(pa.record_batch([texts], ["text"]), "text"):
                row, slot = grams(part.column("text"))
                size = np.maximum(1, np.bincount(row, minlength=part.num_rows))
                dot = SCALE * np.bincount(row, weights[slot], part.num_rows) / size + weights[-1]
                out.append(1 / (1 + np.exp(-np.clip(dot, -30, 30))))
            yield pa.array(np.concatenate(out))

    return docs.withColumn("score", once(F.arrow_udf(run, "double"))("text"))
