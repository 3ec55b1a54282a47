"""Removal of text that repeats across documents, word by word.

A passage repeats if all its runs of ``min_words`` words stand in an earlier document, wherever lines begin
and end. Every such run has an anchor, the least hash of the word groups in it. Neighbouring runs mostly
share their anchor, so anchors are grouped over the whole corpus first; only runs whose anchor stands in
several documents are then grouped themselves. The earliest document keeps its text, all later ones lose it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.staging import staged
from ledgerline.llm.textkernel import TOKENS, Words, mix, pieces, span_hashes, split_words, windows

# Passages are removed from this many words on.
MIN_WORDS = 20
# Words in a group that can be an anchor.
GROUP_WORDS = 8
# Size of the table of repeated anchors, as powers of two in bits: it grows with their number, up to 128 MB. A full
# table lets more runs through to the exact comparison; it never loses one.
TABLE_BITS = 20, 30
# An anchor in more documents than this is common; the rows of its runs are split over so many groups.
COMMON, GROUPS = 10_000, 64

REMOVED = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _split(texts: pa.Array) -> Words:
    return split_words(texts, TOKENS, spaceless=True)


def _anchors(words: Words, first: np.ndarray, size: int) -> np.ndarray:
    """Least hash of the word groups in each run of ``size`` words that begins at ``first``."""
    group = min(GROUP_WORDS, size)
    at = np.arange(max(0, len(words.row) - group + 1))
    least, width, want = span_hashes(words.hash, at, at + group), 1, size - group + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least[first]


def _key(row: np.ndarray, digest: np.ndarray) -> np.ndarray:
    return mix(digest ^ mix(row.astype(np.uint64) + np.uint64(1)))


class Table(NamedTuple):
    """Bits of 64-bit hashes, looked up by their highest ``size`` bits: ``repeated`` anchors, and the ``common`` ones."""

    size: int
    repeated: np.ndarray
    common: np.ndarray

    def find(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.size)
        return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def run_digests(docs: DataFrame, size: int, table: Table | None = None) -> DataFrame:
    """Distinct ``(doc_id, digest, part)`` of each text: anchors, or the runs whose anchor ``table`` has as repeated.

    ``part`` is 0, but 1 to ``GROUPS``, by document, for runs with a common anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = _split(part.column("text"))
                first, digest = windows(words, size)
                anchor = _anchors(words, first, size)
                if table is None:
                    new = np.ones(len(first), bool)
                    new[1:] = (anchor[1:] != anchor[:-1]) | (words.row[first[1:]] != words.row[first[:-1]])
                    first, digest = first[new], anchor[new]
                else:
                    hit = table.find(table.repeated, anchor)
                    first, digest, anchor = first[hit], digest[hit], anchor[hit]
                row = words.row[first]
                _, once = np.unique(_key(row, digest), return_index=True)
                once.sort()
                ids = part.column("doc_id").take(pa.array(row[once]))
                group = np.zeros(len(once), np.int8)
                if table is not None:
                    common = table.find(table.common, anchor[once])
                    group[common] = 1 + mix(np.asarray(ids)[common].astype(np.uint64)) % np.uint64(GROUPS)
                yield pa.record_batch([ids, pa.array(digest[once].view(np.int64)), pa.array(group)], ["doc_id", "digest", "part"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, digest long, part byte"))


def repeated_anchors(docs: DataFrame, size: int) -> Table:
    """A table of the anchors that several documents have."""
    counted = (run_digests(docs, size).groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
               .where("first < last").select("digest", (F.col("n") > COMMON).alias("common")))
    anchors = staged(docs.sparkSession, counted, "anchors")
    bits = min(max(TABLE_BITS[0], (8 * anchors.count()).bit_length()), TABLE_BITS[1])
    slot = F.shiftrightunsigned("digest", 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(digest, {64 - bits}) & 63 as int))")
    packed = (anchors.groupBy(F.shiftright(slot, 6).alias("word"))
              .agg(F.bit_or(bit).alias("repeated"), F.bit_or(F.when(F.col("common"), bit).otherwise(0)).alias("common")).toArrow())
    tables = np.zeros((2, 1 << (bits - 6)), np.uint64)
    for table, column in zip(tables, ("repeated", "common"), strict=True):
        table[np.asarray(packed["word"])] = np.asarray(packed[column]).view(np.uint64)
    return Table(bits, *tables)


def later_runs(runs: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` of every run that a document with a smaller id has too.

    The first document of each group of a run keeps it. The groups of a common run then compare these few.
    """
    first = F.min("doc_id").over(Window.partitionBy("digest", "part"))
    found = staged(runs.sparkSession, runs.withColumn("first", first).where("doc_id > first or part > 0")
                   .select("doc_id", "digest", (F.col("doc_id") > F.col("first")).alias("later")), "runs")
    heads = found.where("not later")
    keepers = heads.groupBy("digest").agg(F.min("doc_id").alias("keeper"))
    return (found.where("later").select("doc_id", "digest")
            .unionByName(heads.join(keepers, "digest").where("doc_id > keeper").select("doc_id", "digest")))


def _cut(part: pa.RecordBatch, size: int) -> tuple[pa.Array, pa.Array]:
    """Texts without their repeated passages, and the removed spans in characters of the original."""
    words = _split(part.column("text"))
    first, digest = windows(words, size)
    key = _key(words.row[first], digest)
    # A run also goes if it stood earlier in the same text, without overlapping it.
    _, earliest, which = np.unique(key, return_index=True, return_inverse=True)
    gone = first - first[earliest[which]] >= size
    lists = part.column("_later_digests")
    if lists.null_count < len(lists):
        owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
        gone |= np.isin(key, _key(owner, np.asarray(lists.flatten()).view(np.uint64)))
    steps = np.zeros(len(words.row) + 1, np.int64)
    steps[first[gone]] += 1
    steps[first[gone] + size] -= 1
    covered = np.cumsum(steps)[:-1] > 0
    edge = np.ones(len(covered) + 1, bool)
    edge[1:-1] = (covered[1:] != covered[:-1]) | (words.row[1:] != words.row[:-1])
    edge = np.flatnonzero(edge)
    texts = part.column("text").to_pylist()
    spans: list[list[dict]] = [[] for _ in texts]
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        if covered[a]:
            r = int(words.row[a])
            stop = words.start[b] if b < len(covered) and words.row[b] == r else words.offsets[r + 1]
            spans[r].append({"start": int(words.start[a] - words.offsets[r]), "end": int(stop - words.offsets[r])})
    for r, cuts in enumerate(spans):
        if cuts:
            chars = np.r_[0, np.cumsum((words.data[words.offsets[r]:words.offsets[r + 1]] & 0xC0) != 0x80)]
            spans[r] = [{k: int(chars[at]) for k, at in cut.items()} for cut in cuts]
            edges = [0, *(x for cut in spans[r] for x in cut.values()), len(texts[r])]
            texts[r] = "".join(texts[r][a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the spans in ``removed``.

    Of equal passages of at least ``min_words`` words the one in the document with the smallest ``doc_id``
    stays, and in it the first; spans are ``[start, end)`` in characters of the original text. In scripts
    without spaces each character counts as a word. Every row
    comes back with its other columns; an input column named ``removed`` is replaced. Null and
    empty texts stay as they are. Rows that share a ``doc_id`` count as one document, so
    they do not empty each other; a row without ``doc_id`` loses only what it repeats itself.
    """
    docs = docs.drop("removed", "_later_digests")
    later = (later_runs(run_digests(docs, min_words, repeated_anchors(docs, min_words)))
             .groupBy(F.col("doc_id").alias("_later_id")).agg(F.collect_list("digest").alias("_later_digests")))
    joined = docs.join(later, docs["doc_id"] == later["_later_id"], "left").drop("_later_id")
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", REMOVED)])
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                text, removed = _cut(part, min_words)
                yield pa.record_batch([text if c == "text" else part.column(c) for c in names] + [removed],
                                      [*names, "removed"])

    return joined.mapInArrow(run, schema)
