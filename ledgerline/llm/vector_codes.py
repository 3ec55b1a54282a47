"""Vectors compressed to one byte a part, with codebooks fitted by exact k-means on integers.

Components become integers, vectors are cut into equal parts, and each part position has a codebook of its
own. A part is coded by its nearest entry. To spare distances between rounds, every part keeps its few closest
entries with ordered lower bounds on their distances, one bound for all entries beyond them, and an upper
bound for the closest (Drake and Hamerly, "Accelerated k-means with adaptive distance bounds", 2012). When
the entries move, the bounds move with them; only parts that the bounds leave unsure are measured, in
integers, as far down their list as needed. The length of the lists follows how far that was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_dir

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
# Squared distances of larger components may not fit a 64-bit sum.
LARGEST = 1 << 16
_BLOCK = 8_192
# Bounds are kept in 32 bits; they are widened by more than the rounding of a 32-bit number.
_WIDER = 1e-6


class Bounds(NamedTuple):
    """For each row the ids of its closest entries, an upper bound on the distance of the first, lower
    bounds for the others, and in the last column one lower bound for all entries not listed."""

    near: np.ndarray
    at: np.ndarray

    def listing(self, n: int) -> Bounds:
        """The same with ``n`` entries listed; a longer list names its last entry again until a row is measured."""
        more = n - self.near.shape[1]
        if more > 0:
            last = np.repeat(self.near[:, -1:], more, 1), np.repeat(self.at[:, -2:-1], more, 1)
            return Bounds(np.c_[self.near, last[0]], np.c_[self.at[:, :-1], last[1], self.at[:, -1]])
        return Bounds(self.near[:, :n], np.c_[self.at[:, :n], self.at[:, n:].min(axis=1)])


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows ``x`` (n, width) to their ``entries`` (n or 1, m, width)."""
    return ((x[:, None, :] - entries) ** 2).sum(axis=2)


def _sorted(ids: np.ndarray, squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries by distance, ties to the lower id, and their distances as bounds."""
    order = np.lexsort((ids, squared), axis=1)
    far = np.sqrt(np.take_along_axis(squared, order, 1))
    far[:, 0] *= 1 + _WIDER
    far[:, 1:] *= 1 - _WIDER
    return np.take_along_axis(ids, order, 1), far


def measure_all(x: np.ndarray, entries: np.ndarray, keep: int) -> Bounds:
    """Bounds from the distances to all entries; the ``keep`` closest are listed."""
    ids, far = _sorted(np.broadcast_to(np.arange(len(entries)), (len(x), len(entries))), distances(x, entries[None]))
    beyond = far[:, keep] if keep < len(entries) else np.full(len(x), np.inf)
    return Bounds(ids[:, :keep].astype(np.uint8), np.c_[far[:, :keep], beyond])


def reassign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds) -> tuple[Bounds, np.ndarray]:
    """Bounds after each entry moved by up to ``moved``, and how far down its list each row was measured.

    Afterwards the first listed entry is the nearest, ties to the lower id. An entry is left out only if its
    lower bound is above the upper bound of the first.
    """
    near, at = old.near.copy(), old.at.astype(float)
    keep = near.shape[1]
    at[:, 0] = (at[:, 0] + moved[near[:, 0]]) * (1 + _WIDER)
    at[:, 1:keep] -= moved[near[:, 1:]]
    at[:, keep] -= moved.max()
    at[:, 1:] = np.minimum.accumulate(at[:, :0:-1], axis=1)[:, ::-1] * (1 - _WIDER)
    at[:, 1:] = np.maximum(at[:, 1:], 0)
    depth = (at[:, 1:] <= at[:, :1]).sum(axis=1)
    unsure = np.flatnonzero(depth)
    at[unsure, 0] = np.sqrt(distances(x[unsure], entries[near[unsure, :1]])[:, 0]) * (1 + _WIDER)
    depth[unsure] = (at[unsure, 1:] <= at[unsure, :1]).sum(axis=1)
    for n in range(1, keep):
        rows = np.flatnonzero(depth == n)
        if len(rows):
            listed = near[rows, :n + 1]
            near[rows, :n + 1], at[rows, :n + 1] = _sorted(listed, distances(x[rows], entries[listed]))
    rows = np.flatnonzero(depth == keep)
    if len(rows):
        near[rows], at[rows] = measure_all(x[rows], entries, keep)
    return Bounds(near, at), depth


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, listed: int, keep: int) -> DataFrame:
    """One round over all rows: new bounds, and for each task one row of ``totals`` (the sums of each entry's
    parts, their numbers, and how many parts were measured to each depth)."""
    parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, depths = np.zeros(books.shape, np.int64), np.zeros((parts, n_entries), np.int64), np.zeros(n_entries + 1, np.int64)
        for batch in batches:
            for a in range(0, batch.num_rows, _BLOCK):
                block = batch.slice(a, _BLOCK)
                x = np.asarray(block.column("v").flatten(), np.int64).reshape(-1, parts, width)
                if moved is not None:
                    near = _rows(block.column("near"), np.uint8).reshape(len(x), parts, listed)
                    at = _rows(block.column("at"), np.float32).reshape(len(x), parts, listed + 1)
                found = []
                for p in range(parts):
                    if moved is None:
                        bounds, depth = measure_all(x[:, p], books[p], keep), np.full(len(x), keep)
                    else:
                        bounds, depth = reassign(x[:, p], books[p], moved[p], Bounds(near[:, p], at[:, p]).listing(keep))
                    np.add.at(sums[p], bounds.near[:, 0], x[:, p])
                    counts[p] += np.bincount(bounds.near[:, 0], minlength=n_entries)
                    depths += np.bincount(depth, minlength=n_entries + 1)
                    found.append(bounds)
                near, at = np.stack([b.near for b in found], 1), np.stack([b.at for b in found], 1).astype(np.float32)
                cut = lambda y: pa.array([row.tobytes() for row in y], pa.binary())
                yield pa.record_batch([*[block.column(c) for c in ("vec_id", "label", "v")], cut(near), cut(at),
                                       pa.nulls(len(x), pa.list_(pa.int64()))], ["vec_id", "label", "v", "near", "at", "totals"])
        totals = np.concatenate([sums.ravel(), counts.ravel(), depths])
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.binary()),
                               pa.nulls(1, pa.binary()), pa.array([totals.tolist()])], ["vec_id", "label", "v", "near", "at", "totals"])

    return rows.mapInArrow(run, "vec_id long, label int, v array<int>, near binary, at binary, totals array<long>")


def _add_up(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums, numbers and depths over all tasks; as many numbers as the codebooks hold, and a few more."""
    rows = (state.where("totals is not null").select(F.posexplode("totals").alias("at", "n"))
            .groupBy("at").agg(F.sum(F.col("n").cast("decimal(20,0)")).alias("n")).orderBy("at").collect())
    total = np.array([int(r["n"]) for r in rows], np.int64)
    a, b = books.size, books.size + books.shape[0] * books.shape[1]
    return total[:a].reshape(books.shape), total[a:b].reshape(books.shape[:2]), total[b:]


def _list_length(depths: np.ndarray, now: int, entries: int) -> int:
    """Entries to list from the next round on: twice as many if over a tenth of the parts had to be measured against
    all entries, else the fewest that settle 99 of 100 parts which the list settles now."""
    if depths[now] > depths.sum() / 10:
        return max(now, min(2 * now, entries // 2))
    settled = np.cumsum(depths[:now])
    return min(now, max(2, entries // 8, int(np.searchsorted(settled, 0.99 * settled[-1])) + 1))


def compress(spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of each row of ``vectors(vec_id, embedding, label)``, and the codebooks.

    ``code`` holds one byte for each part, ``error`` is the squared distance to the coded vector, both in
    integers of ``1 / scale``. At most 256 entries; codebooks start from the rows of smallest vec_id and have
    fewer entries if there are fewer rows. An entry that no part is nearest to stays as it is.
    Vectors that are null, of another length than most, or hold components that are null, not finite or beyond
    ``LARGEST`` are left out. Rows that share a vec_id, or have none, are coded one by one.
    """
    value = F.col("embedding").cast("array<double>")
    whole = lambda x: F.floor(x * scale).cast("int")
    sound = (vectors.where("embedding is not null")
             .where(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)))
             .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.transform(value, whole).alias("v")))
    width = sound.groupBy(F.size("v").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "vec_id long, label int, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    if width["n"] % parts:
        raise ValueError(f"vectors of {width['n']} components can't be cut into {parts} equal parts")
    rows = sound.where(F.size("v") == width["n"])
    first = np.array([r["v"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()], np.int64)
    books = np.ascontiguousarray(first.reshape(len(first), parts, -1).swapaxes(0, 1))
    keep = listed = max(min(2, len(first)), len(first) // 4)
    base, moved = run_dir(spark, "vector-codes"), None
    folder = spark._jvm.org.apache.hadoop.fs.Path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    for n in range(rounds + 1):
        _assign(rows, books, moved, listed, keep).write.parquet(f"{base}/round-{n}")
        state = spark.read.parquet(f"{base}/round-{n}")
        if n:  # the round before is in this one
            folder.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{base}/round-{n - 1}"), True)
        rows = state.where("totals is null")
        if n == rounds:
            break
        sums, counts, depths = _add_up(state, books)
        new = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + _WIDER)
        books, listed = new, keep
        keep = _list_length(depths, keep, len(first)) if n else keep

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("v").flatten(), np.int64).reshape(batch.num_rows, parts, -1)
            code = _rows(batch.column("near"), np.uint8).reshape(len(x), parts, -1)[:, :, 0]
            error = ((x - books[np.arange(parts), code]) ** 2).sum(axis=(1, 2))
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in code], pa.binary()),
                                   pa.array(error)], ["vec_id", "label", "code", "error"])

    return rows.select("vec_id", "label", "v", "near").mapInArrow(run, "vec_id long, label int, code binary, error long"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' integers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors summed over all rows of the same label; rows without label count together."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
