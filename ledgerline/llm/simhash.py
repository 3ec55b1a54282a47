"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

Fingerprints within a few differing bits of each other are linked. The self-join walks pairs of
binary-trie nodes together, adds up the bits in which they differ and drops a pair of nodes as soon
as that exceeds the allowed distance. So that the walk is spread over a cluster, the 64 bits
are cut into blocks: two fingerprints within ``d`` bits agree on all but ``d`` of them. Each choice
of agreeing blocks gives a bit order in which those blocks lead, and one trie per value of the
leading blocks. Every such trie is one unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import staged
from ledgerline.llm.textkernel import utf8

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# A trie is cut into smaller ones when more fingerprints than this share its leading blocks.
TRIE_SIZE = 20_000
USUAL_TRIE = 2_000
PAIRS_AT_ONCE = 4_000_000

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxh64_intdigest(line, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        first = [0, *(ends[:-shingle_words] + 1).tolist()]
        hashes = [xxh64_intdigest(line[a:b], SEED)
                  for a, b in zip(first, ends[shingle_words - 1:].tolist(), strict=True)]
    found = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    if len(found) < 256:
        ones = np.unpackbits(found, axis=1).sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(found[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(found)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` of each row of ``docs(doc_id, text)``; bits is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            raw = data.tobytes()
            bits = np.array([fingerprint(raw[a:b], shingle_words) for a, b in zip(at[:-1], at[1:], strict=True)],
                            np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def bit_orders(count: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Bit orders (most significant first) with the length of their leading part.

    Any two values within ``max_bits`` of each other agree on the leading part of at least one
    order. Larger tables get more blocks, which makes the leading part longer and each trie small.
    """
    want = math.log2(max(count, 1) / USUAL_TRIE) if count > USUAL_TRIE else 0
    blocks = next((m for m in range(max_bits + 1, max_bits + 6) if 64 * (m - max_bits) // m >= want), max_bits + 5)
    parts = [p.tolist() for p in np.array_split(np.arange(64), blocks)]
    orders = []
    for lead in combinations(range(blocks), blocks - max_bits):
        head = [b for k in lead for b in parts[k]]
        orders.append((head + [b for k in range(blocks) if k not in lead for b in parts[k]], len(head)))
    return orders


def reorder(values: np.ndarray, order: list[int]) -> np.ndarray:
    """64-bit values with their bits (0 is the most significant) in the given order."""
    out = np.zeros(len(values), np.uint64)
    start = 0
    while start < 64:  # runs of neighbouring bits move together
        stop = start + 1
        while stop < 64 and order[stop] == order[stop - 1] + 1:
            stop += 1
        size = stop - start
        part = (values >> np.uint64(64 - order[start] - size)) & np.uint64(2**size - 1)
        out |= part << np.uint64(64 - stop)
        start = stop
    return out


def _expand(lo_a, hi_a, lo_b, hi_b):
    """Every (i, j) of the ranges of node pairs, as two index arrays."""
    wide = hi_b - lo_b
    each = (hi_a - lo_a) * wide
    pair = np.repeat(np.arange(len(each)), each)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
    return lo_a[pair] + k // wide[pair], lo_b[pair] + k % wide[pair]


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of linked positions; a group is labelled with its smallest position."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def _walk_tries(keys: np.ndarray, roots: list[np.ndarray], max_bits: int) -> np.ndarray:
    """Group label of every position of ``keys`` after walking the given pairs of trie nodes.

    ``roots`` holds first and end position of node a, then of node b, the bits in which they differ
    so far, and their depth. The keys below a node are sorted and adjacent. All pairs of one
    depth advance in one vectorised step; pairs with few keys below are compared outright.
    """
    label = np.arange(len(keys))
    stack = [tuple(roots)]
    while stack:
        a0, a2, b0, b2, used, depth = stack.pop()
        size = (a2 - a0) * (b2 - b0)
        small = (size <= 1024) | (depth >= 64)
        few = np.flatnonzero(small)
        for part in np.array_split(few, 1 + int(size[few].sum()) // PAIRS_AT_ONCE):
            i, j = _expand(a0[part], a2[part], b0[part], b2[part])
            near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
            _merge(label, i[near], j[near])
        many = np.flatnonzero(~small)
        for part in np.array_split(many, 1 + len(many) // 100_000) if len(many) else []:
            a0_, a2_, b0_, b2_, used_, depth_ = (x[part] for x in (a0, a2, b0, b2, used, depth))
            bit = np.uint64(1) << (63 - depth_).astype(np.uint64)
            a1_, b1_ = _first_set(keys, a0_, a2_, bit), _first_set(keys, b0_, b2_, bit)
            two = a0_ != b0_  # a node paired with itself has one pair of unlike branches, not two
            kids = [(a0_, a1_, b0_, b1_, used_, depth_), (a1_, a2_, b1_, b2_, used_, depth_),
                    (a0_, a1_, b1_, b2_, used_ + 1, depth_),
                    tuple(x[two] for x in (a1_, a2_, b0_, b1_, used_ + 1, depth_))]
            a0_, a2_, b0_, b2_, used_, depth_ = (np.concatenate(x) for x in zip(*kids, strict=True))
            live = (used_ <= max_bits) & (a2_ > a0_) & (b2_ > b0_)
            stack.append(tuple(x[live] for x in (a0_, a2_, b0_, b2_, used_, depth_ + 1)))
    return label


def _first_set(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """First position of each sorted range [lo, hi) whose key has ``bit`` set."""
    while (going := lo < hi).any():
        middle = (lo + hi) // 2
        on = (keys[np.minimum(middle, len(keys) - 1)] & bit) != 0
        lo, hi = np.where(going & ~on, middle + 1, lo), np.where(going & on, middle, hi)
    return lo


def _prefix(depth: int):
    return F.shiftrightunsigned("key", 64 - depth)


def trie_units(spark: SparkSession, keys: DataFrame, lead: int, max_bits: int) -> DataFrame:
    """Rows ``(ord, depth, a, b, side, key, node)``: the keys below each pair of trie nodes to walk.

    Usually a unit is one trie, paired with itself. A trie with over ``TRIE_SIZE`` keys is
    entered here, four levels at a time, until every node of a pair is that small; pairs of nodes that
    differ in too many bits are dropped on the way.
    """
    sizes = keys.groupBy("ord", _prefix(lead).alias("a")).count()
    frontier = staged(spark, sizes.where(F.col("count") > TRIE_SIZE).select("ord", "a", F.col("a").alias("b")), "tries")
    crowded = frontier.select("ord", "a")
    usual = keys.withColumn("a", _prefix(lead))
    if frontier.isEmpty():
        return usual.select("ord", F.lit(lead).alias("depth"), "a", F.col("a").alias("b"), F.lit(0).alias("side"), "key", "node")
    inside = staged(spark, usual.join(crowded, ["ord", "a"], "left_semi").select("ord", "key", "node"), "tries")
    usual = usual.join(crowded, ["ord", "a"], "left_anti")
    units = usual.select("ord", F.lit(lead).alias("depth"), "a", F.col("a").alias("b"), F.lit(0).alias("side"), "key", "node")
    depth = lead
    while not frontier.isEmpty():
        step = min(4, 64 - depth)
        depth += step
        kids = inside.groupBy("ord", _prefix(depth).alias("kid")).count().withColumn("up", F.shiftrightunsigned("kid", step))
        left = kids.select("ord", F.col("up").alias("a"), F.col("kid").alias("x"), F.col("count").alias("nx"))
        right = kids.select("ord", F.col("up").alias("b"), F.col("kid").alias("y"), F.col("count").alias("ny"))
        pairs = staged(spark, frontier.join(left, ["ord", "a"]).join(right, ["ord", "b"])
                       .where((F.col("a") != F.col("b")) | (F.col("x") <= F.col("y")))
                       .where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits), "tries")
        done = (F.greatest("nx", "ny") <= TRIE_SIZE) | F.lit(depth == 64)
        ready = pairs.where(done).select("ord", F.lit(depth).alias("depth"), F.col("x").alias("a"), F.col("y").alias("b"))
        for side, column in enumerate("ab"):
            below = inside.withColumn(column, _prefix(depth)).join(
                ready if side == 0 else ready.where("a <> b"), ["ord", column])
            units = units.unionByName(below.select("ord", "depth", "a", "b", F.lit(side).alias("side"), "key", "node"))
        frontier = pairs.where(~done).select("ord", F.col("x").alias("a"), F.col("y").alias("b"))
    return units


def links(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect the ``prints(bits, node)`` within ``max_bits`` of each other.

    Every such pair ends up connected, directly or through others. Each trie yields fewer links
    than it has fingerprints, however dense it is.
    """
    orders = bit_orders(prints.count(), max_bits)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (order, _) in enumerate(orders):
                yield pa.record_batch([pa.array(np.full(len(bits), k, np.int32)),
                                       pa.array(reorder(bits, order).view(np.int64)), batch.column("node")],
                                      ["ord", "key", "node"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 4 * TRIE_SIZE:
                table = pa.Table.from_batches(held).combine_chunks()
                whole = int(_starts(table)[-1])  # the last unit may go on in the next batch
                if whole:
                    yield _walk_units(table.slice(0, whole), max_bits)
                held, rows = table.slice(whole).to_batches(), table.num_rows - whole
        if rows:
            yield _walk_units(pa.Table.from_batches(held).combine_chunks(), max_bits)

    keys = prints.select("bits", "node").mapInArrow(keyed, "ord int, key long, node long")
    units = trie_units(spark, keys, min(lead for _, lead in orders), max_bits)
    unit = ["ord", "depth", "a", "b"]
    return (units.repartition(*unit).sortWithinPartitions(*unit, "side", F.expr("key < 0"), "key")
            .mapInArrow(walk, "u long, v long"))


def _starts(table: pa.Table) -> np.ndarray:
    """First row of each unit of a table sorted by unit."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in ("ord", "depth", "a", "b"):
        values = np.asarray(table[name])
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _walk_units(table: pa.Table, max_bits: int) -> pa.RecordBatch:
    first = _starts(table)
    end = np.r_[first[1:], table.num_rows]
    a, b, side, depth = (np.asarray(table[name]) for name in ("a", "b", "side", "depth"))
    keys, node = np.asarray(table["key"]).view(np.uint64), np.asarray(table["node"])
    second = end - np.add.reduceat(side, first)  # where the keys below node b begin, if b is not a
    two = a[first] != b[first]
    used = np.bitwise_count((a[first] ^ b[first]).view(np.uint64)).astype(np.int64)
    roots = [first, np.where(two, second, end), np.where(two, second, first), end, used, depth[first].astype(np.int64)]
    label = _walk_tries(keys, roots, max_bits)
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.record_batch([pa.array(node[moved]), pa.array(node[label[moved]])], ["u", "v"])


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lowercase hex digits. ``component_id`` is the smallest id reachable over
    links of at most ``max_bits`` differing bits. Texts without words have fingerprint zero and link
    like any other. Repeated rows stay, in one component. Rows with a null id stay
    too, with a null component.
    """
    prints = staged(spark, fingerprints(docs, shingle_words), "fingerprints")
    groups = staged(spark, prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprints")
    # A doc_id that recurs with another text belongs to several fingerprints and connects them.
    shared = (prints.where("doc_id is not null").join(groups, "bits").where("doc_id <> node")
              .select(F.col("doc_id").alias("u"), F.col("node").alias("v")))
    repeated = prints.where("doc_id is not null").groupBy("doc_id").agg(F.count_distinct("bits").alias("n")).where("n > 1")
    shared = shared.join(repeated.select(F.col("doc_id").alias("u")), "u", "left_semi")
    found = connected_components(spark, links(spark, groups, max_bits).unionByName(shared))
    classes = groups.join(found, groups["node"] == found["node"], "left").select(
        "bits", F.coalesce("component", groups["node"]).alias("component_id"))
    return prints.join(classes, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
