"""Documents that contain benchmark items, also with other numbers, names or units.

Texts and items become templates: numbers, names and units of measure turn into typed
placeholders. Windows of template words are hash-joined. Then the slots are checked: along a
match, each value of the item must stand for one value of the document. Where one stands for several, only the
windows with unchanged values count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.textkernel import MARK, mix, pieces, prefix_sums, span_hashes, split_words

WINDOW = 5
MIN_SHARE = 0.8
# A window needs this many words that are no placeholders.
MIN_PLAIN = 2
FILTER_BITS = 24

# Units of measure that may follow a number.
UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
kilometer kilometers kilometre kilometres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce
ounces ton tons l ml liter liters litre litres gallon gallons cup cups s sec second seconds min minute minutes
h hr hour hours day days week weeks month months year years percent dollar dollars cent cents euro euros mph
kmh degrees watt watts volt volts""".split()

NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (11, 12, 13))


class Template(NamedTuple):
    """Template words of some texts: row, hash of word or placeholder, hash of the slot's value or 0."""

    row: np.ndarray
    hash: np.ndarray
    value: np.ndarray


def template(texts: pa.Array) -> Template:
    """Typed placeholders for numbers, units after numbers, and capitalised words inside sentences."""
    words = split_words(texts)
    if not len(words.row):
        return Template(words.row, words.hash, words.hash)
    head = words.data[words.start]
    is_mark = words.kind == MARK
    lines = np.r_[0, np.cumsum(words.data == 10)]
    number = (head >= 48) & (head <= 57)
    follow = np.zeros(len(head), np.int64)  # the last byte of a mark just before, if any
    follow[1:] = np.where(is_mark[:-1], words.data[words.end[:-1] - 1], 0)
    new_line = np.ones(len(head), bool)
    new_line[1:] = (words.row[1:] != words.row[:-1]) | (lines[words.start[1:]] != lines[words.start[:-1]])
    opens = new_line | np.isin(follow, [ord(c) for c in ".!?:|"])
    second = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    capital = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    keep = ~is_mark
    row, hashes, value = words.row[keep], words.hash[keep].copy(), words.hash[keep]
    number, name = number[keep], (capital & ~opens)[keep]
    after = np.r_[False, number[:-1] & (row[1:] == row[:-1])]
    unit = after & np.isin(hashes, _unit_hashes())
    hashes[number], hashes[name], hashes[unit] = NUMBER, NAME, UNIT
    value = np.where(number | name | unit, value, np.uint64(0))
    whole = ~(number & after)  # 1,234.5 is one number
    return Template(row[whole], hashes[whole], value[whole])


def _unit_hashes() -> np.ndarray:
    return split_words(pa.array([" ".join(UNITS)])).hash


def template_windows(rows: DataFrame, id_column: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``(id, at, window, slots)`` of each template window; only those in the bit table ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found = template(part.column("text"))
                last = max(0, len(found.row) - WINDOW + 1)
                at = np.flatnonzero(found.row[:last] == found.row[WINDOW - 1:]) if last else np.zeros(0, np.int64)
                plain = prefix_sums((found.value == 0).astype(np.uint64))
                at = at[plain[at + WINDOW] - plain[at] >= MIN_PLAIN]
                window = span_hashes(found.hash, at, at + WINDOW)
                if wanted is not None:
                    slot = window >> np.uint64(64 - FILTER_BITS)
                    hit = (wanted[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    at, window = at[hit], window[hit]
                slots = np.stack([found.value[at + k] for k in range(WINDOW)], axis=1).view(np.int64).ravel()
                first = np.searchsorted(found.row, found.row[at])
                yield pa.record_batch([
                    part.column("id").take(pa.array(found.row[at])), pa.array(at - first), pa.array(window.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW), pa.array(slots))],
                    ["id", "at", "window", "slots"])

    rows = rows.select(F.col(id_column).cast("long").alias("id"), "text").where("id is not null")
    return rows.mapInArrow(run, "id long, at long, window long, slots array<long>")


def bit_table(windows: DataFrame) -> np.ndarray:
    """Bits of all window hashes in a table of fixed size (2 MB), whatever the number of items."""
    slot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    packed = (windows.groupBy(F.shiftright(slot, 6).alias("word"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[np.asarray(packed["word"])] = np.asarray(packed["bits"]).view(np.uint64)
    return table


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs ``(doc_id, item_id, share, same_values)`` of documents and the items they contain.

    ``share`` is the part of the item's template windows found in the document with consistent
    slots, at least ``min_share``; ``same_values`` says that no value was changed. Of items
    that repeat word for word only the smallest id is reported. Items of fewer than five template
    words, null texts and rows without id match nothing. Repeated documents of one id count once.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = staged(spark, template_windows(items, "item_id"), "templates")
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("at").alias("windows"))
    found = template_windows(docs, "doc_id", bit_table(items))
    hits = (found.select(F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "window", F.col("slots").alias("theirs"))
            .join(items.select(F.col("id").alias("item_id"), "at", "window", "slots"), "window")
            .withColumn("pairs", F.filter(F.arrays_zip("slots", "theirs"), lambda p: p["slots"] != 0)))
    unchanged = F.forall("pairs", lambda p: p["slots"] == p["theirs"])
    runs = (hits.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift"))
            .agg(F.collect_set("at").alias("ats"), F.collect_set(F.when(unchanged, F.col("at"))).alias("same_ats"),
                 F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
            .withColumn("identical", F.when(unchanged, F.col("ats")))
            .withColumn("ats", F.when(F.size("pairs") == F.size(F.array_distinct("pairs.slots")), F.col("ats")).otherwise(F.col("same_ats"))))
    shares = runs.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("n"),
        F.size(F.array_distinct(F.flatten(F.collect_list("identical")))).alias("n_identical")).withColumn("same_values", F.col("n_identical") == F.col("n"))
    return (shares.join(sizes, "item_id").withColumn("share", F.col("n") / F.col("windows"))
            .where(F.col("share") >= min_share).select("doc_id", "item_id", "share", "same_values"))
