"""Token ids in binary files with Elias-Fano encoded document boundaries.

A file holds the ids of its documents one after another, then two rising sequences in Elias-Fano form: where
each document ends, and the document ids. Either takes about two bits a document more than the
logarithm of its mean gap, and any element can be read without decoding the rest. Files are numbered in
ascending order of document id.

Layout, little-endian: ids (2 or 4 bytes each), both sequences, then a footer of eight 64-bit numbers
(``FOOTER``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.staging import staged
from ledgerline.llm.textkernel import pieces
from ledgerline.session import run_dir

END_ID = 1
FOOTER = ("documents", "without_id", "tokens", "id_bytes", "first_id", "ends_bytes", "ids_bytes", "magic")
MAGIC = 0x31464554
_CACHED_WORDS = 500_000
MARKS = ".,;:!?)]}*#$%&"
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
LATIN = re.compile(f"[{LETTERS}]+").fullmatch



class EliasFano(NamedTuple):
    """A rising sequence of ``size`` numbers: ``low`` bits of each as they are, the rest in unary."""

    size: int
    low: int
    lower: np.ndarray
    upper: np.ndarray
    rank: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = ((values[:, None] >> np.arange(low)) & 1).astype(np.uint8)
        ones = np.zeros(int(values[-1] >> low) + n if n else 0, np.uint8)
        ones[(values >> low) + np.arange(n)] = 1
        return cls.of(n, low, np.packbits(bits.ravel(), bitorder="little"), np.packbits(ones, bitorder="little"))

    @classmethod
    def of(cls, size: int, low: int, lower: np.ndarray, upper: np.ndarray) -> EliasFano:
        """``rank`` counts the ones before every 64 bytes, in 32 bits each."""
        padded = np.pad(upper, (0, -len(upper) % 64)).reshape(-1, 64)
        return cls(size, low, lower, upper, np.r_[0, np.cumsum(np.bitwise_count(padded).sum(axis=1))].astype(np.uint32))

    def select(self, i: int) -> int:
        """The ``i``-th number: finds the i-th one in the unary part within a block of 64 bytes."""
        block = int(np.searchsorted(self.rank, i, "right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.upper[64 * block:64 * block + 64], bitorder="little"))
        high = 512 * block + int(ones[i - int(self.rank[block])]) - i
        at = i * self.low
        part = int.from_bytes(self.lower[at // 8:(at + self.low + 7) // 8].tobytes(), "little") >> at % 8
        return high << self.low | part & ((1 << self.low) - 1)

    def decode(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))[:self.size] - np.arange(self.size)
        bits = np.unpackbits(self.lower, bitorder="little")[:self.size * self.low].reshape(self.size, self.low)
        return high << self.low | bits.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))

    def tobytes(self) -> bytes:
        return np.array([self.size, self.low, len(self.lower), len(self.upper)], "<i8").tobytes() + self.lower.tobytes() + self.upper.tobytes()

    @classmethod
    def frombytes(cls, data: bytes) -> EliasFano:
        size, low, a, b = np.frombuffer(data, "<i8", 4).tolist()
        body = np.frombuffer(data, np.uint8, offset=32)
        return cls.of(size, low, body[:a], body[a:a + b])


def letter_forms(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What each Latin letter is to the tokenizer's model, if it stays one word with the letters beside it and apart from
    the punctuation behind it; else None."""
    own = any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values())
    if own or tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None
    split = lambda text: [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]
    forms = {ord(c): "".join(split(c)) for c in LETTERS}
    return forms if split(LETTERS + MARKS) == [LETTERS.translate(forms), MARKS] else None


class WordCache:
    """Encodes texts by their words, each distinct word once.

    Tokenizers that drop white space encode the parts between spaces independently of each other, so the ids are those
    of the whole text. Where the tokenizer also parts letters from punctuation, plain words go straight to
    its model, without the normaliser and the splitter, which take most of the time.
    """

    def __init__(self, tokenizer: Tokenizer, width: int):
        self.tokenizer, self.width, self.known = tokenizer, width, {"": b""}
        self.forms = letter_forms(tokenizer)

    def _learn(self, words: list[str], found: Iterable[list[int]]) -> None:
        ids, ends = [], [0]  # one flat list: many small ones would keep the garbage collector busy
        for own in found:
            ids += own
            ends.append(len(ids) * self.width)
        data = np.array(ids, f"<u{self.width}").tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in pairwise(ends)], strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        lines = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known = {"": b""}
        known, tokenize, forms = self.known, self.tokenizer.model.tokenize, self.forms
        new = set().union(*lines).difference(known)
        plain = {w: s for w in new if LATIN(s := w.rstrip(MARKS))} if forms else {}
        stems = list(set(plain.values()).difference(known))
        self._learn(stems, ([t.id for t in tokenize(s.translate(forms))] for s in stems))
        new.difference_update(plain)
        new.update({w[len(s):] for w, s in plain.items()}.difference(known))
        rest = list(new)
        self._learn(rest, (x.ids for x in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        known.update({w: known[s] + known[w[len(s):]] for w, s in plain.items() if len(w) > len(s)})
        return [b"".join(map(known.__getitem__, line)) for line in lines]


def _files(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder, and its path there. Arrow knows the object stores by one name only."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files below ``folder``; a row ``(file, path, tokens)`` for each.

    ``tokenizer`` is the path of a tokenizer file. Every document ends with ``end_id``; a null or
    empty text has only that. Repeated ids stay separate documents; rows without id come first. A
    task writes under a name of its own and renames at the end, so a repeated task replaces its file.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    width = 2 if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 else 4
    end = end_id.to_bytes(width, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        task = TaskContext.get()
        store, base = _files(folder)
        name, trial = f"{base}/tokens-{task.partitionId():06d}", f"{base}/.trial-{task.taskAttemptId()}"
        cache, sizes, ids, nulls = WordCache(Tokenizer.from_str(spec), width), [], [], 0
        with store.open_output_stream(trial) as out:
            for batch in batches:
                for part in pieces(batch, "text"):
                    lines = cache.encode(part.column("text").to_pylist())
                    out.write(b"".join([x + end for x in lines]))
                    sizes.append(np.array([len(x) // width + 1 for x in lines]))
                    nulls += part.column("doc_id").null_count
                    ids.append(np.asarray(part.column("doc_id").drop_null()))
            if not sizes:
                return
            ends, own = np.cumsum(np.concatenate(sizes)), np.concatenate(ids)
            first = int(own[0]) if len(own) else 0
            a, b = EliasFano.encode(ends).tobytes(), EliasFano.encode(own - first).tobytes()
            out.write(a + b + np.array([len(ends), nulls, ends[-1], width, first, len(a), len(b), MAGIC], "<i8").tobytes())
        store.move(trial, name)
        yield pa.record_batch([pa.array([task.partitionId()]), pa.array([name]), pa.array([int(ends[-1])])], ["file", "path", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(spark, ordered.mapInArrow(run, "file long, path string, tokens long"), "manifest")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files that ``write_tokens`` lists.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _files(folder)
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with store.open_input_file(path) as file:
                    size = file.size()
                    foot = dict(zip(FOOTER, np.frombuffer(file.read_at(64, size - 64), "<i8").tolist(), strict=True))
                    at = size - 64 - foot["ends_bytes"] - foot["ids_bytes"]
                    ends = np.r_[0, EliasFano.frombytes(file.read_at(foot["ends_bytes"], at)).decode()]
                    ids = EliasFano.frombytes(file.read_at(foot["ids_bytes"], at + foot["ends_bytes"])).decode() + foot["first_id"]
                    ids = pa.concat_arrays([pa.nulls(foot["without_id"], pa.int64()), pa.array(ids)])
                    lo, width = 0, foot["id_bytes"]
                    while lo < foot["documents"]:
                        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + 1_000_000, "right")) - 1)
                        raw = np.frombuffer(file.read_at(int(ends[hi] - ends[lo]) * width, int(ends[lo]) * width), f"<u{width}")
                        raw, cut = raw.astype("<u4").tobytes(), (4 * (ends[lo:hi + 1] - ends[lo])).tolist()
                        yield pa.record_batch([ids[lo:hi], pa.array(base + ends[lo:hi]), pa.array(np.diff(ends[lo:hi + 1])),
                                               pa.array([raw[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)])],
                                              ["doc_id", "start", "n_tokens", "ids"])
                        lo = hi

    listed = files.select("file", "path", before.alias("before")).repartition(F.col("file"))
    return listed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents, read the files back: ``(doc_id, start, n_tokens, ids_crc32)``."""
    folder = run_dir(spark, "tokens")
    return read_tokens(write_tokens(spark, docs, tokenizer, folder), folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
