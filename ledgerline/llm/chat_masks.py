"""Conversations as training tokens, with a loss mask over what the assistant says.

A conversation is rendered whole and encoded once. The tokenizer reports where each token lies in the rendered
text, and so does the renderer for each turn; binary search finds the tokens inside the assistant's turns.
Turn marks are tokens of their own, so that no token reaches over the edge of a turn.

Texts can't forge marks: a string in a text that reads like a control string gets a backslash behind its first
character, and strings that have some there already get one more. Reading back takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors


class Template(NamedTuple):
    """A turn reads ``begin`` role ``body`` text ``end``; ``reserved`` names control strings of other templates that
    texts must not hold either. The first character of a control string stands nowhere else in it."""

    begin: str = "<|turn|>"
    body: str = "<|says|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    loss_role: str = "assistant"

    def marks(self) -> tuple[str, str, str]:
        return self.begin, self.body, self.end

    def _control(self, before_last: str) -> re.Pattern:
        """The first character of control strings and the backslashes behind it."""
        rests: dict[str, list[str]] = {}
        for text in (*self.marks(), *self.reserved):
            if text[0] in text[1:] or "\\" in text:
                raise ValueError(f"control string can't be escaped: {text}")
            rests.setdefault(text[0], []).append(re.escape(text[1:]))
        return re.compile("|".join(rf"{re.escape(c)}\\*{before_last}(?={'|'.join(r)})" for c, r in rests.items()))

    def escape(self, text: str) -> str:
        return self._control("").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._control(r"\\").sub(lambda m: m[0][:-1], text)


def render(turns: list[dict], template: Template) -> tuple[str, np.ndarray]:
    """The conversation as one text, and the character spans of the texts that count for the loss."""
    out, at, spans = [], 0, []
    for turn in turns:
        role, text = template.escape(turn["role"] or ""), template.escape(turn["text"] or "")
        out += template.begin, role, template.body, text, template.end
        start = at + len(template.begin) + len(role) + len(template.body)
        at = start + len(text) + len(template.end)
        if turn["role"] == template.loss_role:
            spans.append((start, start + len(text)))
    return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def mask_of(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the ``spans``; both are sorted (start, end) pairs of characters."""
    first = np.searchsorted(tokens[:, 1], spans[:, 0], "right")
    last = np.searchsorted(tokens[:, 0], spans[:, 1], "left")
    edges = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, np.maximum(first, last), -1)
    return np.cumsum(edges[:-1]) > 0


def load_tokenizer(spec: str, template: Template) -> Tokenizer:
    """A byte-level tokenizer with the template's marks as tokens; its own special tokens are plain text in texts."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(mark, normalized=False, special=False) for mark in template.marks()])
    return tokenizer


def format_chats(conversations: DataFrame, tokenizer: str, template: Template = Template()) -> DataFrame:
    """``(conv_id, text, ids, loss_mask)`` for each conversation of ``conversations(conv_id, turn, role, text)``.

    ``tokenizer`` is the path of a byte-level tokenizer file. Turns go by ``turn``, those without one first, ties by role
    and text; repeated rows are repeated turns. A null role or text counts as empty. Rows without conv_id belong to no
    conversation and are left out. A conversation is one row, so one task holds all its turns.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(spec, template)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts, spans = zip(*[render(turns, template) for turns in part.column("turns").to_pylist()], strict=True)
                found = [coder.encode(text, add_special_tokens=False) for text in texts]
                masks = [mask_of(np.array(x.offsets, np.int64).reshape(-1, 2), s) for x, s in zip(found, spans, strict=True)]
                yield pa.record_batch([part.column("conv_id"), pa.array(texts), pa.array([x.ids for x in found], pa.list_(pa.int32())),
                                       pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "text", "ids", "loss_mask"])

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
            .mapInArrow(run, "conv_id long, text string, ids array<int>, loss_mask array<boolean>"))


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
    return edges.reshape(-1, 2).tolist()


def read_chats(chats: DataFrame, tokenizer: str, template: Template = Template()) -> DataFrame:
    """``(conv_id, turns, loss_texts, n_chars)`` from the ids and masks that ``format_chats`` gives.

    ``turns`` are (role, text) pairs, ``loss_texts`` what lies under the mask, piece by piece; an empty text has no tokens
    and so no piece. ``n_chars`` counts the characters of the whole rendering.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(spec, template)
        begin, body, end = map(coder.token_to_id, template.marks())
        decode = lambda parts: [template.unescape(t) for t in coder.decode_batch(parts, skip_special_tokens=False)]
        for batch in batches:
            turns, losses, sizes = [], [], []
            for ids, mask in zip(batch.column("ids"), batch.column("loss_mask"), strict=True):
                ids, mask = np.asarray(ids.values), np.asarray(mask.values.to_numpy(zero_copy_only=False), bool)
                cuts = zip(*[np.flatnonzero(ids == mark).tolist() for mark in (begin, body, end)], strict=True)
                texts = decode([ids[x:y].tolist() for a, b, c in cuts for x, y in ((a + 1, b), (b + 1, c))])
                turns.append([{"role": r, "text": t} for r, t in zip(texts[::2], texts[1::2], strict=True)])
                losses.append(decode([ids[a:b].tolist() for a, b in _runs(mask)]))
                sizes.append(len(coder.decode(ids.tolist(), skip_special_tokens=False)))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.record_batch([batch.column("conv_id"), pa.array(turns, kind), pa.array(losses, pa.list_(pa.string())), pa.array(sizes, pa.int64())],
                                  ["conv_id", "turns", "loss_texts", "n_chars"])

    return chats.select("conv_id", "ids", "loss_mask").mapInArrow(
        run, "conv_id long, turns array<struct<role:string,text:string>>, loss_texts array<string>, n_chars long")


def chat_digests(conversations: DataFrame, tokenizer: str, template: Template = Template()) -> DataFrame:
    """Format all conversations and read them back: digests of all turns and of the texts under the loss mask."""
    back = read_chats(format_chats(conversations, tokenizer, template), tokenizer, template)
    said = F.array_join("loss_texts", "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"),
                       F.col("n_chars").alias("formatted_chars"))
