"""License notices in texts, found by MinHash bands and checked by shingle containment.

Texts are read in overlapping windows as long as the templates. A window whose MinHash agrees with a
template in a whole band retrieves it; with two rows a band and ten bands, a window of Jaccard
similarity 0.7 is retrieved with a probability of 0.999. A match counts if the text around the window
holds at least 80 % of the template's distinct five-word shingles. Licenses borrow from each other, so of several
that match the same span only the best contained one is reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textkernel import WORD, Words, mix, pieces, split_words, windows

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 10, 2
MIN_CONTAINED = 0.8

# Notices by which common licenses are applied to a work; the full texts in the folder license_texts are added below.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "This project is licensed under the MIT License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-SA-3.0": [
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-3.0": ["This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "Licensed under CC BY 3.0."],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software "
        "to the public domain worldwide. This software is distributed without any warranty.",
        "has waived all copyright and related or neighboring rights to this work",
        "This work is marked with CC0 1.0 Universal",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
}
for _texts in NOTICES.values():
    _texts += [x.replace("under a Creative", "under the Creative") for x in _texts if "under a Creative" in x]
for _text in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda path: path.name):
    NOTICES.setdefault(_text.name.removesuffix(".txt"), []).append(_text.read_text(encoding="utf-8"))

_SALTS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))


class Templates(NamedTuple):
    """Names, distinct shingles and band keys of the notices, by number."""

    names: list[str]
    shingles: list[np.ndarray]
    sizes: np.ndarray
    bands: dict[int, dict[int, list[int]]]


def _words(texts: pa.Array) -> Words:
    """Words without punctuation marks."""
    words = split_words(texts)
    on = words.kind == WORD
    return words._replace(row=words.row[on], hash=words.hash[on], start=words.start[on], end=words.end[on], kind=words.kind[on])


def _band_keys(shingles: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of each band for windows of shingle hashes, one window a row."""
    for band in range(BANDS):
        key = np.full(len(shingles), band, np.uint64)
        for salt in _SALTS[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = key * np.uint64(0x100000001B3) ^ ((shingles ^ salt) * np.uint64(0x9E3779B97F4A7C15)).min(axis=1)
        yield mix(key)


def prepare(notices: Mapping[str, list[str]]) -> Templates:
    """Shingles and band keys of all notices of at least five words; shorter ones are refused."""
    names, shingles, sizes, bands = [], [], [], {}
    for name, texts in notices.items():
        for text in texts:
            _, hashes = windows(_words(pa.array([text])), SHINGLE_WORDS)
            if not len(hashes):
                raise ValueError(f"a notice of {name} has fewer than {SHINGLE_WORDS} words")
            table = bands.setdefault(len(hashes), {})
            for key in _band_keys(hashes[None, :]):
                table.setdefault(int(key[0]), []).append(len(names))
            names.append(name)
            shingles.append(np.unique(hashes))
            sizes.append(len(hashes))
    return Templates(names, shingles, np.array(sizes), bands)


def _matches(texts: pa.Array, templates: Templates) -> Iterator[tuple[int, str, int, int, float]]:
    words = _words(texts)
    first_word, hashes = windows(words, SHINGLE_WORDS)
    row = words.row[first_word]
    # Windows with too few shingles of templates around them are settled without computing their signatures.
    shared = np.r_[0, np.cumsum(np.isin(hashes, np.concatenate(templates.shingles)))]
    if not shared[-1]:
        return
    begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    count = np.diff(np.r_[begin, len(row)])
    needed: dict[int, float] = {}
    for size, shingles in zip(templates.sizes.tolist(), templates.shingles, strict=True):
        needed[size] = min(needed.get(size, np.inf), MIN_CONTAINED * len(shingles))
    for size, table in templates.bands.items():
        step = max(1, size // 8)
        last = max(0, len(hashes) - size + 1)
        start = np.flatnonzero(row[:last] == row[size - 1:][:last])
        # Every step-th shingle of a text, and the last window, so that none of it is left out.
        inside = start - np.searchsorted(row, row[start])
        ends = np.r_[row[start[1:]] != row[start[:-1]], True][:len(start)]
        start = start[(inside % step == 0) | ends]
        # Around a match stand at least the shingles it needs.
        around = shared[np.minimum(start + size + step, len(hashes))] - shared[np.maximum(start - step, 0)]
        start = start[around >= needed[size]]
        # A text with fewer shingles is one window; its last shingle fills the rest, which changes no minimum.
        start = np.r_[start, begin[(count < size) & (shared[begin + count] - shared[begin] >= needed[size])]]
        filled = np.minimum(start[:, None] + np.arange(size), (begin + count)[np.searchsorted(begin, start, "right") - 1][:, None] - 1)
        keys = np.array(sorted(table), np.uint64)
        hit: set[tuple[int, int]] = set()
        for band in _band_keys(hashes[filled]) if len(start) else ():
            at = np.flatnonzero(np.isin(band, keys))
            hit.update((int(start[i]), t) for i in at for t in table[int(band[i])])
        for at, t in sorted(hit):
            lo, hi = max(at - step, 0), min(at + size + step, len(hashes))
            near = np.flatnonzero((row[lo:hi] == row[at]) & np.isin(hashes[lo:hi], templates.shingles[t])) + lo
            share = len(np.unique(hashes[near])) / len(templates.shingles[t])
            if share >= MIN_CONTAINED:
                a, b = int(words.start[first_word[near[0]]]), int(words.end[first_word[near[-1]] + SHINGLE_WORDS - 1])
                yield int(row[at]), templates.names[t], a, b, share


def _best(found: list[list]) -> list[list]:
    """``found`` without those that a better contained license covers by more than half."""
    worse, near = set(), []
    order = sorted(range(len(found)), key=lambda i: (found[i][0], found[i][2]))
    for i in order:
        r, _, a, b, share = found[i]
        near = [j for j in near if found[j][0] == r and found[j][3] > a]
        for j in near:
            _, _, c, d, other = found[j]
            low = min(i, j, key=lambda k: (found[k][4], found[k][3] - found[k][2]))
            if (share, b - a) != (other, d - c) and 2 * (min(b, d) - a) > found[low][3] - found[low][2]:
                worse.add(low)
        near.append(i)
    return [x for i, x in enumerate(found) if i not in worse]


def scan(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """``(doc_id, license, start, end, contained)`` for each notice found in ``docs(doc_id, text)``.

    ``start`` and ``end`` are character offsets. Overlapping finds of one license in one text are one row,
    with the best share; where several licenses match the same span, only the best contained one is reported. Null and empty texts have none; repeated rows are each reported, and so are rows
    without id.
    """
    templates = prepare(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                merged: list[list] = []
                for r, name, a, b, share in sorted(_matches(part.column("text"), templates), key=lambda m: (m[0], m[1], m[2])):
                    if merged and merged[-1][:2] == [r, name] and a <= merged[-1][3]:
                        merged[-1][3:] = [max(b, merged[-1][3]), max(share, merged[-1][4])]
                    else:
                        merged.append([r, name, a, b, share])
                merged = _best(merged)
                if merged:
                    words = split_words(part.column("text"))
                    chars = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                    r, name, a, b, share = zip(*merged, strict=True)
                    base = chars[words.offsets[list(r)]]
                    yield pa.record_batch([part.column("doc_id").take(pa.array(r)), pa.array(name), pa.array(chars[list(a)] - base),
                                           pa.array(chars[list(b)] - base), pa.array(share)], ["doc_id", "license", "start", "end", "contained"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, license string, start long, end long, contained double")
