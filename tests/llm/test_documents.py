"""Near copies, repeated passages, benchmark leaks and license notices on small made-up texts."""

import random

import pytest
from xxhash import xxh64_intdigest

from ledgerline.llm import decontaminate, license_scan, simhash, substring_dedup

WORDS = [a + b for a in "ba co du fe gi ho ju ka le mi no pu ra se ti vo".split() for b in "lan mer tis pol rug den".split()]


def prose(seed, n):
    """Made-up words, for the test only."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string, removed string, score int"):
    return spark.createDataFrame([(*r, "x", 1)[:4] for r in rows], schema)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 400)
    rows = [(i, prose(i, 60)) for i in range(10, 30)]
    rows += [(5, base), (6, base.replace("balan", "balam", 1)), (7, base + " end"), (7, base + " end"), (8, None), (9, ""), (4, "One Two"), (None, base)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, frame(spark, rows)).collect() if r.doc_id is not None}
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r.component_id for i, r in got.items()} == group


def test_crowded_tries_are_entered_level_by_level(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_SIZE", 40)
    pick = random.Random(3)
    values = set()
    for i in range(600):
        value = [0x0123456789ABCDEF, 0xF0F0F0F0AAAA5555, pick.getrandbits(64)][i % 3]
        for _ in range(pick.randrange(6)):
            value ^= 1 << pick.randrange(64)
        values.add(value)
    values = sorted(values)
    table = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v, i) for i, v in enumerate(values)], "bits long, node long")
    got = {i: i for i in range(len(values))}
    got.update({r.node: r.component for r in simhash.connected_components(spark, simhash.links(spark, table)).collect()})
    want, todo = {}, []
    for i in range(len(values)):
        if i not in want:
            want[i], todo = i, [i]
            while todo:
                a = todo.pop()
                near = [b for b in range(len(values)) if b not in want and (values[a] ^ values[b]).bit_count() <= 4]
                want.update(dict.fromkeys(near, i))
                todo += near
    assert got == want


def test_repeats_go_from_later_documents_only(spark):
    passage = prose(7, 70)
    first, later = prose(8, 30) + "\n" + passage, prose(9, 33) + " é " + passage + " " + prose(10, 40)
    rows = [(1, first), (2, later), (2, later), (3, prose(11, 90)), (4, None), (5, ""), (None, passage)]
    got = substring_dedup.remove_repeats(frame(spark, rows)).collect()
    assert len(got) == len(rows) and got[0].score == 1
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].text for i in (1, 3, 4, 5, None)] == [first, rows[3][1], None, "", passage]
    span, = by_id[2].removed
    assert by_id[2].text == later[:span.start] + later[span.end:]
    assert later[span.start:span.end].strip() in later and len(later[span.start:span.end].split()) >= 45
    assert later.index(passage) <= span.start and span.end <= later.index(passage) + len(passage) + 60


def test_unique_short_lines_stay_between_repeated_ones(spark):
    labels = [f"the {prose(i, 5)} of this" for i in range(6)]
    rows = [(d, "\n".join(f"{label}\n{prose(100 * d + i, 2)}" for i, label in enumerate(labels))) for d in (1, 2)]
    form = "\n".join(f"name of the keeper here\n{prose(900 + i, 2)}" for i in range(12))
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(frame(spark, [*rows, (3, form)])).collect()}
    assert got == dict([*rows, (3, form)])


def test_repeats_in_short_lines_and_without_spaces(spark):
    words = prose(21, 60).split()
    verse = "\n".join(" ".join(words[i:i + 3]) for i in range(0, 60, 3))
    pick = random.Random(22)
    signs = "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(60))  # made up for the test
    rows = [(1, verse), (2, "before\n" + verse + "\nafter"), (3, signs), (4, "\u524d" + signs + "\u5f8c")]
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(frame(spark, rows)).collect()}
    assert got == {1: verse, 2: "before\nafter", 3: signs, 4: "\u524d\u5f8c"}


def test_passages_inside_lines_go_to_the_word(spark):
    passages = [prose(300 + i, 51) for i in range(40)]
    rows = [(i, f"start{i} {p} end{i}") for i, p in enumerate(passages)] + [(100 + i, f"{prose(i, 9)} x {p} y {prose(50 + i, 9)}") for i, p in enumerate(passages)]
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(frame(spark, rows)).collect()}
    assert got == {i: t if i < 100 else t.replace(passages[i - 100] + " ", "") for i, t in rows}


def plain_removal(texts, size):
    """Each text without the words that lie in a run which an earlier text has, or which stood earlier in the text itself."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words, first, gone = text.split(), {}, set()
        for at in range(len(words) - size + 1):
            run = tuple(words[at:at + size])
            if run in seen or at - first.setdefault(run, at) >= size:
                gone.update(range(at, at + size))
        seen |= first.keys()
        out[i] = [w for at, w in enumerate(words) if at not in gone]
    return out


@pytest.mark.parametrize("common", [10_000, 3])
def test_removal_equals_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    pick = random.Random(common)
    word = lambda: pick.choice("abcdefgh") * pick.randint(1, 9)
    shared = [[word() for _ in range(pick.randint(15, 60))] for _ in range(4)]
    texts = {i: " ".join(w for _ in range(4) for part in ([word() for _ in range(pick.randint(0, 12))], pick.choice(shared)[pick.randint(0, 9):]) for w in part)
             for i in range(60)}
    got = substring_dedup.remove_repeats(frame(spark, list(texts.items())).repartition(7)).collect()
    assert {r.doc_id: r.text.split() for r in got} == plain_removal(texts, 20)


def test_a_text_keeps_the_first_of_its_own_repeats(spark):
    got = substring_dedup.remove_repeats(frame(spark, [(1, "la " * 100)])).collect()
    assert got[0].text == "la " * 20


def test_leaks_with_other_values_need_consistent_slots(spark):
    item = "the train from Paris leaves at 10 and a second train follows 10 minutes later so both of them reach Lyon before noon today"
    changed = item.replace("10", "25").replace("Paris", "Rome")
    mixed = item.replace("at 10", "at 25")  # one value of the item would stand for two
    rows = [(1, "before that " + item + " and more"), (2, changed), (3, mixed), (4, prose(1, 80)), (5, None), (6, ""), (None, item), (1, item)]
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.same_values) for r in decontaminate.find_leaks(spark, frame(spark, rows), items).collect()}
    assert got == {(1, 7, True), (2, 7, False)}


def test_leaks_where_values_meet_or_one_mention_differs(spark):
    sums = "a farmer has 3 red baskets in the barn and buys 5 more at the market so how many baskets are there now"
    tale = " ".join(f"then {prose(i, 12)} and Paris slept" for i in range(6))
    rows = [(1, sums.replace("3", "4").replace("5", "4")), (2, tale.replace("Paris", "Rome", 1)), (3, tale)]
    items = spark.createDataFrame([(7, sums), (8, tale)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.same_values) for r in decontaminate.find_leaks(spark, frame(spark, rows), items).collect()}
    assert got == {(1, 7, False), (2, 8, False), (3, 8, True)}


def test_license_notices(spark):
    notice = license_scan.NOTICES["MIT"][1]
    rows = [(1, "é Licensed under the Apache License, Version 2.0."), (2, prose(2, 300) + " " + notice + " " + prose(3, 50)), (3, "the license of a driver"), (4, None), (5, "")]
    got = {(r.doc_id, r.license): r for r in license_scan.scan(frame(spark, rows)).collect()}
    assert set(got) == {(1, "Apache-2.0"), (2, "MIT")}
    assert rows[0][1][got[1, "Apache-2.0"].start:][:8] == "Licensed"
    with pytest.raises(ValueError, match="fewer than"):
        license_scan.prepare({"short": ["MIT"]})


def test_related_licenses_are_told_apart(spark):
    texts = {
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                   "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
                    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                   "You can obtain one at http://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
               "copyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-SA-4.0": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "LGPL-2.1": license_scan.NOTICES["LGPL-2.1"][-1], "GPL-3.0": license_scan.NOTICES["GPL-3.0"][-1], "CC0-1.0": license_scan.NOTICES["CC0-1.0"][-1],
    }
    rows = [(i, prose(i, 40) + "\n" + text + "\n" + prose(i + 50, 40)) for i, text in enumerate(texts.values())]
    got = sorted((r.doc_id, r.license) for r in license_scan.scan(frame(spark, rows)).collect())
    assert got == list(enumerate(texts))


def test_a_text_may_be_shorter_than_the_notice(spark):
    short = license_scan.NOTICES["MIT"][1].rsplit(" ", 2)[0]
    got = license_scan.scan(frame(spark, [(1, short), (2, "x"), (3, prose(1, 30))])).collect()
    assert [(r.doc_id, r.license, r.start, r.end) for r in got] == [(1, "MIT", 0, len(short))]


def test_empty_tables(spark):
    empty = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for got in (simhash.near_duplicates(spark, empty), substring_dedup.remove_repeats(empty),
                decontaminate.find_leaks(spark, empty, items), license_scan.scan(empty)):
        assert got.count() == 0
