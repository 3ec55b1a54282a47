"""Paths, contact rings and reconciliation against plain versions on small made-up rows."""
import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from ledgerline.operators.components import shared_contacts
from ledgerline.operators.graph import EDGE_SHAPE, PropertyGraph
from ledgerline.operators.paths import Hop, match_paths
from ledgerline.sources.schemas import GRAPH_TABLES

DAY = dt.datetime(2021, 1, 1)


def plain_paths(edges, hops):
    """Every path, one edge at a time."""
    paths = [((start,), ()) for start in {end for e in edges for end in (e[1], e[2])}]
    for hop in hops:
        longer = []
        for nodes, used in paths:
            for e in edges:
                kind, src, dst, _ = e
                ends = {"out": [(src, dst)], "in": [(dst, src)], "any": list({(src, dst), (dst, src)})}[hop.way]
                if kind == hop.edge and e not in used:
                    longer += [((*nodes, b), (*used, e)) for a, b in ends if a == nodes[-1]]
        paths = longer
    return Counter((nodes[0], nodes[-1]) for nodes, _ in paths)


PATHS = [
    [Hop("OWNS"), Hop("TRANSFERS_TO"), Hop("OWNS", "in")],
    [Hop("TRANSFERS_TO"), Hop("TRANSFERS_TO"), Hop("TRANSFERS_TO", "any")],
    [Hop("OWNS", "any"), Hop("OWNS", "any"), Hop("TRANSFERS_TO", "in"), Hop("OWNS", "in")],
    [Hop("USES_CURRENCY", "in"), Hop("TRANSFERS_TO", "any"), Hop("USES_CURRENCY")],
    [Hop("TRANSFERS_TO", "any")],
    [Hop("OWNS"), Hop("OWNS")],
]


@pytest.mark.parametrize("hops", PATHS, ids=lambda hops: "-".join(f"{h.edge}.{h.way}" for h in hops))
def test_paths_equal_plain_search(spark, tmp_path, hops):
    pick = random.Random(3)
    # Account X-1 shares its id with a customer, and some accounts pay themselves.
    accounts, customers = ["X-1", "A-2", "A-3", "A-4"], ["X-1", "C-2", "C-3"]
    owns = {(c, a, None if i % 2 else DAY) for i in range(2) for c in customers for a in accounts if pick.random() < 0.4}
    sent = [(pick.choice(accounts), pick.choice(accounts), f"T-{i}", None, None, None) for i in range(9)]
    uses = [(a, pick.choice(["USD", "EUR"])) for a in accounts]
    rows = {"OWNS": sorted(owns, key=str), "TRANSFERS_TO": sent, "USES_CURRENCY": uses}
    tables = defaultdict(lambda: None, {k: spark.createDataFrame(v, GRAPH_TABLES[k]) for k, v in rows.items()})
    edges = [(kind, (EDGE_SHAPE[kind][0], r[0]), (EDGE_SHAPE[kind][2], r[1]), r[2] if len(r) > 2 else None)
             for kind, found in rows.items() for r in found]
    got = match_paths(spark, PropertyGraph.of(tables, tables), hops, str(tmp_path)).collect()
    assert {((r.from_label, r.from_id), (r.to_label, r.to_id)): r.n_paths for r in got} == plain_paths(edges, hops)


def test_rings_follow_long_chains(spark):
    people = [("K-%03d" % ((i * 37) % 100), i // 2 + 1, f"m{(i + 1) // 2}@x") for i in range(100)]  # each shares something with the next
    people += [("Z-1", None, " Same@Mail "), ("Z-2", None, "same@mail"), ("Z-3", None, "same+1@mail"), ("Z-4", None, "  "), ("Z-5", None, "  "),
               ("Z-6", None, None), ("a", 500, None), ("B", 500, None)]
    links = defaultdict(set)
    for c, phone, mail in people:
        for value in (phone, (mail or "").strip().lower()):
            if value:
                links[value].add(c)
    ring = {c: c for c, _, _ in people}
    for _ in people:
        for group in links.values():
            least = min(ring[c] for c in group)
            ring.update(dict.fromkeys(group, least))
    sizes = Counter(ring.values())
    table = spark.createDataFrame(people, "customer_id string, phone long, email string").repartition(7)
    got = {r.customer_id: (r.ring_id, r.n_customers) for r in shared_contacts(spark, table).collect()}
    assert got == {c: (r, sizes[r]) for c, r in ring.items() if sizes[r] > 1} and max(sizes.values()) == 100
    assert shared_contacts(spark, table.where("false")).count() == 0
