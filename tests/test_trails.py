"""Money trails and round trips against brute force, on made-up transactions."""
import datetime as dt
import random

import pytest

from ledgerline.operators import trails

FACT = "txn_id string, src_account_id string, dest_account_id string, timestamp timestamp_ntz"


def made_up_moves(seed, accounts, count):
    """Random transfers; some at the same time, to oneself, or without time."""
    rng = random.Random(seed)
    day = lambda: rng.choice([None, dt.datetime(1970, 1, 1)]) if rng.random() < 0.1 else dt.datetime(2021, 1, rng.randint(1, 28))
    return [(f"T{k}", f"A{rng.randrange(accounts)}", f"A{rng.randrange(accounts)}", day()) for k in range(count)]


def timed(moves):
    return [m for m in moves if m[3] and m[3].year > 1970]


@pytest.mark.parametrize("seed", [1, 2])
def test_trace_matches_brute_force(spark, tmp_path, seed):
    moves = made_up_moves(seed, 25, 60)
    want, todo, seen = {}, [(a, dt.datetime.min, 0) for a in ("A0", "A1")], set()
    while todo:
        account, since, hops = todo.pop()
        for _, src, dest, at in timed(moves):
            if src == account and at > since and (dest, at, hops + 1) not in seen:
                seen.add((dest, at, hops + 1))
                todo.append((dest, at, hops + 1))
                first, fewest = want.get(dest, (at, hops + 1))
                want[dest] = min(first, at), min(fewest, hops + 1)
    want = {a: v for a, v in want.items() if a not in ("A0", "A1")}
    start = spark.createDataFrame([("A0",), ("A1",), ("A1",)], "account_id string")
    got = trails.trace(spark, spark.createDataFrame(moves, FACT), start, str(tmp_path))
    assert want and {r.account_id: (r.first_reached_at, r.min_hops) for r in got.collect()} == want


def test_nobody_to_start_from(spark, tmp_path):
    start = spark.createDataFrame([], "account_id string")
    assert trails.trace(spark, spark.createDataFrame(made_up_moves(3, 5, 9), FACT), start, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_round_trips_match_brute_force(spark, tmp_path, seed):
    moves = made_up_moves(seed, 7, 60)
    good = [m for m in timed(moves) if m[1] != m[2]]
    want = []
    for one in good:
        for two in good:
            if two[1] != one[2] or two[3] <= one[3]:
                continue
            if two[2] == one[1]:
                want.append((one[0], two[0], None, one[1], two[1], None, one[3], two[3]))
            want += [(one[0], two[0], three[0], one[1], two[1], three[1], one[3], three[3]) for three in good
                     if two[2] != one[1] and three[1] == two[2] and three[2] == one[1] and three[3] > two[3]]
    got = [tuple(r) for r in trails.round_trips(spark, spark.createDataFrame(moves, FACT), str(tmp_path)).collect()]
    assert any(r[2] for r in want) and sorted(got, key=str) == sorted(want, key=str)
