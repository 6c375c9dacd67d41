"""Skew-safe operators against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from msgclock.operators.quantiles import nearest_rank_percentiles
from msgclock.operators.scan import ordered_scan
from msgclock.operators.topn import first_n_per_group


def make_rows(seed=3, hot=3000, cold=40):
    """A hot group holding most rows, small groups, ties and exact copies."""
    rng = random.Random(seed)
    rows = []
    for g, count in [(1, hot), (2, cold), (3, 1), (4, cold)]:
        for i in range(count):
            t = rng.randrange(0, 20_000) if g != 4 else 5_000  # group 4: all tied on time
            rows.append((g, t, rng.choice("ab"), i % 7, i, rng.randrange(-50, 500)))
    rows += rows[:25]  # whole-row copies
    return rows


SCHEMA = "g long, t long, topic string, partition int, offset long, v long"
ORDER = ["t", "topic", "partition", "offset"]


def test_first_n_per_group_matches_sort(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for n in (1, 7, 100, 5000):
        got = first_n_per_group(df, n, ["g"], [F.col(c) for c in ORDER], lead=F.col("t"),
                                bucket_width=1000, salt=4).collect()
        want = {}
        for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
            want.setdefault(r[0], []).append(r)
        for g, lst in want.items():
            mine = sorted((tuple(x[:6]) for x in got if x.g == g), key=lambda r: (r[1], r[2], r[3], r[4]))
            assert mine == lst[:n], (n, g)
            ranks = sorted(x["rank"] for x in got if x.g == g)
            assert ranks == list(range(1, min(n, len(lst)) + 1))


def test_ordered_scan_matches_sequential_loop(spark):
    rows = [r for r in make_rows(seed=5) if r[0] != 4]
    rows = list({(r[0], r[1], r[2], r[3], r[4]): r for r in rows}.values())  # unique order keys
    df = spark.createDataFrame(rows, SCHEMA)
    out = ordered_scan(df, ["g"], ORDER, "t", 1000, row_number="rn", running_sums={"cum": "v"},
                       prior_maxes={"pmax": "v"}, previous={"prev": "t"}).collect()
    got = {(r.g, r.t, r.topic, r.partition, r.offset): (r.rn, r.cum, r.pmax, r.prev) for r in out}
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        by_group.setdefault(r[0], []).append(r)
    for g, lst in by_group.items():
        cum, pmax, prev = 0, None, None
        for i, r in enumerate(lst, 1):
            cum += r[5]
            assert got[r[:5]] == (i, cum, pmax, prev)
            pmax = r[5] if pmax is None else max(pmax, r[5])
            prev = r[1]


def test_nearest_rank_percentiles(spark):
    rng = random.Random(9)
    rows = [(k, rng.randrange(-20, 3000)) for k in ("x", "y", "z") for _ in range({"x": 997, "y": 10, "z": 1}[k])]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r for r in nearest_rank_percentiles(df, ["k"], "v", {"p50": 50, "p999": "99.9"},
                                                    rows_col="rows", max_col="mx").collect()}
    for k in ("x", "y", "z"):
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)
        assert got[k].rows == n and got[k].mx == vals[-1]
        assert got[k].p50 == vals[math.ceil(0.5 * n) - 1]
        assert got[k].p999 == vals[math.ceil(999 * n / 1000) - 1]


def test_ordered_scan_splits_a_hot_instant(spark):
    """Thousands of rows of one group at one instant, with both bucket kinds."""
    rows = [(1, 5_000, "a", i % 3, i, (i * 7) % 11) for i in range(4000)]
    rows += [(1, t, "b", 0, 10_000 + t, 1) for t in range(0, 9_000, 900)]
    rows += [(2, 5_000, "a", 0, i, 2) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        by_group.setdefault(r[0], []).append(r)
    for kind in ("range", "time"):
        out = ordered_scan(df, ["g"], ORDER, "t", 1000, row_number="rn", running_sums={"cum": "v"},
                           previous={"prev": "offset"}, buckets=kind, num_buckets=6).collect()
        got = {(r.g, r.t, r.topic, r.partition, r.offset): (r.rn, r.cum, r.prev) for r in out}
        assert len(got) == len(rows)
        for g, lst in by_group.items():
            cum, prev = 0, None
            for i, r in enumerate(lst, 1):
                cum += r[5]
                assert got[r[:5]] == (i, cum, prev), (kind, r)
                prev = r[4]
