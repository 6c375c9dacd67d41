"""Clock drift, backlog and as-of joins against brute force on small made-up logs."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from msgclock.operators.asof import join_latest_before
from msgclock.operators.floor_line import closest_line_below, thin_out
from msgclock.operators.intervals import join_overlapping
from msgclock.plans.consumers import consumer_backlog, consumer_clock_drift

PICK = random.Random(3)
DELIVERY = "run_id long, topic string, partition int, offset long, received_ms long, log_ms long"


def deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERY).withColumn("log_time", F.timestamp_millis("log_ms"))


def best_line(points):
    """The highest line at the mean, of all those through two points with none below; the least steep of equals."""
    mean = Fraction(sum(t for t, _ in points), len(points))
    slopes = {Fraction(e - d, u - t) for t, d in points for u, e in points if t != u} or {Fraction(0)}
    lines = [(min(d - b * t for t, d in points), b) for b in slopes]
    start, slope = max(lines, key=lambda line: (line[0] + line[1] * mean, -line[1]))
    return start, slope, Fraction(sum(d for _, d in points), len(points)) - start - slope * mean


def test_clock_drift_is_the_closest_line_below(spark):
    runs = {run: [(t, PICK.randint(-40, 40) + t // 7 * (run % 3 - 1)) for t in [0, *PICK.choices(range(spread), k=n)]]
            for run, (n, spread) in enumerate([(40, 60), (25, 9), (30, 500), (1, 5), (0, 1), (12, 1), (60, 3)])}
    runs[9] = [(0, 5), (4, 1), (8, 5)]  # the mean lies on a corner
    runs[10] = [(0, -(1 << 60)), (3, 1 << 60), (5, 0)]  # clocks far off
    rows = [(run, "t", 0, i, 1000 + t + d, 1000 + t) for run, points in runs.items() for i, (t, d) in enumerate(points)]
    table = deliveries(spark, rows + rows[:20]).repartition(5)
    got = {r.run_id: r for r in consumer_clock_drift(table).collect()}
    for run, points in runs.items():
        start, slope, above = best_line(points)
        assert got[run].rows == len(points)
        assert np.allclose([got[run].floor_ms, got[run].drift_ppm, got[run].mean_above_floor_ms],
                           [float(start), float(slope * 1_000_000), float(above)], rtol=1e-12, atol=1e-9)
    later = {r.run_id: r for r in consumer_clock_drift(table.withColumn("received_ms", F.col("received_ms") + 500)).collect()}
    assert all(later[run][1:] == (r.rows, r.floor_ms + 500, *r[3:]) for run, r in got.items() if run != 10)
    assert consumer_clock_drift(table.limit(0)).count() == 0


def test_points_above_the_hull_are_dropped_early():
    x = np.arange(20_000)
    y = np.random.default_rng(1).integers(0, 1000, len(x)) + x // 50
    group, left, low = thin_out(x % 2, x, y)
    assert len(left) < 400
    for g in (0, 1):
        own = list(zip(x[x % 2 == g].tolist(), y[x % 2 == g].tolist()))
        few = list(zip(left[group == g].tolist(), low[group == g].tolist()))
        n, total = len(own), sum(t for t, _ in own)
        assert closest_line_below(few, n, total) == closest_line_below(own, n, total)


def test_backlog_equals_a_count_at_every_millisecond(spark):
    records = [(run, "t", i % 2, i, sent := 60_000 * 3 - 40 + PICK.randint(0, 90), sent + PICK.randint(-30, 60 if run else 0))
               for run in range(3) for i in range(50)]
    other = [(7, "t", 0, 0, 5, 9), (8, "t", None, 0, 5, 9)]  # not acknowledged; no position
    published = spark.createDataFrame([(*r[:5], r[0] != 7) for r in records + other + records[:9]],
                                      "run_id long, topic string, partition int, offset long, send_ms long, acked boolean")
    later = [(*r[:5], r[5] + 1000) for r in records[::5]]  # redeliveries
    read = deliveries(spark, [(*r[:4], r[5], 0) for r in records + other + later])
    want = set()
    for run in range(3):
        own = [(s, e) for r, _, _, _, s, e in records if r == run]
        waiting = {t: sum(s <= t < e for s, e in own) for t in range(60_000 * 3 - 100, 60_000 * 3 + 200)}
        peak, end = max(waiting.values()), max(s for s, _ in own)
        want.add((run, 50, peak, min(t for t, n in waiting.items() if n == peak) if peak else None, end, waiting[end],
                  max(e for _, e in own) - end))
    assert {tuple(r) for r in consumer_backlog(published, read).collect()} == want
    assert {r[3] is None for r in want} == {True, False}


def test_latest_row_before_each_row(spark):
    left = [(k, PICK.randint(0, 30), i) for i in range(200) for k in [PICK.choice("aab")]] + [("c", 3, 999), (None, 5, 1000)] * 2
    right = [(k, PICK.randint(0, 30), tie, PICK.randint(0, 9)) for tie in range(25) for k in "ab"] + [(None, 4, 0, 7)]
    got = join_latest_before(spark.createDataFrame(left, "k string, t int, id int"),
                             spark.createDataFrame(right, "k string, at int, tie int, v int"), ["k"], "t", "at", ["tie"], "last")
    want = [(k, t, i, max(((at, tie, v) for o, at, tie, v in right if o == k and at <= t), default=None)) for k, t, i in left]
    assert sorted(((*r[:3], r["last"] and tuple(r["last"])) for r in got.collect()), key=str) == sorted(want, key=str)


def test_overlapping_intervals_pair_once(spark):
    def made(n, spread):
        return [(PICK.choice("ab"), i, at := PICK.randint(-30, 60), at + PICK.choice((0, 3, spread, -2))) for i in range(n)]

    left, right = made(40, 9), [*made(40, 200), ("a", 90, None, 5)]
    want = sorted((k, i, j) for k, i, a, b in left for o, j, c, d in right
                  if k == o and c is not None and a <= b and c <= d and a <= d and c <= b)
    for width in (1, 7, 1000):
        got = join_overlapping(spark.createDataFrame(left, "k string, i int, a long, b long"),
                               spark.createDataFrame(right, "k string, j int, c long, d long"), ("a", "b"), ("c", "d"), width, ["k"])
        assert sorted((r.k, r.i, r.j) for r in got.collect()) == want
