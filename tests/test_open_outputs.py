"""Jobs whose output is not fixed row for row: checked against exact answers or bounds."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from conftest import data_dir
from msgclock.operators.deliveries import ok_latencies
from msgclock.plans.latency import sampled_latency_mean
from msgclock.sources.tables import read_table
from msgclock.streaming.jobs import late_rows_dropped_stream_job
from msgclock.functions.timeutil import epoch_ms, floor_to


def test_sampled_mean_is_close_to_the_exact_mean(spark):
    d = read_table(spark, data_dir("sf0.1"), "deliveries")
    exact = {r.run_id: (r.n, r.mean, r.sd) for r in ok_latencies(d, copies_once=False).groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean"),
                  F.stddev_samp("latency_ms").alias("sd")).collect()}
    rows = sampled_latency_mean(d).collect()
    total_sampled = sum(r.sampled_rows for r in rows)
    total = sum(n for n, _, _ in exact.values())
    assert 0.007 * total <= total_sampled <= 0.013 * total
    for r in rows:
        n, mean, sd = exact[r.run_id]
        if r.sampled_rows >= 50:
            assert abs(r.estimated_mean_ms - mean) <= 5 * sd / r.sampled_rows ** 0.5


def test_watermarked_windows_never_exceed_the_exact_counts(spark):
    src = data_dir("sf0.001")
    got = late_rows_dropped_stream_job(spark, src).collect()
    d = read_table(spark, src, "deliveries")
    exact = {(r.topic, r.w): r.n for r in d.groupBy(
        "topic", floor_to(epoch_ms("log_time"), 60_000).alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got
    for r in got:
        key = (r.topic, int(r.window_start.timestamp() * 1000))
        assert 0 < r.deliveries <= exact[key]
        assert (r.window_end - r.window_start).total_seconds() == 60
