"""Weeks merged from stored daily summaries, against the exact answer over all deliveries."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from msgclock.functions.timeutil import utc_date
from msgclock.operators.deliveries import ok_latencies
from msgclock.plans.summaries import daily_latency_summaries, latency_of_last_days, summary_table
from msgclock.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weeks_from_stored_days(spark, scale):
    deliveries = read_table(spark, data_dir(scale), "deliveries")
    table = summary_table(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/days")
    middle = deliveries.select(F.expr("percentile(received_ms, 0.5)").cast("long")).first()[0] // 86_400_000 * 86_400_000
    table.merge(daily_latency_summaries(deliveries.where(F.col("received_ms") < middle)), 0)
    early = {(r.topic, r.day): tuple(r) for r in table.read(spark).collect()}
    table.merge(daily_latency_summaries(deliveries.where(F.col("received_ms") >= middle)), 1)
    stored = {(r.topic, r.day): tuple(r) for r in table.read(spark).collect()}
    assert early.items() < stored.items()

    exact = defaultdict(list)
    for r in ok_latencies(deliveries).where("latency_ms IS NOT NULL").withColumn("day", utc_date("received_ms")).collect():
        exact[r.topic, r.day].append((r.latency_ms, (r.run_id, r.message_no)))
    weeks = latency_of_last_days(table.read(spark)).collect()
    assert {(r.topic, r.day) for r in weeks} == set(exact)
    for r in weeks:
        rows = [x for back in range(7) for x in exact.get((r.topic, r.day - timedelta(days=back)), [])]
        latencies, messages = sorted(x[0] for x in rows), len({x[1] for x in rows})
        assert r.rows == len(rows) and abs(r.messages - messages) <= max(2, messages / 10)
        for found, p in ((r.p50_ms, 0.5), (r.p99_ms, 0.99)):
            low, high = (latencies[max(0, math.ceil(q * len(rows)) - 1)] for q in (p - 0.005, p + 0.005))
            assert low <= found <= high and found in latencies
