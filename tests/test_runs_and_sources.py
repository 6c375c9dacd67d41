"""Restart chains, the settings regression, validation modes, sketches and sources."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from msgclock.operators.deliveries import ok_latencies
from msgclock.plans.latency import approx_distinct_messages, approx_latency_quantiles
from msgclock.plans.runs import REGRESSION_TERMS, latency_regression_on_config, regression_design, restart_chains
from msgclock.sources.kafka import consumer_options, producer_options
from msgclock.sources.stored_log import events_as_messages, publish_stored, store_deliveries_by_topic_date
from msgclock.sources.tables import BENCH_RUNS_SCHEMA, read_table

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def runs_frame(spark, links):
    rows = [(r, "flink", "g", "t", 1, None, 1000, 30, T0, None, p, "all", 0, 1024, 1, 1, None)
            for r, p in links]
    return spark.createDataFrame(rows, BENCH_RUNS_SCHEMA)


def test_restart_chains_with_cycles_and_dangling_links(spark):
    # 1 <- 2 <- 3 <- 4; 5 -> 99 (no such run); 6 <-> 7 cycle; 8 -> 7 (leads into the cycle)
    links = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 7)]
    got = {r.run_id: (r.root_run_id, r.depth, r.chain_runs)
           for r in restart_chains(runs_frame(spark, links)).collect()}
    assert got[4] == (1, 3, 4) and got[1] == (1, 0, 4)
    assert got[5] == (5, 0, 1)
    assert got[6] == got[7] == got[8] == (None, None, None)


def test_regression_matches_numpy_least_squares(spark):
    src = data_dir("sf0.01")
    d, r = read_table(spark, src, "deliveries"), read_table(spark, src, "bench_runs")
    got = {row.term: row for row in latency_regression_on_config(d, r).collect()}
    design = regression_design(d, r).toPandas()
    x = design[REGRESSION_TERMS].to_numpy()
    y = design["y"].to_numpy()
    if np.linalg.matrix_rank(x) == len(REGRESSION_TERMS):
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        for term, b in zip(REGRESSION_TERMS, beta):
            assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert all(row.runs == len(design) for row in got.values())


def test_regression_without_a_unique_minimiser_is_null(spark):
    src = data_dir("sf0.001")
    d = read_table(spark, src, "deliveries")
    r = read_table(spark, src, "bench_runs").withColumn("linger_ms", F.lit(5))
    got = latency_regression_on_config(d, r).collect()
    assert all(row.coefficient is None for row in got)


def test_approximations_within_stated_bounds(spark):
    d = read_table(spark, data_dir("sf0.01"), "deliveries")
    lat = ok_latencies(d)
    exact = {r.topic: sorted(x for x in r.v) for r in lat.groupBy("topic").agg(F.collect_list("latency_ms").alias("v")).collect()}
    for row in approx_latency_quantiles(d).collect():
        vals = exact[row.topic]
        n = len(vals)
        for p, got in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            lo = vals[max(0, int(np.ceil((p - 0.01) * n)) - 1)]
            hi = vals[min(n - 1, int(np.ceil((p + 0.01) * n)) - 1)]
            assert lo <= got <= hi
    ok = ok_latencies(d, copies_once=False)
    truth = {r.run_id: r.n for r in ok.groupBy("run_id").agg(F.count_distinct("message_no").alias("n")).collect()}
    for row in approx_distinct_messages(d).collect():
        assert abs(row.distinct_estimate - truth[row.run_id]) <= 0.1 * truth[row.run_id]


def test_kafka_options():
    opts = consumer_options("b:9092", " a, ,b,a", group_id="grp", min_partitions=8,
                            extra={"fetch.max.bytes": 1024})
    assert opts["subscribe"] == "a,b" and opts["groupIdPrefix"] == "grp"
    assert opts["kafka.fetch.max.bytes"] == "1024" and opts["minPartitions"] == "8"
    prod = producer_options("b:9092", {"linger.ms": "5"})
    assert prod["kafka.acks"] == "all" and prod["kafka.retries"] == "0" and prod["kafka.linger.ms"] == "5"
    with pytest.raises(ValueError):
        consumer_options("b:9092", " , ")


def test_stored_log_round_trip_keeps_odd_topics(spark):
    # Made-up events: a topic that looks like a number, case variants, an empty and a NULL topic.
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 0, 999), 1, "007", 1.0, None),
            (2, dt.datetime(2024, 1, 2), 1, "Bench.Lat-A", 1.0, None),
            (2, dt.datetime(2024, 1, 2), 1, "bench.lat-a", 1.0, None),
            (3, dt.datetime(2024, 1, 3), 1, None, 1.0, None), (5, dt.datetime(2024, 1, 3), 1, "", 1.0, None),
            (4, None, 1, "x", 1.0, None)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, "
                                         "value double, props string")
    msgs = events_as_messages(events)
    back = publish_stored(msgs, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, msgs.collect()), key=str)
    assert back.where(F.col("topic") == "007").first().sent_ms == 1704067200000
    assert back.count() == 5


def test_stored_deliveries_equal_their_input(spark, odd):
    deliveries = read_table(spark, odd, "deliveries")
    stored = store_deliveries_by_topic_date(deliveries, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log")
    back = stored.select(*deliveries.columns)
    assert back.exceptAll(deliveries).isEmpty() and deliveries.exceptAll(back).isEmpty()


def test_read_topics_prunes_to_subscribed_topics(spark):
    from msgclock.sources.stored_log import PUBLISHED_LOG_SCHEMA, read_topics
    # Made-up events on three topics, two differing only in case.
    rows = [(i, dt.datetime(2024, 1, 1), 1, t, 1.0, None)
            for i, t in enumerate(["a", "A", "b", "a", "b"])]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, "
                                         "event_type string, value double, props string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    publish_stored(events_as_messages(events), path)
    got = read_topics(spark, path, " a, ,b", PUBLISHED_LOG_SCHEMA)
    assert sorted(r.topic for r in got.collect()) == ["a", "a", "b", "b"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "IN (a,b)" in plan


def test_kafka_records_become_messages(spark):
    from msgclock.sources.kafka import kafka_records_as_messages
    # Made-up rows in the shape of Spark's Kafka source: binary key and value.
    rows = [(b"7", b'{"message_no":7,"Time":1000}', "t", 0, 5, dt.datetime(2026, 3, 2), 0),
            (None, None, "t", 1, 6, dt.datetime(2026, 3, 2), 0)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                          "offset long, timestamp timestamp, timestampType int")
    before = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    out = kafka_records_as_messages(records).collect()
    assert [r.key for r in out] == ["7", None] and out[0].value == '{"message_no":7,"Time":1000}'
    assert all(r.received_ms >= before for r in out)
    assert list(out[0].asDict()) == [
        "topic", "partition", "offset", "key", "value", "log_time", "received_ms"]
