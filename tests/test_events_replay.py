"""The stand-in message log built from events, and its benchmark summary."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from msgclock.plans.events_replay import events_message_log, events_replay_benchmark
from msgclock.sources.tables import read_table


def test_offsets_number_each_topic_partition_in_arrival_order(spark):
    events = read_table(spark, data_dir("sf0.01"), "events")
    got = events_message_log(events, with_offsets=True)
    w = Window.partitionBy("topic", "partition").orderBy("received_ms", "message_no")
    want = events_message_log(events).withColumn("offset", (F.row_number().over(w) - 1).cast("long"))
    assert got.count() == want.count() == 11000
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_summary_of_the_stand_in_log(spark):
    for scale, want in (("sf0.001", (1100, 36, 1000, 74552, 74)),
                        ("sf0.01", (11000, 366, 4554, 332658, 73))):
        row = events_replay_benchmark(read_table(spark, data_dir(scale), "events")).collect()
        assert [tuple(r) for r in row] == [want]


def test_empty_events_give_one_row_with_a_null_mean(spark):
    events = read_table(spark, data_dir("sf0.001"), "events").limit(0)
    assert [tuple(r) for r in events_replay_benchmark(events).collect()] == [(0, 0, 0, 0, None)]
