"""Larger logs get more tasks, not larger ones, also beyond the session's shuffle partitions."""

from __future__ import annotations

from msgclock.operators import topn
from msgclock.operators.samples import first_arrivals
from msgclock.plans import consumers
from msgclock.sources.tables import DELIVERIES_SCHEMA, PUBLISHED_SCHEMA

RUNS, EACH = 20, 6


def received(spark):
    return spark.createDataFrame([(run, "a", 0, i, str(i), "{}", None, 1000 * i + 7) for run in range(RUNS) for i in range(EACH)],
                                 DELIVERIES_SCHEMA)


def test_first_arrivals_of_many_runs(spark, monkeypatch):
    monkeypatch.setattr(topn, "ROWS_PER_TASK", 5)
    first = first_arrivals(received(spark), 5)
    assert first.rdd.getNumPartitions() == RUNS
    assert first.count() == RUNS * 5


def test_backlog_of_many_records(spark, monkeypatch, capsys):
    monkeypatch.setattr(consumers, "ROWS_PER_TASK", 10)
    sent = spark.createDataFrame([(run, "a", str(i), "{}", 1000 * i, True, 0, i, None) for run in range(RUNS) for i in range(EACH)],
                                 PUBLISHED_SCHEMA)
    backlog = consumers.consumer_backlog(sent, received(spark))
    backlog.explain()
    assert f", {2 * RUNS * EACH // 10}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {tuple(row)[1:] for row in backlog.collect()} == {(EACH, 1, 0, 1000 * (EACH - 1), 1, 7)}
