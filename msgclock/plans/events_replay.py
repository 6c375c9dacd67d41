"""A stand-in message log built from an ``events`` table, and its benchmark.

Each event becomes one message of a single 30-second run: a day of event time
is compressed into one second of send time, the event's ``value`` is the
delivery delay in milliseconds, and every tenth message is delivered a second
time 250 ms later so that last-write-wins is exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.functions.payload import encode_key, encode_payload
from msgclock.functions.timeutil import epoch_micros
from msgclock.operators.samples import (DEFAULT_SAMPLE_SLOTS, arrival_histogram, integer_throughput,
                                        latency_sample, truncating_div)
from msgclock.operators.scan import ordered_scan
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

# Send-time origin: 2024-01-01 00:00:00 UTC in epoch milliseconds; events start that day.
STANDIN_EPOCH_MS = 1_704_067_200_000
# A day of event time (86,400,000,000 microseconds) becomes one second of send
# time, so elapsed microseconds are divided by this factor to give milliseconds.
MICROS_PER_STANDIN_MS = 86_400_000
STANDIN_PARTITIONS = 4
STANDIN_REDELIVERY_EVERY = 10
STANDIN_REDELIVERY_DELAY_MS = 250
STANDIN_RUN_SECONDS = 30


def events_message_log(events: DataFrame, with_offsets: bool = False) -> DataFrame:
    """The stand-in delivery log: topic, partition, [offset,] key, value,
    received_ms, message_no, sent_ms.

    Events lacking ``ts``, ``value``, ``user_id`` or ``event_type`` are skipped.
    Offsets number deliveries per (topic, partition) in (received_ms,
    message_no) order, by an ordered scan over one-second buckets so no
    topic partition is numbered in a single task.  The benchmark does not
    need them: within equal (received_ms, topic, partition) the offset
    order equals message_no order, so it orders by message_no instead.
    """
    micros = epoch_micros(events, "ts") - F.lit(STANDIN_EPOCH_MS * 1000)
    sent = (events
            .where(F.col("ts").isNotNull() & F.col("value").isNotNull()
                   & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
            .select(F.col("event_id").cast("long").alias("message_no"),
                    F.col("event_type").alias("topic"),
                    (F.col("user_id") % STANDIN_PARTITIONS).cast("int").alias("partition"),
                    (F.lit(STANDIN_EPOCH_MS)
                     + (micros - micros % MICROS_PER_STANDIN_MS) / MICROS_PER_STANDIN_MS)
                    .cast("long").alias("sent_ms"),
                    F.floor("value").cast("long").alias("delay_ms")))
    first = sent.withColumn("received_ms", F.col("sent_ms") + F.col("delay_ms"))
    again = (sent.where(F.col("message_no") % STANDIN_REDELIVERY_EVERY == 0)
             .withColumn("received_ms", F.col("sent_ms") + F.col("delay_ms")
                         + F.lit(STANDIN_REDELIVERY_DELAY_MS)))
    log = (first.unionByName(again)
           .select("topic", "partition",
                   encode_key("message_no").alias("key"),
                   encode_payload("message_no", "sent_ms").alias("value"),
                   "received_ms", "message_no", "sent_ms"))
    if with_offsets:
        numbered = ordered_scan(log, ["topic", "partition"], ["received_ms", "message_no"],
                                "received_ms", 1000, row_number="__n")
        log = numbered.withColumn("offset", F.col("__n") - 1).drop("__n")
    return log


def events_replay_benchmark(events: DataFrame, n: int = DEFAULT_SAMPLE_SLOTS) -> DataFrame:
    """Count, throughput, sample size, total and mean latency of the stand-in run.

    Always one row: an empty log gives a count of 0 and a NULL mean.  The
    count and the sample are folded into one global aggregate over their
    union, so no join is needed to put them side by side.
    """
    log = events_message_log(events).withColumn("run_id", F.lit(0).cast("long"))
    order = ["received_ms", "topic", "partition", "message_no"]
    histogram = cut_lineage(arrival_histogram(log))
    sample = latency_sample(log.select("run_id", *order, "value"), n, ["run_id"], order,
                            histogram=histogram)
    both = (histogram.select(F.col("__rows").alias("__msg"), F.lit(None).cast("long").alias("latency_ms"))
            .unionByName(sample.select(F.lit(0).cast("long").alias("__msg"), "latency_ms")))
    totals = both.agg(F.sum("__msg").cast("long").alias("message_count"),
                      F.count("latency_ms").alias("sample_size"),
                      F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("long").alias("total_latency_ms"))
    return totals.select(
        F.coalesce("message_count", F.lit(0)).alias("message_count"),
        integer_throughput(F.coalesce("message_count", F.lit(0)), F.lit(STANDIN_RUN_SECONDS))
        .alias("throughput_per_s"),
        F.col("sample_size").cast("long"),
        "total_latency_ms",
        truncating_div(F.col("total_latency_ms"), F.col("sample_size")).alias("avg_latency_ms"))


def events_replay_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_replay_benchmark(read_table(spark, source_dir, "events"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

EVENTS_REPLAY_BENCHMARK_SQL = """
WITH sent AS (
  SELECT event_id AS message_no, event_type AS topic, CAST(user_id % 4 AS INTEGER) AS "partition",
         1704067200000 + (epoch_us(ts) - 1704067200000000) // 86400000 AS sent_ms,
         CAST(floor(value) AS BIGINT) AS delay_ms
  FROM events
  WHERE ts IS NOT NULL AND value IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
), delivered AS (
  SELECT *, sent_ms + delay_ms AS received_ms FROM sent
  UNION ALL
  SELECT *, sent_ms + delay_ms + 250 FROM sent WHERE message_no % 10 = 0
), log AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY received_ms, message_no) - 1 AS "offset"
  FROM delivered
), arrivals AS (
  SELECT *, row_number() OVER (ORDER BY received_ms, topic, "partition", "offset") AS arrival FROM log
), latest AS (
  SELECT arg_max(received_ms - sent_ms, arrival) AS latency_ms
  FROM arrivals WHERE arrival <= 4999 GROUP BY message_no
)
SELECT (SELECT count(*) FROM log) AS message_count,
       (SELECT count(*) // 30 FROM log) AS throughput_per_s,
       count(*) AS sample_size,
       CAST(coalesce(sum(latency_ms), 0) AS BIGINT) AS total_latency_ms,
       CAST(sum(latency_ms) // count(*) AS BIGINT) AS avg_latency_ms
FROM latest
"""
