"""Publishing: stamp rows as messages and store them as a log by topic (and date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgclock.operators.broadcast import checked_broadcast
from msgclock.operators.scan import ordered_scan
from msgclock.session import scratch_path
from msgclock.sources.stored_log import (PUBLISHED_LOG_SCHEMA, encode, events_as_messages, publish_stored, read_log,
                                         stamp, store_deliveries_by_topic_date, write_log_by)
from msgclock.sources.tables import read_table


REPLAY_START_MS = 1_775_001_600_000  # 2026-04-01, midnight UTC


def stamp_and_publish(events: DataFrame, path: str) -> DataFrame:
    """Stamp each timed event as a keyed JSON message, write the log partitioned by
    topic, and return the log as read back."""
    return publish_stored(events_as_messages(events), path)


def replay_recorded_load(published: DataFrame, path: str, start_ms: int = REPLAY_START_MS) -> DataFrame:
    """Turn recorded sends into a fresh load of the same pace, to repeat a benchmark.

    Each run's sends, acknowledged or not, are numbered from 0 in the order of time and topic
    and stamped as if the run began at ``start_ms``; whole-row repeats count once.  The load is
    written as a log partitioned by topic and returned as read back.
    """
    sends = published.distinct().select("run_id", "topic", "send_ms")
    begun = checked_broadcast(published.groupBy("run_id").agg(F.min("send_ms").alias("begun_ms"))
                              .withColumnRenamed("run_id", "begun_run"))
    numbered = ordered_scan(sends, ["run_id"], ["send_ms", "topic"], "send_ms", 1000, row_number="place")
    load = numbered.join(begun, F.col("run_id").eqNullSafe(F.col("begun_run"))).select(
        "run_id", "topic", (F.col("place") - 1).alias("seq"),
        (F.col("send_ms") - F.col("begun_ms") + F.lit(start_ms)).alias("due_ms"))
    schema = T.StructType([T.StructField("run_id", T.LongType()), *PUBLISHED_LOG_SCHEMA.fields])
    write_log_by(encode(stamp(load, "seq", "due_ms")).select(*schema.fieldNames()), path, ["topic"])
    return read_log(published.sparkSession, path, schema).select(
        "run_id", "topic", "message_no", "sent_ms", "key", "value")


def stored_log_by_topic_date(deliveries: DataFrame, path: str) -> DataFrame:
    """Write the delivery log partitioned by topic and UTC date of broker time, and
    report the rows in each partition folder (counted from the store)."""
    stored = store_deliveries_by_topic_date(deliveries, path)
    return stored.groupBy("topic", "log_date").agg(F.count(F.lit(1)).alias("rows"))


def stamp_and_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stamp_and_publish(read_table(spark, source_dir, "events"), scratch_path(spark, "published-log"))


def replay_recorded_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_recorded_load(read_table(spark, source_dir, "published"), scratch_path(spark, "replayed-load"))


def stored_log_by_topic_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_log_by_topic_date(read_table(spark, source_dir, "deliveries"),
                                    scratch_path(spark, "delivery-log"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

STAMP_AND_PUBLISH_SQL = """
SELECT event_type AS topic, CAST(event_id AS VARCHAR) AS key,
       '{"message_no":' || event_id || ',"Time":' || (epoch_us(ts) // 1000) || '}' AS value,
       event_id AS message_no, epoch_us(ts) // 1000 AS sent_ms
FROM events WHERE ts IS NOT NULL
"""

REPLAY_RECORDED_LOAD_SQL = f"""
SELECT run_id, topic, message_no, sent_ms, CAST(message_no AS VARCHAR) AS key,
       '{{"message_no":' || message_no || ',"Time":' || sent_ms || '}}' AS value
FROM (SELECT run_id, topic, row_number() OVER (PARTITION BY run_id ORDER BY send_ms, topic) - 1 AS message_no,
             {REPLAY_START_MS} + send_ms - min(send_ms) OVER (PARTITION BY run_id) AS sent_ms
      FROM (SELECT DISTINCT * FROM published))
"""

STORED_LOG_BY_TOPIC_DATE_SQL = """
SELECT topic, CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS rows
FROM deliveries GROUP BY ALL
"""
