"""Delivery audits: loss, redelivery, gaps, reordering, delivery guarantees, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.functions.timeutil import epoch_ms
from msgclock.operators.broadcast import checked_broadcast
from msgclock.operators.deliveries import ok_latencies
from msgclock.operators.quantiles import nearest_rank_percentiles
from msgclock.operators.scan import ordered_scan
from msgclock.plans.payloads import DECODED_DELIVERIES_SQL
from msgclock.sources.tables import ARRIVAL_ORDER, POSITION, read_table

# Sequence numbers are scanned in blocks of this many consecutive numbers.
MESSAGE_NO_BLOCK = 4096


def acked_records(published: DataFrame) -> DataFrame:
    """One row per acknowledged position, from the earliest send that claims it:
    run_id, topic, partition, offset, key, value, send_ms.  Sends tied on
    send_ms are ordered by key, then value, with missing text last."""
    order = F.struct("send_ms", F.col("key").isNull(), "key", F.col("value").isNull(), "value")
    first = F.min_by(F.struct("send_ms", "key", "value"), order).alias("__first")
    return (published.where(F.col("acked"))
            .groupBy(*POSITION).agg(first)
            .select(*POSITION, "__first.key", "__first.value", "__first.send_ms"))


def lost_messages_audit(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Acknowledged records that no consumer ever received."""
    return acked_records(published).join(deliveries.select(*POSITION), POSITION, "left_anti")


def redelivery_audit(deliveries: DataFrame) -> DataFrame:
    """Positions handed to the consumer at two or more distinct times."""
    agg = deliveries.groupBy(*POSITION).agg(
        F.count_distinct("received_ms").alias("receipts"),
        F.min("received_ms").alias("first_received_ms"),
        F.max("received_ms").alias("last_received_ms"))
    return agg.where(F.col("receipts") >= 2)


def sequence_gaps(deliveries: DataFrame) -> DataFrame:
    """Per run, maximal ranges of message numbers never received between the
    smallest and largest received one."""
    nums = ok_latencies(deliveries, copies_once=False).select("run_id", "message_no").distinct()
    scanned = ordered_scan(nums, ["run_id"], ["message_no"], "message_no", MESSAGE_NO_BLOCK,
                           previous={"__prev": "message_no"})
    gaps = scanned.where(F.col("message_no") - F.col("__prev") > 1)
    return gaps.select("run_id", (F.col("__prev") + 1).alias("gap_start"),
                       (F.col("message_no") - 1).alias("gap_end"),
                       (F.col("message_no") - F.col("__prev") - 1).alias("missing"))


def reorder_audit(deliveries: DataFrame) -> DataFrame:
    """Per run, ok deliveries that arrived after a higher-numbered message had arrived."""
    ok = ok_latencies(deliveries, copies_once=False).select("run_id", *ARRIVAL_ORDER, "message_no")
    scanned = ordered_scan(ok, ["run_id"], ARRIVAL_ORDER, "received_ms", 1000,
                           prior_maxes={"__before": "message_no"})
    late = F.col("__before") > F.col("message_no")
    return scanned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ok_rows"),
        F.count(F.when(late, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, F.col("__before") - F.col("message_no"))), F.lit(0))
        .cast("long").alias("max_displacement"))


def offset_gaps_per_partition(deliveries: DataFrame) -> DataFrame:
    """Per run, topic and partition: offset range read and offsets inside it never delivered."""
    agg = deliveries.groupBy("run_id", "topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("distinct_offsets"))
    return agg.withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1
                          - F.col("distinct_offsets"))


def end_to_end_latency_join(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each delivery matched to its acknowledged send by position: broker-append and
    end-to-end latency.  Both sides are shuffled by the full position, so a
    large run spreads over partitions and offsets."""
    sends = acked_records(published).select(*POSITION, "send_ms")
    d = deliveries.select(*POSITION, "received_ms", "log_time")
    return (d.join(sends, POSITION, "inner")
            .select(*POSITION, "received_ms", "send_ms",
                    (epoch_ms("log_time") - F.col("send_ms")).alias("append_ms"),
                    (F.col("received_ms") - F.col("send_ms")).alias("end_to_end_ms")))


def ack_latency_per_run(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per run, producer-to-broker delay of acknowledged records that were delivered:
    append_ms = broker append time (log_time, whole ms) - send time of the
    earliest send claiming the position.  Records, exact nearest-rank p50 and
    p99, and the maximum."""
    sends = acked_records(published).select(*POSITION, "send_ms")
    appended = (deliveries.groupBy(*POSITION)
                .agg(F.min(epoch_ms("log_time")).alias("__log_ms")))
    both = sends.join(appended, POSITION, "inner").withColumn(
        "append_ms", F.col("__log_ms") - F.col("send_ms"))
    return nearest_rank_percentiles(both, ["run_id"], "append_ms",
                                    {"p50_append_ms": 50, "p99_append_ms": 99},
                                    rows_col="records", max_col="max_append_ms")


def send_failure_rate(published: DataFrame) -> DataFrame:
    """Per run, sends acknowledged, failed and unanswered (whole-row repeats once)."""
    sends = published.distinct()
    agg = sends.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count(F.when(F.col("acked"), 1)).alias("acked"),
        F.count(F.when(~F.col("acked"), 1)).alias("failed"),
        F.count(F.when(F.col("acked").isNull(), 1)).alias("unknown"))
    return agg.withColumn("failure_rate", F.col("failed") / F.col("sends"))


def late_arrivals_after_stop(deliveries: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Deliveries processed after their run had stopped."""
    stops = checked_broadcast(bench_runs.where(F.col("stopped_at").isNotNull())
                              .select("run_id", epoch_ms("stopped_at").alias("__stop_ms")))
    d = deliveries.select(*POSITION, "received_ms").join(stops, "run_id", "inner")
    return (d.where(F.col("received_ms") > F.col("__stop_ms"))
            .select(*POSITION, "received_ms", (F.col("received_ms") - F.col("__stop_ms")).alias("ms_after_stop")))


def exactly_once_check(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per run: acknowledged records delivered once, more than once or never, and
    delivered positions that match no acknowledged record.

    Both sides are aggregated by position and then full-outer-joined on it;
    the two aggregations already hash-partition by the join key.
    """
    records = (published.where(F.col("acked")).select(*POSITION).distinct()
               .withColumn("__record", F.lit(True)))
    delivered = deliveries.groupBy(*POSITION).agg(F.count_distinct("received_ms").alias("__receipts"))
    both = records.join(delivered, POSITION, "full_outer")
    is_record = F.coalesce(F.col("__record"), F.lit(False))
    receipts = F.coalesce(F.col("__receipts"), F.lit(0))
    agg = both.groupBy("run_id").agg(
        F.count(F.when(is_record, 1)).alias("records"),
        F.count(F.when(is_record & (receipts == 1), 1)).alias("once"),
        F.count(F.when(is_record & (receipts > 1), 1)).alias("more"),
        F.count(F.when(is_record & (receipts == 0), 1)).alias("never"),
        F.count(F.when(~is_record, 1)).alias("unexpected"))
    return agg.where(F.col("records") > 0)


def retention_overrun_reads(deliveries: DataFrame, topics: DataFrame) -> DataFrame:
    """Deliveries read after the topic's retention would already have deleted the record."""
    ret = checked_broadcast(topics.where(F.col("retention_hours").isNotNull())
                            .select("topic", (F.col("retention_hours").cast("long") * 3_600_000)
                                    .alias("__limit_ms")))
    d = deliveries.select(*POSITION, "received_ms", "log_time").join(ret, "topic", "inner")
    excess = F.col("received_ms") - epoch_ms("log_time") - F.col("__limit_ms")
    return (d.withColumn("overrun_ms", excess).where(F.col("overrun_ms") > 0)
            .select(*POSITION, "received_ms", "overrun_ms"))


# --- jobs over a folder of log tables -------------------------------------------------

def lost_messages_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lost_messages_audit(read_table(spark, source_dir, "published"),
                               read_table(spark, source_dir, "deliveries"))


def redelivery_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return redelivery_audit(read_table(spark, source_dir, "deliveries"))


def sequence_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequence_gaps(read_table(spark, source_dir, "deliveries"))


def reorder_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reorder_audit(read_table(spark, source_dir, "deliveries"))


def offset_gaps_per_partition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return offset_gaps_per_partition(read_table(spark, source_dir, "deliveries"))


def end_to_end_latency_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return end_to_end_latency_join(read_table(spark, source_dir, "published"),
                                   read_table(spark, source_dir, "deliveries"))


def ack_latency_per_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ack_latency_per_run(read_table(spark, source_dir, "published"),
                               read_table(spark, source_dir, "deliveries"))


def send_failure_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return send_failure_rate(read_table(spark, source_dir, "published"))


def late_arrivals_after_stop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals_after_stop(read_table(spark, source_dir, "deliveries"),
                                    read_table(spark, source_dir, "bench_runs"))


def exactly_once_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exactly_once_check(read_table(spark, source_dir, "published"),
                              read_table(spark, source_dir, "deliveries"))


def retention_overrun_reads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_overrun_reads(read_table(spark, source_dir, "deliveries"),
                                   read_table(spark, source_dir, "topics"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_ACKED_SQL = """
SELECT run_id, topic, "partition", "offset", f.key AS key, f.value AS value, f.send_ms AS send_ms
FROM (
  SELECT run_id, topic, "partition", "offset",
         arg_min({'key': key, 'value': value, 'send_ms': send_ms},
                 (send_ms, key IS NULL, key, value IS NULL, value)) AS f
  FROM published WHERE acked GROUP BY run_id, topic, "partition", "offset")
"""

LOST_MESSAGES_AUDIT_SQL = f"""
SELECT a.* FROM ({_ACKED_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.run_id = a.run_id AND d.topic = a.topic
                  AND d."partition" = a."partition" AND d."offset" = a."offset")
"""

REDELIVERY_AUDIT_SQL = """
SELECT run_id, topic, "partition", "offset", count(DISTINCT received_ms) AS receipts,
       min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms
FROM deliveries GROUP BY ALL HAVING count(DISTINCT received_ms) >= 2
"""

SEQUENCE_GAPS_SQL = f"""
WITH n AS (SELECT DISTINCT run_id, message_no FROM ({DECODED_DELIVERIES_SQL}) WHERE status = 'ok'),
g AS (SELECT run_id, message_no, lag(message_no) OVER (PARTITION BY run_id ORDER BY message_no) AS prev FROM n)
SELECT run_id, prev + 1 AS gap_start, message_no - 1 AS gap_end, message_no - prev - 1 AS missing
FROM g WHERE message_no - prev > 1
"""

REORDER_AUDIT_SQL = f"""
WITH o AS (
  SELECT run_id, message_no,
         max(message_no) OVER (PARTITION BY run_id ORDER BY received_ms, topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ({DECODED_DELIVERIES_SQL}) WHERE status = 'ok')
SELECT run_id, count(*) AS ok_rows, count(*) FILTER (WHERE before > message_no) AS out_of_order,
       coalesce(max(before - message_no) FILTER (WHERE before > message_no), 0) AS max_displacement
FROM o GROUP BY run_id
"""

OFFSET_GAPS_PER_PARTITION_SQL = """
SELECT run_id, topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM deliveries GROUP BY ALL
"""

END_TO_END_LATENCY_JOIN_SQL = f"""
SELECT d.run_id, d.topic, d."partition", d."offset", d.received_ms, a.send_ms,
       epoch_ms(d.log_time) - a.send_ms AS append_ms, d.received_ms - a.send_ms AS end_to_end_ms
FROM deliveries d JOIN ({_ACKED_SQL}) a
  ON d.run_id = a.run_id AND d.topic = a.topic AND d."partition" = a."partition" AND d."offset" = a."offset"
"""

ACK_LATENCY_PER_RUN_SQL = f"""
WITH a AS (
  SELECT s.run_id, min(epoch_ms(d.log_time)) - s.send_ms AS append_ms
  FROM ({_ACKED_SQL}) s JOIN deliveries d
    ON d.run_id = s.run_id AND d.topic = s.topic AND d."partition" = s."partition" AND d."offset" = s."offset"
  GROUP BY s.run_id, s.topic, s."partition", s."offset", s.send_ms),
k AS (SELECT run_id, append_ms, row_number() OVER (PARTITION BY run_id ORDER BY append_ms) AS rn,
             count(*) OVER (PARTITION BY run_id) AS n FROM a)
SELECT run_id, max(n) AS records,
       min(append_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_append_ms,
       min(append_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_append_ms,
       max(append_ms) AS max_append_ms
FROM k GROUP BY run_id
"""

SEND_FAILURE_RATE_SQL = """
SELECT run_id, count(*) AS sends, count(*) FILTER (WHERE acked) AS acked,
       count(*) FILTER (WHERE NOT acked) AS failed, count(*) FILTER (WHERE acked IS NULL) AS unknown,
       count(*) FILTER (WHERE NOT acked) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM published) GROUP BY run_id
"""

LATE_ARRIVALS_AFTER_STOP_SQL = """
SELECT d.run_id, d.topic, d."partition", d."offset", d.received_ms,
       d.received_ms - epoch_ms(r.stopped_at) AS ms_after_stop
FROM deliveries d JOIN bench_runs r ON d.run_id = r.run_id
WHERE r.stopped_at IS NOT NULL AND d.received_ms > epoch_ms(r.stopped_at)
"""

EXACTLY_ONCE_CHECK_SQL = """
WITH rec AS (SELECT DISTINCT run_id, topic, "partition", "offset" FROM published WHERE acked),
dl AS (SELECT run_id, topic, "partition", "offset", count(DISTINCT received_ms) AS receipts
       FROM deliveries GROUP BY ALL),
per_rec AS (SELECT r.run_id, coalesce(d.receipts, 0) AS receipts FROM rec r LEFT JOIN dl d
            ON r.run_id = d.run_id AND r.topic = d.topic AND r."partition" = d."partition"
               AND r."offset" = d."offset"),
unexp AS (SELECT d.run_id, count(*) AS unexpected FROM dl d
          WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE r.run_id = d.run_id AND r.topic = d.topic
                            AND r."partition" = d."partition" AND r."offset" = d."offset")
          GROUP BY d.run_id)
SELECT p.run_id, count(*) AS records, count(*) FILTER (WHERE receipts = 1) AS once,
       count(*) FILTER (WHERE receipts > 1) AS more, count(*) FILTER (WHERE receipts = 0) AS never,
       coalesce(max(u.unexpected), 0) AS unexpected
FROM per_rec p LEFT JOIN unexp u ON p.run_id = u.run_id GROUP BY p.run_id
"""

RETENTION_OVERRUN_READS_SQL = """
SELECT d.run_id, d.topic, d."partition", d."offset", d.received_ms,
       d.received_ms - epoch_ms(d.log_time) - CAST(t.retention_hours AS BIGINT) * 3600000 AS overrun_ms
FROM deliveries d JOIN topics t ON d.topic = t.topic
WHERE t.retention_hours IS NOT NULL
  AND d.received_ms - epoch_ms(d.log_time) - CAST(t.retention_hours AS BIGINT) * 3600000 > 0
"""
