"""Streaming jobs over a folder of log tables.

Each job replays its input table through a checkpointed streaming query --
written as time slices, read with a rate limit so the query runs in several
micro-batches, and stopped and restarted part-way from the same checkpoint --
and returns the final content of its sink as a DataFrame.  Sources, sinks
and checkpoints live below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgclock.operators.broadcast import checked_broadcast
from msgclock.plans.benchmark import (SPARK_LATENCY_BENCHMARK_SQL, assemble_summaries, flink_runs,
                                      spark_latency_benchmark)
from msgclock.plans.payloads import DECODE_PAYLOAD_SQL_TEMPLATE, DECODED_DELIVERIES_SQL
from msgclock.plans.report import FLINK_LATENCY_ECHO_SQL
from msgclock.session import scratch_path
from msgclock.sources.subscriptions import read_subscribed, subscription_filter
from msgclock.sources.tables import DELIVERIES_SCHEMA, POSITION, read_table
from msgclock.streaming.measure import (COUNT_SCHEMA, FIRST_RECEIPT_SCHEMA, WINDOW_POSITION_SCHEMA,
                                        echo_writer, first_receipts_writer, latest_latency_table,
                                        measure_stream, merge_batch_latest, multi_sink_batch,
                                        publish_delivery_join, read_echo_rows, read_running_sample,
                                        read_summed_counts, read_tap_metrics, read_windowed_throughput,
                                        running_count_writer, running_sample_writer, store_batch_counts, store_batch_slots,
                                        tap_batch, watermarked_window_counts,
                                        windowed_positions_writer, with_restarts)
from msgclock.streaming.outages import outage_table, outage_writer, read_outages
from msgclock.streaming.replay import (SLICE_COL, read_sliced_stream, read_slices, replay_in_phases,
                                       run_on_trigger_until_caught_up, run_until_caught_up,
                                       slice_of_bounded_size, state_for, stretches_of_slices, write_time_slices)
from msgclock.streaming.sinks import KeyedUpsertLog, read_batches

DEFAULT_TOPIC = "bench.lat-a"


class _Workspace:
    """Source, sink and checkpoint folders of one streaming job run."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = scratch_path(spark, name)
        self.source = f"{self.root}/source"
        self.sink = f"{self.root}/sink"
        self.checkpoint = f"{self.root}/checkpoint"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _replay_deliveries(spark: SparkSession, source_dir: str, ws: _Workspace, build) -> None:
    """Replay the delivery table through ``build(stream)`` (which returns a writer)
    in several runs from one checkpoint."""
    deliveries = read_table(spark, source_dir, "deliveries")

    def start():
        return build(read_sliced_stream(spark, ws.source, "deliveries", None))

    replay_in_phases(deliveries, ws.source, start)


def flink_latency_echo_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Echo the raw values of Flink runs' deliveries to a text sink and record each
    one's live latency line, checkpointed every second and restarted from the
    checkpoint after a failure (up to 4 times, 10 s apart); return the echoed rows
    with the per-run failure flag."""
    ws = _Workspace(spark, "echo")
    text, rows = ws.path("echo-text"), ws.path("echo-rows")
    runs = checked_broadcast(flink_runs(read_table(spark, source_dir, "bench_runs")).select("run_id"))
    deliveries = read_table(spark, source_dir, "deliveries").join(runs, "run_id", "left_semi")

    def start():
        return echo_writer(read_sliced_stream(spark, ws.source, "deliveries"), text, rows, ws.checkpoint)

    write_time_slices(deliveries, ws.source)
    with_restarts(lambda: run_on_trigger_until_caught_up(start()))
    return read_echo_rows(spark, rows)


def checkpointed_latency_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode deliveries as a stream and append per-record latency to a parquet table."""
    ws = _Workspace(spark, "latency-stream")
    _replay_deliveries(spark, source_dir, ws,
                       lambda s: measure_stream(s, ws.sink, ws.checkpoint, trigger_seconds=None))
    return spark.read.parquet(ws.sink)


def running_count_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A running count of messages per run kept in checkpointed streaming state."""
    ws = _Workspace(spark, "running-count")
    table = KeyedUpsertLog(ws.sink, ["run_id"], COUNT_SCHEMA)
    _replay_deliveries(spark, source_dir, ws, lambda s: running_count_writer(s, table, ws.checkpoint))
    return table.read(spark)


def running_sample_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's first-4,999-arrivals latency sample, kept across batches and restarts."""
    ws = _Workspace(spark, "running-sample")
    _replay_deliveries(spark, source_dir, ws, lambda s: running_sample_writer(s, ws.sink, ws.checkpoint))
    return read_running_sample(spark, ws.sink)


def replay_equals_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the delivery log as a stream in time slices and build the per-run
    benchmark summary from the stream's stored state."""
    ws = _Workspace(spark, "replay")
    runs = read_table(spark, source_dir, "bench_runs")
    counts_path, slots_path = ws.path("counts"), ws.path("slots")

    subs = subscription_filter(runs)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        msgs = read_subscribed(df, subscriptions=subs).persist()
        try:
            store_batch_counts(msgs, counts_path, batch_id)
            store_batch_slots(msgs, slots_path, batch_id)
        finally:
            msgs.unpersist()

    _replay_deliveries(spark, source_dir, ws, lambda s: (
        s.writeStream.option("checkpointLocation", ws.checkpoint).foreachBatch(per_batch)))
    return assemble_summaries(runs, read_summed_counts(spark, counts_path),
                              read_running_sample(spark, slots_path))


def dedup_redeliveries_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's first receipt, with redelivered copies dropped."""
    ws = _Workspace(spark, "dedup")
    # The state already holds the first receipt so far, so the latest batch's row wins.
    table = KeyedUpsertLog(ws.sink, ["run_id", "topic", "partition", "offset"], FIRST_RECEIPT_SCHEMA)
    _replay_deliveries(spark, source_dir, ws, lambda s: first_receipts_writer(s, table, ws.checkpoint))
    return table.read(spark)


def windowed_throughput_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries and distinct records per topic and minute of broker time."""
    ws = _Workspace(spark, "windowed-throughput")
    table = KeyedUpsertLog(ws.sink, ["topic", "window_start", "run_id", "partition", "offset"],
                           WINDOW_POSITION_SCHEMA)
    _replay_deliveries(spark, source_dir, ws, lambda s: windowed_positions_writer(s, table, ws.checkpoint))
    return read_windowed_throughput(spark, table)


def late_rows_dropped_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed counts per topic and minute of broker time with a 10-minute watermark;
    rows behind the watermark are dropped (finalised windows only)."""
    ws = _Workspace(spark, "watermarked-windows")
    _replay_deliveries(spark, source_dir, ws, lambda s: (
        watermarked_window_counts(s).writeStream.format("parquet").outputMode("append")
        .option("path", ws.sink).option("checkpointLocation", ws.checkpoint)))
    return spark.read.parquet(ws.sink)


def stream_publish_delivery_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the send and delivery logs, each read as a stream, by record position
    within one hour of sending."""
    ws = _Workspace(spark, "publish-join")
    # only the columns that the join reads are stored
    logs = [(read_table(spark, source_dir, "published").select(*POSITION, "acked", "send_ms"), "published", "send_ms"),
            (read_table(spark, source_dir, "deliveries").select(*POSITION, "received_ms"), "deliveries", "received_ms")]
    slice_ms = slice_of_bounded_size([(log, clock) for log, _, clock in logs])
    for log, name, clock in logs:
        write_time_slices(log, ws.path(f"{name}-log"), clock, slice_ms)
    stored = {name: read_slices(spark, ws.path(f"{name}-log"), name) for _, name, _ in logs}
    # Both logs arrive a stretch of time after the other; the query stops after each
    # and resumes from its checkpoint, with the rows that still wait for a partner.
    for first, last, rows in stretches_of_slices(stored.values()):
        for name, df in stored.items():
            (df.where(F.col(SLICE_COL).between(first, last))
             .write.mode("append").partitionBy(SLICE_COL).parquet(ws.path(name)))
        joined = publish_delivery_join(*[read_sliced_stream(spark, ws.path(name), name, None) for name in stored])
        with state_for(spark, rows):
            run_until_caught_up(joined.writeStream.format("parquet").outputMode("append")
                                .option("path", ws.sink).option("checkpointLocation", ws.checkpoint))
    return spark.read.parquet(ws.sink)


def upsert_latency_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each micro-batch's latest latency per message into a keyed table."""
    ws = _Workspace(spark, "latest-latency")
    table = latest_latency_table(ws.sink)
    _replay_deliveries(spark, source_dir, ws, lambda s: (
        s.writeStream.option("checkpointLocation", ws.checkpoint)
        .foreachBatch(lambda df, bid: merge_batch_latest(df, table, bid))))
    return table.read(spark).select("run_id", "message_no", "latency_ms", "last_received_ms")


def send_outage_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broker outages per topic, followed over the send log read as a stream."""
    ws = _Workspace(spark, "outages")
    table = outage_table(ws.sink)
    replay_in_phases(read_table(spark, source_dir, "published"), ws.source,
                     lambda: outage_writer(read_sliced_stream(spark, ws.source, "published", None), table, ws.checkpoint),
                     "send_ms")
    return read_outages(spark, table)


SUMMARY_TABLE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("message_count", T.LongType()),
    T.StructField("throughput_per_s", T.LongType()), T.StructField("sample_size", T.LongType()),
    T.StructField("total_latency_ms", T.LongType()), T.StructField("avg_latency_ms", T.LongType()),
    T.StructField("measured_rows", T.LongType())])


def run_summaries_table(path: str) -> KeyedUpsertLog:
    """The results table of run summaries: one row per run, the latest merge wins."""
    return KeyedUpsertLog(path, ["run_id"], SUMMARY_TABLE_SCHEMA)


def merge_run_summaries(table: KeyedUpsertLog, deliveries: DataFrame, bench_runs: DataFrame,
                        version: int) -> None:
    """Measure every run on ``deliveries`` and merge the summaries as ``version``."""
    rows = deliveries.count()
    summary = spark_latency_benchmark(deliveries, bench_runs).withColumn(
        "measured_rows", F.lit(rows).cast("long"))
    table.merge(summary, version)


def multi_sink_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each micro-batch to the text archive, the latency table and per-run
    counts from one read; return the per-run counts."""
    ws = _Workspace(spark, "multi-sink")
    runs = read_table(spark, source_dir, "bench_runs")
    archive, lat, counts = ws.path("archive"), ws.path("latency"), ws.path("counts")
    _replay_deliveries(spark, source_dir, ws, lambda s: (
        s.writeStream.option("checkpointLocation", ws.checkpoint)
        .foreachBatch(lambda df, bid: multi_sink_batch(df, bid, runs, archive, lat, counts))))
    return read_summed_counts(spark, counts)


def read_value_stream_job(spark: SparkSession, source_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The raw payload text of one topic as a value-only stream (run_id kept)."""
    ws = _Workspace(spark, "value-stream")
    _replay_deliveries(spark, source_dir, ws, lambda s: (
        s.where(F.col("topic") == topic).select("run_id", "value")
        .writeStream.format("parquet").outputMode("append")
        .option("path", ws.sink).option("checkpointLocation", ws.checkpoint)))
    return spark.read.parquet(ws.sink)


def tap_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass deliveries through unchanged while counting and measuring them per run."""
    ws = _Workspace(spark, "tap")
    main, metrics = ws.path("main"), ws.path("metrics")
    _replay_deliveries(spark, source_dir, ws, lambda s: (
        s.writeStream.option("checkpointLocation", ws.checkpoint)
        .foreachBatch(lambda df, bid: tap_batch(df, bid, main, metrics))))
    return read_tap_metrics(spark, metrics)


def tap_main_output(spark: SparkSession, path: str) -> DataFrame:
    """The pass-through rows written by a tap job."""
    return read_batches(spark, path, DELIVERIES_SCHEMA).drop("batch_id")


# --- reference SQL (DuckDB) -------------------------------------------------------------

CHECKPOINTED_LATENCY_STREAM_SQL = f"""
SELECT run_id, topic, "partition", "offset", received_ms, message_no, sent_ms, status,
       received_ms - sent_ms AS latency_ms
FROM ({DECODED_DELIVERIES_SQL})
"""

RUNNING_COUNT_STREAM_SQL = """
SELECT run_id, count(*) AS message_count FROM deliveries GROUP BY run_id
"""

RUNNING_SAMPLE_STREAM_SQL = f"""
WITH slots AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                                 ORDER BY received_ms, topic, "partition", "offset") AS arrival
    FROM deliveries) WHERE arrival <= 4999
)
SELECT run_id, message_no, arg_max(received_ms - sent_ms, arrival) AS latency_ms
FROM ({DECODE_PAYLOAD_SQL_TEMPLATE.replace("{source}", "slots")})
WHERE status = 'ok' GROUP BY run_id, message_no
"""

REPLAY_EQUALS_BATCH_SQL = SPARK_LATENCY_BENCHMARK_SQL

FLINK_LATENCY_ECHO_SQL = FLINK_LATENCY_ECHO_SQL

DEDUP_REDELIVERIES_STREAM_SQL = """
SELECT run_id, topic, "partition", "offset", f.key AS key, f.value AS value, f.log_time AS log_time,
       f.received_ms AS received_ms
FROM (
  SELECT run_id, topic, "partition", "offset",
         arg_min({'key': key, 'value': value, 'log_time': log_time, 'received_ms': received_ms},
                 (received_ms, value IS NULL, value, key IS NULL, key, log_time)) AS f
  FROM deliveries GROUP BY run_id, topic, "partition", "offset")
"""

WINDOWED_THROUGHPUT_STREAM_SQL = """
SELECT topic, make_timestamp((epoch_ms(log_time) - ((epoch_ms(log_time) % 60000) + 60000) % 60000) * 1000)
         AS window_start,
       count(*) AS deliveries, count(DISTINCT (run_id, "partition", "offset")) AS records
FROM deliveries GROUP BY ALL
"""

STREAM_PUBLISH_DELIVERY_JOIN_SQL = """
WITH p AS (SELECT DISTINCT run_id, topic, "partition", "offset", send_ms FROM published WHERE acked)
SELECT d.run_id, d.topic, d."partition", d."offset", p.send_ms, d.received_ms,
       d.received_ms - p.send_ms AS latency_ms
FROM deliveries d JOIN p ON d.run_id = p.run_id AND d.topic = p.topic
  AND d."partition" = p."partition" AND d."offset" = p."offset"
WHERE d.received_ms - p.send_ms BETWEEN 0 AND 3600000
"""

SEND_OUTAGE_EPISODES_SQL = """
WITH failed AS (SELECT DISTINCT * FROM published WHERE NOT acked),
marked AS (SELECT *, coalesce(send_ms - lag(send_ms) OVER (PARTITION BY topic ORDER BY send_ms) > 10000, true) AS starts FROM failed),
numbered AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY topic ORDER BY send_ms) AS outage FROM marked),
errors AS (SELECT topic, outage, error, count(*) AS n FROM numbered WHERE error IS NOT NULL GROUP BY ALL),
main AS (SELECT DISTINCT ON (topic, outage) topic, outage, error FROM errors ORDER BY topic, outage, n DESC, error)
SELECT o.topic, min(send_ms) AS outage_start_ms, max(send_ms) AS outage_end_ms, count(*) AS failed_sends,
       count(DISTINCT run_id) AS runs, any_value(main.error) AS main_error
FROM numbered o LEFT JOIN main ON o.topic = main.topic AND o.outage = main.outage
GROUP BY o.topic, o.outage
"""

UPSERT_LATENCY_SAMPLE_SQL = f"""
SELECT run_id, message_no,
       arg_max(received_ms - sent_ms, (received_ms, topic, "partition", "offset")) AS latency_ms,
       max(received_ms) AS last_received_ms
FROM ({DECODED_DELIVERIES_SQL}) WHERE status = 'ok' GROUP BY run_id, message_no
"""

MULTI_SINK_BATCHES_SQL = RUNNING_COUNT_STREAM_SQL

READ_VALUE_STREAM_SQL = f"""
SELECT run_id, value FROM deliveries WHERE topic = '{DEFAULT_TOPIC}'
"""

TAP_METRICS_SQL = f"""
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE status = 'ok') AS ok_rows,
       CAST(coalesce(sum(received_ms - sent_ms), 0) AS BIGINT) AS sum_latency_ms
FROM ({DECODED_DELIVERIES_SQL}) GROUP BY run_id
"""
