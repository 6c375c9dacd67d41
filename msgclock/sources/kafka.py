"""Kafka as a source and sink of benchmark messages.

Reading subscribes to comma-separated topics (the consumer's subscription);
writing sends keyed records.  Both need Spark's Kafka connector
(``spark-sql-kafka-0-10``) on the classpath; the option builders are plain
functions so they can be checked without a broker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgclock.functions.timeutil import received_clock

# Producer settings of the benchmark: wait for all replicas, never retry,
# 16 KiB batches, 1 ms linger, 32 MiB buffer.
BENCHMARK_PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "0",
    "batch.size": "16384",
    "linger.ms": "1",
    "buffer.memory": "33554432",
}


def consumer_options(bootstrap_servers: str, topics: str | Sequence[str], group_id: str | None = None,
                     starting_offsets: str = "latest", min_partitions: int | None = None,
                     max_offsets_per_trigger: int | None = None,
                     extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka read subscribed to ``topics`` (a list or comma-separated text).

    Names are trimmed and empty names dropped; ``group_id`` becomes the
    consumer group prefix; ``extra`` settings are passed to the Kafka client.
    """
    if isinstance(topics, str):
        topics = topics.split(",")
    names = [t.strip() for t in topics if t.strip()]
    if not names:
        raise ValueError("no topic to subscribe to")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(dict.fromkeys(names)),
            "startingOffsets": starting_offsets}
    if group_id:
        opts["groupIdPrefix"] = group_id
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    for k, v in (extra or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
    return opts


def producer_options(bootstrap_servers: str, settings: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka write with the benchmark's producer settings (overridable)."""
    merged = dict(BENCHMARK_PRODUCER_SETTINGS)
    merged.update(settings or {})
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    for k, v in merged.items():
        opts[f"kafka.{k}"] = str(v)
    return opts


def kafka_records_as_messages(records: DataFrame, clock: str = "row") -> DataFrame:
    """Kafka rows (binary key/value) as messages: topic, partition, offset, key,
    value, log_time, received_ms (the consumer clock when processed)."""
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("log_time"),
        received_clock(clock).alias("received_ms"))


def read_messages(spark: SparkSession, options: Mapping[str, str], stream: bool = True,
                  clock: str = "row") -> DataFrame:
    """Subscribe to Kafka topics and return the keyed message frame."""
    reader = spark.readStream if stream else spark.read
    return kafka_records_as_messages(reader.format("kafka").options(**options).load(), clock)


def read_values(spark: SparkSession, options: Mapping[str, str], stream: bool = True) -> DataFrame:
    """The raw payload text of the subscribed topic(s), keys dropped."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load().select(F.col("value").cast("string"))


def publish(df: DataFrame, options: Mapping[str, str], topic: str | None = None,
            checkpoint: str | None = None) -> StreamingQuery | None:
    """Send ``key``/``value`` rows (and ``topic`` unless given) to Kafka.

    A batch DataFrame is written at once; a streaming one starts a query
    that needs a ``checkpoint`` folder.  Delivery is at least once.
    """
    cols = [F.col("key").cast("string"), F.col("value").cast("string")]
    if topic is None:
        cols.append(F.col("topic"))
    out = df.select(*cols)
    opts = dict(options)
    if topic is not None:
        opts["topic"] = topic
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint folder")
        return (out.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").options(**opts).save()
    return None
