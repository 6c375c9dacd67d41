"""Declared schemas of the benchmark log tables and their readers.

The schemas are applied on read, so a stream over a folder of log files needs
no inference and a batch read fails early when a file does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPICS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("replication", T.IntegerType()),
    T.StructField("retention_hours", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

BENCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("engine", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topics", T.StringType()),
    T.StructField("threads_per_topic", T.IntegerType()),
    T.StructField("batch_interval_ms", T.IntegerType()),
    T.StructField("checkpoint_interval_ms", T.IntegerType()),
    T.StructField("duration_s", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("stopped_at", T.TimestampType()),
    T.StructField("restart_of", T.LongType()),
    T.StructField("acks", T.StringType()),
    T.StructField("retries", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("linger_ms", T.IntegerType()),
    T.StructField("buffer_memory", T.LongType()),
    T.StructField("note", T.StringType()),
])

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("send_ms", T.LongType()),
    T.StructField("acked", T.BooleanType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("error", T.StringType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("received_ms", T.LongType()),
])

OFFSET_COMMITS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ms", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

SCHEMAS = {
    "topics": TOPICS_SCHEMA,
    "bench_runs": BENCH_RUNS_SCHEMA,
    "published": PUBLISHED_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
}

# The columns that identify one delivered record; rows equal in all five are
# copies of one delivery written twice by a sink.
DELIVERY_COPY_KEY = ["run_id", "topic", "partition", "offset", "received_ms"]
# A record's position in the log: one per run, topic, partition and offset.
POSITION = ["run_id", "topic", "partition", "offset"]
# Arrival order of the deliveries within one run.
ARRIVAL_ORDER = ["received_ms", "topic", "partition", "offset"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one log table (``deliveries``, ``bench_runs``, ...) from a folder.

    Parquet gives column pruning and filter pushdown, so callers select only
    what they use.  Known tables are read with their declared schema.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of log parquet as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
