"""Stored message logs: parquet folders partitioned by topic (and date).

A stored log is the durable stand-in for a broker topic: it can be read as
a table or replayed as a stream.  Topics and dates are stored in the data
as well, so every topic name reads back exactly as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgclock.functions.timeutil import received_clock
from msgclock.functions.payload import encode_key, encode_payload
from msgclock.functions.timeutil import epoch_micros, utc_date
from msgclock.sources.tables import DELIVERIES_SCHEMA

PUBLISHED_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("message_no", T.LongType()),
    T.StructField("sent_ms", T.LongType()),
    T.StructField("topic", T.StringType()),
])

# What the names of partition folders begin with.
FOLDER = "by_"


def stamp(df: DataFrame, seq: str, sent_ms: str | None = None) -> DataFrame:
    """Number and time-stamp the rows of any table or stream as messages.

    ``seq`` is a column the caller supplies (a global row number would move
    every row into one partition); ``sent_ms`` defaults to the clock when
    each row is processed.
    """
    sent = F.col(sent_ms) if sent_ms else received_clock("row")
    return df.withColumns({"message_no": F.col(seq).cast("long"), "sent_ms": sent.cast("long")})


def encode(stamped: DataFrame) -> DataFrame:
    """Add the record ``key`` and JSON ``value`` of stamped rows."""
    return stamped.withColumns({"key": encode_key("message_no"),
                                "value": encode_payload("message_no", "sent_ms")})


def events_as_messages(events: DataFrame) -> DataFrame:
    """Each event with a time as a message: topic = event_type, message_no =
    event_id, sent_ms = whole epoch milliseconds of ``ts`` read as UTC."""
    micros = epoch_micros(events, "ts")
    ms = ((micros - micros % 1000) / 1000).cast("long")
    rows = events.where(F.col("ts").isNotNull()).select(
        F.col("event_type").alias("topic"), F.col("event_id").alias("seq"), ms.alias("__sent"))
    msgs = encode(stamp(rows, "seq", "__sent"))
    return msgs.select("topic", "key", "value", "message_no", "sent_ms")


def write_log_by(df: DataFrame, path: str, partition_cols: Sequence[str],
                 mode: str = "overwrite") -> None:
    """Write a log as parquet in folders by ``partition_cols``.

    The folders are named by copies of these columns (``by_topic=...``): a folder
    name can't tell an empty text from NULL, so the values stay in the data.  Rows
    are regrouped first, so that the number of files follows the size of a folder.
    """
    copies = {f"{FOLDER}{c}": F.col(c) for c in partition_cols}
    (df.withColumns(copies).hint("rebalance", *copies).write.mode(mode)
     .partitionBy(*copies).parquet(path))


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored log back with its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_topics(spark: SparkSession, path: str, topics: str | Sequence[str], schema: T.StructType,
                stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics of a stored log partitioned by ``topic``: a comma-separated
    list or a sequence of names, trimmed, empty names dropped, compared exactly.

    The topic filter prunes partition folders, so only the subscribed topics
    are listed and read; with ``stream`` the log is read as a stream.
    """
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    names = list(dict.fromkeys(t.strip() for t in names if t and t.strip()))
    if not names:
        raise ValueError("no topic to subscribe to")
    folder = f"{FOLDER}topic"
    with_folder = T.StructType([*schema.fields, T.StructField(folder, T.StringType())])
    if stream:
        reader = spark.readStream.schema(with_folder)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path)
    else:
        df = read_log(spark, path, with_folder)
    return df.where(F.col(folder).isin(names)).drop(folder)


def publish_stored(msgs: DataFrame, path: str) -> DataFrame:
    """Write messages as a stored log partitioned by topic and return it as read back."""
    write_log_by(msgs.select("key", "value", "message_no", "sent_ms", "topic"), path, ["topic"])
    return read_log(msgs.sparkSession, path, PUBLISHED_LOG_SCHEMA).select(
        "topic", "key", "value", "message_no", "sent_ms")


def with_log_date(deliveries: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC date of the broker append time."""
    return deliveries.withColumn("log_date", utc_date(F.unix_millis(F.col("log_time"))))


def store_deliveries_by_topic_date(deliveries: DataFrame, path: str) -> DataFrame:
    """Write the delivery log partitioned by topic and UTC date of broker time; return
    the store as read back (the delivery columns plus ``log_date``)."""
    schema = T.StructType([*DELIVERIES_SCHEMA.fields, T.StructField("log_date", T.DateType())])
    write_log_by(with_log_date(deliveries).select(*schema.fieldNames()), path, ["topic", "log_date"])
    return read_log(deliveries.sparkSession, path, schema)
