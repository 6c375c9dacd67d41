"""Small latency summaries per topic and day, stored once and merged for any longer time.

A summary holds a row count, a KLL sketch of the latencies and a HyperLogLog
sketch of the messages.  Neither sketch grows with the rows it has seen, and
merging days costs no accuracy, so weeks are answered without the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgclock.functions.timeutil import utc_date
from msgclock.operators.deliveries import ok_latencies
from msgclock.session import scratch_path
from msgclock.sources.tables import read_table
from msgclock.streaming.sinks import KeyedUpsertLog

# A quantile's rank is off by less than 0.2% in 99 of 100 sketches; at most about 50 KB each.
LATENCY_SKETCH_SIZE = 2000
# The number of messages is off by about 1.6% (standard error); 4 KB each.
MESSAGE_SKETCH_BITS = 12

SUMMARY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("latencies", T.BinaryType()), T.StructField("messages", T.BinaryType())])


def daily_latency_summaries(deliveries: DataFrame) -> DataFrame:
    """One summary per topic and UTC day of receipt, over ok deliveries with a latency; copies count once."""
    return (ok_latencies(deliveries, keep=["topic"]).where("latency_ms IS NOT NULL")
            .groupBy("topic", utc_date("received_ms").alias("day")).agg(
                F.count("*").alias("rows"),
                F.kll_sketch_agg_bigint("latency_ms", LATENCY_SKETCH_SIZE).alias("latencies"),
                F.hll_sketch_agg(F.xxhash64("run_id", "message_no"), MESSAGE_SKETCH_BITS).alias("messages")))


def summary_table(path: str) -> KeyedUpsertLog:
    """The stored summaries.  Merging new days leaves the others as they are; a day
    that is merged again, with a higher version, is replaced."""
    return KeyedUpsertLog(path, ["topic", "day"], SUMMARY_SCHEMA)


def latency_of_last_days(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per topic and summarised day, the latency and the messages of the ``days`` that end with it.

    Every summary is handed to the days that it counts for and merged there."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    merged = (summaries.select("*", ahead).groupBy("topic", F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.min("ahead").alias("nearest"), F.sum("rows").alias("rows"),
        F.kll_merge_agg_bigint("latencies", LATENCY_SKETCH_SIZE).alias("latencies"), F.hll_union_agg("messages").alias("messages")))
    return merged.where("nearest = 0").select(
        "topic", "day", "rows",
        *[F.kll_sketch_get_quantile_bigint("latencies", F.lit(share)).alias(name) for share, name in ((0.5, "p50_ms"), (0.99, "p99_ms"))],
        F.hll_sketch_estimate("messages").alias("messages"))


def weekly_latency_from_daily_summaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise every day of the deliveries, and answer each day's week from what was stored."""
    table = summary_table(scratch_path(spark, "daily-summaries"))
    table.merge(daily_latency_summaries(read_table(spark, source_dir, "deliveries")), 0)
    return latency_of_last_days(table.read(spark))
