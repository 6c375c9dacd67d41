"""Broker outages, followed while the send log streams in: bursts of failed sends per topic.

A send can arrive in any batch, however late, and may join two outages.  So each
slice of a topic's time keeps the bursts within it in keyed state, which every
batch brings up to date and hands on; a reader joins bursts that touch at the
borders of slices.  A busy topic is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from msgclock.functions.timeutil import floor_to
from msgclock.streaming.sinks import KeyedUpsertLog

# A pause longer than this between failed sends ends an outage.
OUTAGE_GAP_MS = 10_000
SLICE_MS = 600_000

# A burst: its first and last send, and its rows by run and error text.
BURST = T.StructType([
    T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()),
    T.StructField("counts", T.ArrayType(T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("error", T.StringType()), T.StructField("n", T.LongType())])))])
SLICE_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("slice", T.LongType()),
                             T.StructField("bursts", T.ArrayType(BURST))])
# Kept in either of Spark's state stores.
STATE_SCHEMA = T.StructType([T.StructField("bursts", T.ArrayType(BURST))])


def follow_bursts(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring the bursts of failed sends of one topic and slice up to date."""
    found = [(start, end, Counter({(run, error): n for run, error, n in counts}))
             for start, end, counts in (state.get[0] if state.exists else ())]
    for frame in rows:
        found += [(at, at, Counter({(run, error): 1})) for at, run, error in
                  frame[["send_ms", "run_id", "error"]].astype(object).itertuples(index=False, name=None)]
    joined: list[tuple[int, int, Counter]] = []
    for start, end, counts in sorted(found, key=lambda burst: burst[:2]):
        if joined and start - joined[-1][1] <= OUTAGE_GAP_MS:
            before = joined.pop()
            before[2].update(counts)
            start, end, counts = before[0], max(before[1], end), before[2]
        joined.append((start, end, counts))
    now = [(int(start), int(end), [(int(run), error, n) for (run, error), n in counts.items()]) for start, end, counts in joined]
    state.update((now,))
    yield pd.DataFrame({"topic": [key[0]], "slice": [key[1]], "bursts": [now]})


def outage_writer(published: DataFrame, table: KeyedUpsertLog, checkpoint: str) -> DataStreamWriter:
    """Follow the failed sends of a send stream; whole-row repeats count once, in whichever batch."""
    failed = published.where("NOT acked").dropDuplicates().select(
        "topic", floor_to("send_ms", SLICE_MS).alias("slice"), "send_ms", "run_id", "error")
    bursts = failed.groupBy("topic", "slice").applyInPandasWithState(
        follow_bursts, SLICE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (bursts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)))


def outage_table(path: str) -> KeyedUpsertLog:
    """The bursts of each topic and slice, as the latest batch left them."""
    return KeyedUpsertLog(path, ["topic", "slice"], SLICE_SCHEMA)


def read_outages(spark: SparkSession, table: KeyedUpsertLog) -> DataFrame:
    """One row per topic and outage: its span, failed sends, runs and most frequent error.

    The windows order the bursts of a topic, of which there is at most one for each
    ``OUTAGE_GAP_MS`` of its time, however many sends failed."""
    in_order = Window.partitionBy("topic").orderBy("start_ms")
    pause = F.col("start_ms") - F.lag("end_ms").over(in_order)
    bursts = (table.read(spark).select("topic", F.inline("bursts"))
              .withColumn("new", F.when(pause <= OUTAGE_GAP_MS, 0).otherwise(1))
              .withColumn("outage", F.sum("new").over(in_order)))
    counts = bursts.select("topic", "outage", "start_ms", "end_ms", F.inline("counts"))
    errors = (counts.where("error IS NOT NULL").groupBy("topic", "outage", "error").agg(F.sum("n").alias("n"))
              .groupBy("topic", "outage").agg(F.min_by("error", F.struct(-F.col("n"), "error")).alias("main_error")))
    outages = counts.groupBy("topic", "outage").agg(
        F.min("start_ms").alias("outage_start_ms"), F.max("end_ms").alias("outage_end_ms"),
        F.sum("n").alias("failed_sends"), F.count_distinct("run_id").alias("runs"))
    return outages.join(errors, ["topic", "outage"], "left").drop("outage")
