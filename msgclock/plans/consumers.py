"""How far a consumer's measurements can be trusted, and whether it kept up with the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.functions.timeutil import epoch_ms, floor_to
from msgclock.operators.floor_line import floor_lines
from msgclock.session import task_count
from msgclock.sources.tables import POSITION, read_table

# The backlog is followed within slices of so many milliseconds, side by side.
SLICE_MS = 60_000
# A task matches about so many sends and receipts.
ROWS_PER_TASK = 500_000


def consumer_clock_drift(deliveries: DataFrame) -> DataFrame:
    """Per run, how far the consumer's clock is off the broker's, and how fast it drifts.

    Waiting only adds to the delay between append and receipt, so the difference of
    the clocks shows in the floor under the delays: the line that no delay is below
    and that comes closest to them.  ``floor_ms`` is its height at the run's first
    record, ``drift_ppm`` its slope.  Whole-row repeats count once; a delay beyond a
    bigint is left out.
    """
    distinct = deliveries.select(*POSITION, "received_ms", epoch_ms("log_time").alias("log_ms")).distinct()
    delays = distinct.select("run_id", "log_ms", F.try_subtract("received_ms", "log_ms").alias("delay"))
    delays = delays.where("run_id IS NOT NULL AND log_ms IS NOT NULL AND delay IS NOT NULL")
    return floor_lines(delays).select(
        F.col("group").alias("run_id"), F.col("n").alias("rows"), F.col("start").alias("floor_ms"),
        (F.col("slope") * 1_000_000).alias("drift_ppm"), F.col("mean_above").alias("mean_above_floor_ms"))


def consumer_backlog(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per run, the most records that waited unread at once, how many did when the load
    stopped, and how long it took to read them.

    A record waits from its first acknowledged send until its first receipt, and never
    if clock skew puts the receipt first.  Sends and receipts are summed by millisecond;
    each slice of a run then gives its net change, its highest level and its level at
    the last send, and these few numbers are put in order.
    """
    tasks = task_count(published.sparkSession, published.count() + deliveries.count(), ROWS_PER_TASK)
    sends = published.where("acked").select(*POSITION, "send_ms").repartition(tasks, *POSITION)
    receipts = deliveries.select(*POSITION, "received_ms").repartition(tasks, *POSITION)
    sent = sends.groupBy(*POSITION).agg(F.min("send_ms").alias("sent_ms"))
    read = receipts.groupBy(*POSITION).agg(F.min("received_ms").alias("read_ms"))
    waits = F.when(F.col("sent_ms") < F.col("read_ms"), 1).otherwise(0)
    nothing = F.lit(None).cast("long")
    steps = sent.join(read, POSITION).select("run_id", F.inline(F.array(
        F.struct(F.col("sent_ms").alias("at_ms"), waits.alias("change"), F.col("sent_ms").alias("sent_ms"), nothing.alias("read_ms")),
        F.struct(F.col("read_ms").alias("at_ms"), (-waits).alias("change"), nothing.alias("sent_ms"), F.col("read_ms").alias("read_ms")))))
    steps = steps.withColumn("slice", floor_to("at_ms", SLICE_MS)).repartition(tasks, "run_id", "slice")
    levels = steps.groupBy("run_id", "slice", "at_ms").agg(
        F.sum("change").alias("change"), F.count("sent_ms").alias("records"), F.max("sent_ms").alias("sent_ms"), F.max("read_ms").alias("read_ms"))

    part = Window.partitionBy("run_id", "slice").orderBy("at_ms")
    slices = (levels.withColumn("level", F.sum("change").over(part))
              .groupBy("run_id", "slice").agg(
                  F.sum("change").alias("change"), F.sum("records").alias("records"), F.max("read_ms").alias("read_ms"),
                  F.max(F.struct("level", (-F.col("at_ms")).alias("minus_ms"))).alias("peak"),
                  F.max(F.when(F.col("sent_ms").isNotNull(), F.struct("sent_ms", "level"))).alias("end")))
    before = F.sum("change").over(Window.partitionBy("run_id").orderBy("slice")) - F.col("change")
    runs = slices.withColumn("before", before).groupBy("run_id").agg(
        F.sum("records").alias("records"), F.max("read_ms").alias("read_ms"),
        F.max(F.struct((F.col("before") + F.col("peak.level")).alias("level"), "peak.minus_ms")).alias("peak"),
        F.max(F.when(F.col("end").isNotNull(), F.struct("end.sent_ms", (F.col("before") + F.col("end.level")).alias("level")))).alias("end"))
    return runs.select(
        "run_id", "records", F.col("peak.level").alias("peak_backlog"),
        F.when(F.col("peak.level") > 0, -F.col("peak.minus_ms")).alias("peak_ms"),
        F.col("end.sent_ms").alias("load_end_ms"), F.col("end.level").alias("backlog_at_end"),
        (F.col("read_ms") - F.col("end.sent_ms")).alias("drain_ms"))


# --- jobs over a folder of log tables -------------------------------------------------

def consumer_clock_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consumer_clock_drift(read_table(spark, source_dir, "deliveries"))


def consumer_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consumer_backlog(read_table(spark, source_dir, "published"), read_table(spark, source_dir, "deliveries"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

CONSUMER_BACKLOG_SQL = """
WITH record AS (
  SELECT run_id, sent_ms, read_ms
  FROM (SELECT run_id, topic, "partition", "offset", min(send_ms) AS sent_ms FROM published WHERE acked GROUP BY ALL)
  JOIN (SELECT run_id, topic, "partition", "offset", min(received_ms) AS read_ms FROM deliveries GROUP BY ALL)
  USING (run_id, topic, "partition", "offset")),
run AS (SELECT run_id, count(*) AS records, max(sent_ms) AS load_end_ms, max(read_ms) AS last_read_ms FROM record GROUP BY run_id),
step AS (
  SELECT run_id, at_ms, sum(change) AS change FROM (
    SELECT run_id, sent_ms AS at_ms, 1 AS change FROM record WHERE sent_ms < read_ms
    UNION ALL SELECT run_id, read_ms, -1 FROM record WHERE sent_ms < read_ms) GROUP BY run_id, at_ms),
level AS (SELECT run_id, at_ms, sum(change) OVER (PARTITION BY run_id ORDER BY at_ms) AS waiting FROM step),
peak AS (SELECT run_id, max(waiting) AS peak_backlog, arg_max(at_ms, (waiting, -at_ms)) AS peak_ms FROM level GROUP BY run_id)
SELECT run.run_id, records, CAST(coalesce(peak_backlog, 0) AS BIGINT) AS peak_backlog, peak_ms, load_end_ms,
       (SELECT count(*) FROM record r WHERE r.run_id = run.run_id AND r.sent_ms < r.read_ms AND r.read_ms > load_end_ms)
         AS backlog_at_end,
       last_read_ms - load_end_ms AS drain_ms
FROM run LEFT JOIN peak ON run.run_id = peak.run_id
"""
