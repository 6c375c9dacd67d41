"""Latency analytics over ok deliveries: percentiles, histograms, windows, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.functions.timeutil import floor_to, utc_date
from msgclock.operators.broadcast import checked_broadcast
from msgclock.operators.deliveries import ok_latencies
from msgclock.operators.quantiles import nearest_rank_percentiles
from msgclock.operators.samples import latest_latency
from msgclock.operators.scan import ordered_scan
from msgclock.operators.topn import first_n_per_group
from msgclock.plans.payloads import DECODED_DELIVERIES_SQL
from msgclock.sources.tables import ARRIVAL_ORDER, read_table


def latency_percentiles_per_topic(deliveries: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99/p99.9 and max latency per topic over all runs."""
    lat = ok_latencies(deliveries)
    return nearest_rank_percentiles(
        lat, ["topic"], "latency_ms",
        {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99, "p999_ms": "99.9"},
        rows_col="rows", max_col="max_ms")


def latency_percentiles_per_run(deliveries: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 and max latency per run over ok deliveries
    (copies once): the per-run companion of the per-topic percentiles."""
    lat = ok_latencies(deliveries)
    return nearest_rank_percentiles(lat, ["run_id"], "latency_ms",
                                    {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99},
                                    rows_col="rows", max_col="max_ms")


def latency_histogram(deliveries: DataFrame, bucket_ms: int = 10) -> DataFrame:
    """Per run, deliveries per latency bucket of ``bucket_ms`` (rounded toward minus infinity)."""
    lat = ok_latencies(deliveries)
    return (lat.groupBy("run_id", floor_to("latency_ms", bucket_ms).alias("bucket_start_ms"))
            .agg(F.count(F.lit(1)).alias("rows")))


def slowest_messages_top_k(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the ``k`` slowest deliveries; ties by arrival order.

    Each task passes on at most ``k`` rows of a run and salt, so the log is read once."""
    lat = ok_latencies(deliveries)
    order = [F.col("latency_ms").desc(), *[F.col(c).asc() for c in ARRIVAL_ORDER]]
    top = first_n_per_group(lat, k, ["run_id"], order)
    return top.select("run_id", F.col("rank").cast("int"), "topic", "partition", "offset",
                      "message_no", "latency_ms")


def sliding_window_latency(deliveries: DataFrame, size_ms: int = 10_000,
                           slide_ms: int = 5_000) -> DataFrame:
    """Per run, latency over windows [s, s + size) of consumer time, s a multiple of the slide."""
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    lat = ok_latencies(deliveries)
    last = floor_to("received_ms", slide_ms)
    starts = F.sequence(last - F.lit(size_ms - slide_ms).cast("long"), last, F.lit(slide_ms).cast("long"))
    return (lat.select("run_id", "latency_ms", F.explode(starts).alias("window_start_ms"))
            .groupBy("run_id", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("latency_ms").alias("avg_latency_ms"),
                 F.max("latency_ms").alias("max_latency_ms")))


def rolling_mean_latency(deliveries: DataFrame, rows: int = 100) -> DataFrame:
    """Per run, the mean latency of each ok delivery and the ``rows - 1`` before it.

    Arrival numbers and running latency sums come from an ordered scan; the
    sum ``rows`` arrivals back is fetched by an equi-join on
    (run_id, arrival), so no run is ever sorted in one task.
    """
    lat = ok_latencies(deliveries).select("run_id", *ARRIVAL_ORDER, "message_no", "latency_ms",
                                          F.col("latency_ms").cast("decimal(20,0)").alias("__exact"))
    scanned = ordered_scan(lat, ["run_id"], ARRIVAL_ORDER, "received_ms", 1000,
                           row_number="arrival", running_sums={"__cum": "__exact"})
    back = scanned.select("run_id", (F.col("arrival") + rows).alias("arrival"),
                          F.col("__cum").alias("__cum_back"))
    joined = scanned.join(back, ["run_id", "arrival"], "left")
    window_rows = F.least(F.col("arrival"), F.lit(rows))
    total = F.col("__cum") - F.coalesce(F.col("__cum_back"), F.lit(0))
    return joined.select("run_id", "arrival", "message_no", "latency_ms",
                         (total.cast("double") / window_rows).alias("rolling_mean_ms"))


def latency_rank_within_run(deliveries: DataFrame) -> DataFrame:
    """Rank each message's latest latency within its run, slowest first (ties share a rank).

    Ranks come from counts per distinct latency, so the ranking window sees
    one row per (run, latency value), not one per message.
    """
    latest = latest_latency(ok_latencies(deliveries, copies_once=False))
    counts = latest.groupBy("run_id", "latency_ms").agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy("run_id").orderBy(F.col("latency_ms").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (counts.withColumn("rank", F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1)
             .withColumn("__messages", F.sum("__n").over(Window.partitionBy("run_id")))
             .select("run_id", "latency_ms", F.col("rank").cast("long"), "__messages"))
    pct = F.when(F.col("__messages") > 1,
                 (F.col("rank") - 1) / (F.col("__messages") - 1)).otherwise(F.lit(0.0))
    # One row per distinct latency of a run: broadcast when measured small, since a
    # shuffle join on (run, latency) would send every message of a common latency
    # value to one task.
    ranks = checked_broadcast(ranks)
    return (latest.join(ranks, ["run_id", "latency_ms"])
            .select("run_id", "message_no", "latency_ms", "rank", pct.alias("pct_rank")))


def approx_latency_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per topic (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per topic, combined
    map-side, so its memory does not grow with the table.
    """
    lat = ok_latencies(deliveries)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
            .select("topic", "rows", F.col("__q")[0].cast("long").alias("p50_ms"),
                    F.col("__q")[1].cast("long").alias("p90_ms"),
                    F.col("__q")[2].cast("long").alias("p99_ms")))


def approx_distinct_messages(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run, exact ok row count and a HyperLogLog++ estimate of distinct message numbers."""
    lat = ok_latencies(deliveries, copies_once=False)
    return lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("ok_rows"),
                                     F.approx_count_distinct("message_no", rsd).alias("distinct_estimate"))


def sampled_latency_mean(deliveries: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Estimate each run's mean latency from a Bernoulli sample of its ok deliveries.

    Returns the sample size, the estimated mean and its standard error
    (sample standard deviation / sqrt(size)); NULL error below two rows.
    """
    # Sampled before decoding, so only the sample's payloads are parsed.
    sample = deliveries.sample(withReplacement=False, fraction=fraction, seed=seed)
    return ok_latencies(sample, copies_once=False).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.avg("latency_ms").alias("estimated_mean_ms"),
        (F.stddev_samp("latency_ms") / F.sqrt(F.count(F.lit(1)))).alias("standard_error_ms"))


def daily_latency_trend(deliveries: DataFrame) -> DataFrame:
    """Per run and UTC day of consumer time: rows, p50, p99 and max latency."""
    lat = ok_latencies(deliveries).withColumn("day", utc_date("received_ms"))
    return nearest_rank_percentiles(lat, ["run_id", "day"], "latency_ms",
                                    {"p50_ms": 50, "p99_ms": 99}, rows_col="rows",
                                    max_col="max_ms")


def slo_breach_windows(deliveries: DataFrame, window_ms: int = 10_000,
                       p99_limit_ms: int = 100) -> DataFrame:
    """Windows of consumer time where a run's nearest-rank p99 latency exceeded the limit."""
    lat = ok_latencies(deliveries).withColumn("window_start_ms", floor_to("received_ms", window_ms))
    p = nearest_rank_percentiles(lat, ["run_id", "window_start_ms"], "latency_ms",
                                 {"p99_ms": 99}, rows_col="rows")
    return p.where(F.col("p99_ms") > p99_limit_ms).select("run_id", "window_start_ms", "rows", "p99_ms")


def negative_latency_runs(deliveries: DataFrame) -> DataFrame:
    """Runs with at least one ok delivery of negative latency (consumer clock behind)."""
    lat = ok_latencies(deliveries, copies_once=False)
    return (lat.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("ok_rows"),
                 F.count(F.when(F.col("latency_ms") < 0, 1)).alias("negative_rows"),
                 F.min("latency_ms").alias("min_latency_ms"))
            .where(F.col("negative_rows") > 0))


# --- jobs over a folder of log tables -------------------------------------------------

def _deliveries_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_table(spark, source_dir, "deliveries"))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


latency_percentiles_per_topic_job = _deliveries_job(latency_percentiles_per_topic)
latency_percentiles_per_run_job = _deliveries_job(latency_percentiles_per_run)
latency_histogram_job = _deliveries_job(latency_histogram)
slowest_messages_top_k_job = _deliveries_job(slowest_messages_top_k)
sliding_window_latency_job = _deliveries_job(sliding_window_latency)
rolling_mean_latency_job = _deliveries_job(rolling_mean_latency)
latency_rank_within_run_job = _deliveries_job(latency_rank_within_run)
approx_latency_quantiles_job = _deliveries_job(approx_latency_quantiles)
approx_distinct_messages_job = _deliveries_job(approx_distinct_messages)
sampled_latency_mean_job = _deliveries_job(sampled_latency_mean)
daily_latency_trend_job = _deliveries_job(daily_latency_trend)
slo_breach_windows_job = _deliveries_job(slo_breach_windows)
negative_latency_runs_job = _deliveries_job(negative_latency_runs)


# --- reference SQL (DuckDB) -------------------------------------------------------------

# Ok deliveries, whole-row repeats once, with signed latency.
OK_LATENCIES_SQL = f"""
SELECT DISTINCT run_id, topic, "partition", "offset", received_ms, message_no, sent_ms,
       received_ms - sent_ms AS latency_ms
FROM ({DECODED_DELIVERIES_SQL}) WHERE status = 'ok'
"""

LATENCY_PERCENTILES_PER_TOPIC_SQL = f"""
WITH r AS (
  SELECT topic, latency_ms,
         row_number() OVER (PARTITION BY topic ORDER BY latency_ms) AS rn,
         count(*) OVER (PARTITION BY topic) AS n
  FROM ({OK_LATENCIES_SQL}))
SELECT topic, max(n) AS rows,
       min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 90 * n) AS p90_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms,
       min(latency_ms) FILTER (WHERE rn * 1000 >= 999 * n) AS p999_ms,
       max(latency_ms) AS max_ms
FROM r GROUP BY topic
"""

LATENCY_PERCENTILES_PER_RUN_SQL = f"""
WITH r AS (
  SELECT run_id, latency_ms,
         row_number() OVER (PARTITION BY run_id ORDER BY latency_ms) AS rn,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM ({OK_LATENCIES_SQL}))
SELECT run_id, max(n) AS rows,
       min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 90 * n) AS p90_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms,
       max(latency_ms) AS max_ms
FROM r GROUP BY run_id
"""

LATENCY_HISTOGRAM_SQL = f"""
SELECT run_id, CAST(floor(latency_ms / 10.0) * 10 AS BIGINT) AS bucket_start_ms, count(*) AS rows
FROM ({OK_LATENCIES_SQL}) GROUP BY ALL
"""

SLOWEST_MESSAGES_TOP_K_SQL = f"""
SELECT run_id, CAST(rk AS INTEGER) AS rank, topic, "partition", "offset", message_no, latency_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY latency_ms DESC, received_ms, topic,
                                "partition", "offset") AS rk
  FROM ({OK_LATENCIES_SQL})) WHERE rk <= 10
"""

SLIDING_WINDOW_LATENCY_SQL = f"""
WITH l AS (SELECT run_id, latency_ms, received_ms - ((received_ms % 5000) + 5000) % 5000 AS s
           FROM ({OK_LATENCIES_SQL})),
w AS (SELECT run_id, latency_ms, s AS window_start_ms FROM l
      UNION ALL SELECT run_id, latency_ms, s - 5000 FROM l)
SELECT run_id, window_start_ms, count(*) AS rows, avg(latency_ms) AS avg_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM w GROUP BY ALL
"""

ROLLING_MEAN_LATENCY_SQL = f"""
SELECT run_id, arrival, message_no, latency_ms, rolling_mean_ms FROM (
  SELECT run_id, message_no, latency_ms,
         row_number() OVER w AS arrival,
         avg(latency_ms) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS rolling_mean_ms
  FROM ({OK_LATENCIES_SQL})
  WINDOW w AS (PARTITION BY run_id ORDER BY received_ms, topic, "partition", "offset"))
"""

_LATEST_SQL = f"""
SELECT run_id, message_no,
       arg_max(received_ms - sent_ms, (received_ms, topic, "partition", "offset")) AS latency_ms
FROM ({DECODED_DELIVERIES_SQL}) WHERE status = 'ok' GROUP BY run_id, message_no
"""

LATENCY_RANK_WITHIN_RUN_SQL = f"""
SELECT run_id, message_no, latency_ms,
       rank() OVER (PARTITION BY run_id ORDER BY latency_ms DESC) AS rank,
       CASE WHEN count(*) OVER (PARTITION BY run_id) > 1
            THEN (rank() OVER (PARTITION BY run_id ORDER BY latency_ms DESC) - 1)
                 / (count(*) OVER (PARTITION BY run_id) - 1)
            ELSE 0.0 END AS pct_rank
FROM ({_LATEST_SQL})
"""

DAILY_LATENCY_TREND_SQL = f"""
WITH r AS (
  SELECT run_id, CAST(to_timestamp(received_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day, latency_ms
  FROM ({OK_LATENCIES_SQL})),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id, day ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY run_id, day) AS n FROM r)
SELECT run_id, day, max(n) AS rows,
       min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms,
       max(latency_ms) AS max_ms
FROM k GROUP BY run_id, day
"""

SLO_BREACH_WINDOWS_SQL = f"""
WITH r AS (SELECT run_id, received_ms - ((received_ms % 10000) + 10000) % 10000 AS window_start_ms,
                  latency_ms FROM ({OK_LATENCIES_SQL})),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id, window_start_ms ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY run_id, window_start_ms) AS n FROM r),
p AS (SELECT run_id, window_start_ms, max(n) AS rows,
             min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms
      FROM k GROUP BY run_id, window_start_ms)
SELECT * FROM p WHERE p99_ms > 100
"""

NEGATIVE_LATENCY_RUNS_SQL = f"""
SELECT run_id, count(*) AS ok_rows, count(*) FILTER (WHERE received_ms - sent_ms < 0) AS negative_rows,
       min(received_ms - sent_ms) AS min_latency_ms
FROM ({DECODED_DELIVERIES_SQL}) WHERE status = 'ok'
GROUP BY run_id HAVING count(*) FILTER (WHERE received_ms - sent_ms < 0) > 0
"""
