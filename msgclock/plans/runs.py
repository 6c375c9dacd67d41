"""Run-level analyses: restart chains, engine comparison, producer-setting effects."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgclock.functions.payload import OK
from msgclock.functions.text import trimmed
from msgclock.functions.timeutil import floor_div
from msgclock.operators.asof import join_latest_before
from msgclock.operators.deliveries import decode_deliveries, ok_latencies
from msgclock.operators.intervals import join_overlapping
from msgclock.operators.quantiles import nearest_rank_percentiles
from msgclock.operators.samples import exact_sum
from msgclock.operators.scan import ordered_scan
from msgclock.plans.latency import OK_LATENCIES_SQL
from msgclock.plans.payloads import DECODED_DELIVERIES_SQL
from msgclock.session import cut_lineage
from msgclock.sources.subscriptions import subscribed_topics
from msgclock.sources.tables import DELIVERY_COPY_KEY, read_table

# Loads last minutes; they are matched by the hours that they touch.
LOAD_STRETCH_MS = 3_600_000


def restart_chains(bench_runs: DataFrame) -> DataFrame:
    """Follow each run's chain of restarts back to the original run.

    Pointer jumping: every round replaces a run's pointer by its pointer's
    pointer and adds up the steps, so a chain of length d is resolved in
    about log2(d) rounds of one join each.  A run whose chain never reaches
    a root (restart_of NULL or naming no run) lies on or leads into a cycle;
    its root and depth are NULL.  Every round is stored in the checkpoint
    folder, and they end as soon as all runs have reached their root.
    """
    runs = bench_runs.select("run_id", "restart_of").dropDuplicates(["run_id"])
    ids = runs.select(F.col("run_id").alias("restart_of"), F.lit(True).alias("__known"))
    # Each row: from run_id, `depth` steps lead to anc, whose parent is ptr;
    # ptr is NULL once anc is the root.  Only runs still on their way are joined.
    parents = (runs.where(F.col("restart_of").isNotNull()).join(ids, "restart_of", "left")
               .select("run_id", F.when(F.col("__known"), F.col("restart_of")).alias("ptr")))
    originals = runs.where(F.col("restart_of").isNull()).select("run_id", F.lit(None).cast("long").alias("ptr"))
    state = cut_lineage(parents.union(originals).select(
        "run_id", F.col("run_id").alias("anc"), "ptr", F.lit(0).cast("long").alias("depth")))
    for _ in range(math.ceil(math.log2(max(runs.count(), 1))) + 2):
        under_way = state.where(F.col("ptr").isNotNull())
        if under_way.isEmpty():
            break
        hop = state.select(F.col("run_id").alias("ptr"), F.col("anc").alias("__anc"),
                           F.col("ptr").alias("__ptr"), F.col("depth").alias("__steps"))
        jumped = under_way.join(hop, "ptr").select(
            "run_id", F.col("__anc").alias("anc"), F.col("__ptr").alias("ptr"),
            (F.col("depth") + 1 + F.col("__steps")).alias("depth"))
        state = cut_lineage(state.where(F.col("ptr").isNull()).union(jumped))
    # Resolved rows have no pointer left; cycles keep one forever.
    resolved = state.select("run_id",
                            F.when(F.col("ptr").isNull(), F.col("anc")).alias("root_run_id"),
                            F.when(F.col("ptr").isNull(), F.col("depth")).cast("int").alias("depth"))
    sizes = (resolved.where(F.col("root_run_id").isNotNull())
             .groupBy("root_run_id").agg(F.count(F.lit(1)).alias("chain_runs")))
    return resolved.join(sizes, "root_run_id", "left").select("run_id", "root_run_id", "depth", "chain_runs")


def _engine(col: str = "engine"):
    return F.lower(trimmed(col))


def engine_comparison(deliveries: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Per engine: runs, deliveries, and over ok deliveries (copies once) the
    nearest-rank median and mean latency."""
    runs = bench_runs.select("run_id", _engine().alias("engine"))
    per_engine_runs = runs.groupBy("engine").agg(F.count(F.lit(1)).alias("runs"))
    per_run_msgs = deliveries.groupBy("run_id").agg(F.count(F.lit(1)).alias("__n"))
    msgs = (per_run_msgs.join(runs, "run_id", "inner").groupBy("engine")
            .agg(F.sum("__n").alias("messages")))
    # One row per engine and distinct latency, stored so that payloads are decoded once.
    lat = cut_lineage(ok_latencies(deliveries).select("run_id", "latency_ms").join(runs, "run_id", "inner")
                      .groupBy("engine", "latency_ms").agg(F.count(F.lit(1)).alias("__times")))
    stats = nearest_rank_percentiles(lat, ["engine"], "latency_ms", {"p50_ms": 50}, rows_col="ok_rows",
                                     times_col="__times")
    means = lat.groupBy("engine").agg(
        (F.sum(F.col("latency_ms").cast("double") * F.col("__times")) / F.sum("__times")).alias("mean_latency_ms"))
    return (per_engine_runs.join(msgs, "engine", "left").join(stats, "engine", "left")
            .join(means, "engine", "left")
            .select("engine", "runs", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("ok_rows", F.lit(0)).cast("long").alias("ok_rows"),
                    "p50_ms", "mean_latency_ms"))


def load_latency_curve(deliveries: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """How latency grows with load: per engine and level of messages received per second
    (1, 2, 4, ...), the seconds and messages seen at it and the latency percentiles.

    Bad payloads are load too; copies count once.  Deliveries are counted by run, second
    and latency first, so a second's load is summed over its distinct latencies.
    """
    decoded = decode_deliveries(deliveries, keep=DELIVERY_COPY_KEY)
    latency = F.when(F.col("status") == OK, F.try_subtract("received_ms", "sent_ms"))
    distinct = decoded.groupBy(*DELIVERY_COPY_KEY).agg(
        F.max(F.when(F.col("status") == OK, 1).otherwise(0)).alias("ok"), F.max(latency).alias("latency_ms"))
    counts = (distinct.groupBy("run_id", floor_div("received_ms", 1000).alias("second"), "latency_ms")
              .agg(F.count("*").alias("messages"), F.sum("ok").alias("ok_rows")))
    second = Window.partitionBy("run_id", "second")
    first = F.when(F.row_number().over(second.orderBy("latency_ms")) == 1, 1).otherwise(0)
    levels = cut_lineage(
        counts.withColumns({"load": F.sum("messages").over(second), "first": first})
        .join(bench_runs.select("run_id", _engine().alias("engine")), "run_id")
        .groupBy("engine", F.expr("shiftleft(1L, length(bin(load)) - 1)").alias("load_from"), "latency_ms")
        .agg(F.sum("first").alias("seconds"), F.sum("messages").alias("messages"), F.sum("ok_rows").alias("ok_rows")))
    level = ["engine", "load_from"]
    totals = levels.groupBy(*level).agg(*[F.sum(c).alias(c) for c in ("seconds", "messages", "ok_rows")])
    stats = nearest_rank_percentiles(levels, level, "latency_ms", {"p50_ms": 50, "p99_ms": 99}, rows_col=None, times_col="messages")
    of = stats.withColumnsRenamed({"engine": "__engine", "load_from": "__load_from"})
    return totals.join(of, F.col("engine").eqNullSafe(F.col("__engine")) & (F.col("load_from") == F.col("__load_from")), "left") \
        .select(*level, "seconds", "messages", "ok_rows", "p50_ms", "p99_ms")


def compare_with_previous_run(bench_runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each run's throughput and latency on every topic it subscribes to, and how they changed
    from the run before it of the same engine on that topic.

    Throughput counts every delivery; percentiles count ok ones, copies once.  Only
    run-and-topic figures are put in order."""
    place = ["run_id", "topic"]
    received = deliveries.groupBy(*place).agg(F.count("*").alias("__rows"))
    latencies = nearest_rank_percentiles(ok_latencies(deliveries), place, "latency_ms", {"p50_ms": 50, "p99_ms": 99}, rows_col=None)
    runs = (subscribed_topics(bench_runs).select(*place)
            .join(bench_runs.select("run_id", "started_at", "duration_s", _engine().alias("__engine")), "run_id")
            .join(received, place, "left").join(latencies, place, "left")
            .withColumn("throughput_per_s", F.coalesce("__rows", F.lit(0)) / F.when(F.col("duration_s") != 0, F.col("duration_s"))))
    in_order = Window.partitionBy("__engine", "topic").orderBy("started_at", "run_id")

    def change(figure: str, name: str) -> Column:
        return F.try_subtract(figure, F.lag(figure).over(in_order)).alias(name)

    return runs.select(
        *place, F.lag("run_id").over(in_order).alias("previous_run_id"),
        "throughput_per_s", change("throughput_per_s", "throughput_change"), "p50_ms", change("p50_ms", "p50_change_ms"),
        "p99_ms", change("p99_ms", "p99_change_ms"))


def producer_config_cube(deliveries: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Latency by every combination of acks, linger_ms and batch_size, with subtotals.

    Ok deliveries are first reduced to per-run sums and counts, so the cube
    runs over one row per run.
    """
    per_run = (ok_latencies(deliveries).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("__n"), exact_sum("latency_ms").alias("__s")))
    joined = per_run.join(bench_runs.select("run_id", "acks", "linger_ms", "batch_size"), "run_id")
    return (joined.cube("acks", "linger_ms", "batch_size")
            .agg(F.count_distinct("run_id").alias("runs"), F.sum("__n").alias("ok_rows"),
                 (F.sum("__s").cast("double") / F.sum("__n")).alias("mean_latency_ms")))


def run_interference(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pairs of runs that sent at the same time, and the latency of each one then and otherwise.

    A run's load lasts from its first to its last send.  Latencies are summed by run
    and send time and added up in that order, so an overlap costs two look-ups, at
    its two ends, however many messages it holds.
    """
    loads = cut_lineage(published.groupBy("run_id").agg(F.min("send_ms").alias("first_ms"), F.max("send_ms").alias("last_ms")))
    others = loads.toDF("other_run_id", "other_first_ms", "other_last_ms")
    pairs = cut_lineage(
        join_overlapping(loads, others, ("first_ms", "last_ms"), ("other_first_ms", "other_last_ms"), LOAD_STRETCH_MS)
        .where("run_id <> other_run_id")
        .select("run_id", "other_run_id", F.greatest("first_ms", "other_first_ms").alias("overlap_from_ms"),
                F.least("last_ms", "other_last_ms").alias("overlap_to_ms")))

    topics = published.select("run_id", "topic").distinct()
    shared = (pairs.select("run_id", "other_run_id").join(topics, "run_id")
              .join(topics.toDF("other_run_id", "topic"), ["other_run_id", "topic"])
              .groupBy("run_id", "other_run_id").agg(F.count("*").alias("shared_topics")))

    by_time = (ok_latencies(deliveries).where("latency_ms IS NOT NULL").groupBy("run_id", "sent_ms")
               .agg(F.count("*").alias("rows"), exact_sum("latency_ms").alias("sum")))
    so_far = cut_lineage(ordered_scan(by_time, ["run_id"], ["sent_ms"], "sent_ms", 1000,
                                      running_sums={"rows_so_far": "rows", "sum_so_far": "sum"})
                         .select("run_id", "sent_ms", "rows_so_far", "sum_so_far"))
    ends = pairs.select("run_id", "other_run_id", F.inline(F.array(
        F.struct((F.col("overlap_from_ms") - 1).alias("at_ms"), F.lit(-1).alias("sign")),
        F.struct(F.col("overlap_to_ms").alias("at_ms"), F.lit(1).alias("sign")))))
    during = (join_latest_before(ends, so_far, ["run_id"], "at_ms", "sent_ms", name="found")
              .groupBy("run_id", "other_run_id").agg(
                  F.sum(F.col("sign") * F.coalesce("found.rows_so_far", F.lit(0))).alias("rows_during"),
                  F.sum(F.col("sign") * F.coalesce("found.sum_so_far", F.lit(0))).alias("sum_during")))
    whole = so_far.groupBy("run_id").agg(F.max("rows_so_far").alias("rows"), F.max_by("sum_so_far", "sent_ms").alias("sum"))

    def mean(total: Column, rows: Column) -> Column:
        return F.when(rows > 0, total.cast("double") / rows)

    pair = ["run_id", "other_run_id"]
    return (pairs.join(shared, pair, "left").join(during, pair).join(whole, "run_id", "left").select(
        *pair, "overlap_from_ms", "overlap_to_ms", F.coalesce("shared_topics", F.lit(0)).alias("shared_topics"), "rows_during",
        mean(F.col("sum_during"), F.col("rows_during")).alias("mean_during_ms"),
        mean(F.col("sum") - F.col("sum_during"), F.col("rows") - F.col("rows_during")).alias("mean_otherwise_ms")))


REGRESSION_TERMS = ["intercept", "linger_ms", "batch_kib", "acks_all", "flink"]
# What makes each term a whole number.
WHOLE = {"batch_kib": 1024}


def solve_exactly(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The solution of a small square system in exact fractions; None if it isn't unique."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def regression_design(deliveries: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """One observation per run with an ok delivery: y = its mean latency (copies
    once) and the settings it was run with."""
    per_run = (ok_latencies(deliveries).groupBy("run_id")
               .agg(F.avg("latency_ms").alias("y")))
    return per_run.join(bench_runs, "run_id").select(
        "run_id", "y", F.lit(1.0).alias("intercept"),
        F.col("linger_ms").cast("double").alias("linger_ms"),
        (F.col("batch_size") / 1024.0).alias("batch_kib"),
        F.when(F.col("acks").isin("all", "-1"), 1.0).otherwise(0.0).alias("acks_all"),
        F.when(_engine() == "flink", 1.0).otherwise(0.0).alias("flink"))


def latency_regression_on_config(deliveries: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Least-squares fit of a run's mean latency on its producer and engine settings.

    The normal equations X'X and X'y (5 x 5 and 5 numbers) are summed in one
    distributed aggregation; only those 30 numbers reach the driver, where
    the system is solved.  X'X is summed in whole numbers and solved in
    fractions, so a setting that differs in one run of many still counts.
    Coefficients are NULL only when the minimiser is not unique.
    """
    spark = deliveries.sparkSession
    x = regression_design(deliveries, bench_runs)
    k = len(REGRESSION_TERMS)
    scale = [WHOLE.get(term, 1) for term in REGRESSION_TERMS]
    whole = [(F.col(t) * s).cast("decimal(12,0)") for t, s in zip(REGRESSION_TERMS, scale)]
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        sums.append(F.sum(whole[i].cast("double") * F.col("y")).alias(f"xy_{i}"))
        sums += [F.sum(whole[i] * whole[j]).alias(f"xx_{i}_{j}") for j in range(i, k)]
    row = x.agg(*sums).first()
    n = int(row["n"])
    xtx = [[Fraction(row[f"xx_{min(i, j)}_{max(i, j)}"] or 0) for j in range(k)] for i in range(k)]
    found = solve_exactly(xtx, [Fraction(row[f"xy_{i}"] or 0) for i in range(k)])
    coefs = [float(b * s) for b, s in zip(found, scale)] if found else [None] * k
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("runs", T.LongType())])
    return spark.createDataFrame([(t, c, n) for t, c in zip(REGRESSION_TERMS, coefs)], schema)


# --- jobs over a folder of log tables -------------------------------------------------

def restart_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restart_chains(read_table(spark, source_dir, "bench_runs"))


def engine_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return engine_comparison(read_table(spark, source_dir, "deliveries"),
                             read_table(spark, source_dir, "bench_runs"))


def producer_config_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return producer_config_cube(read_table(spark, source_dir, "deliveries"),
                                read_table(spark, source_dir, "bench_runs"))


def latency_regression_on_config_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency_regression_on_config(read_table(spark, source_dir, "deliveries"),
                                        read_table(spark, source_dir, "bench_runs"))


def load_latency_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_latency_curve(read_table(spark, source_dir, "deliveries"), read_table(spark, source_dir, "bench_runs"))


def compare_with_previous_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return compare_with_previous_run(read_table(spark, source_dir, "bench_runs"), read_table(spark, source_dir, "deliveries"))


def run_interference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_interference(read_table(spark, source_dir, "published"), read_table(spark, source_dir, "deliveries"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

RESTART_CHAINS_SQL = """
WITH RECURSIVE walk(run_id, cur, depth, path) AS (
  SELECT run_id, run_id, 0, [run_id] FROM bench_runs
  UNION ALL
  SELECT w.run_id, b.restart_of, w.depth + 1, list_append(w.path, b.restart_of)
  FROM walk w JOIN bench_runs b ON b.run_id = w.cur
  WHERE b.restart_of IS NOT NULL AND b.restart_of IN (SELECT run_id FROM bench_runs)
    AND NOT list_contains(w.path, b.restart_of)
),
ends AS (
  SELECT w.run_id, w.cur, w.depth,
         (SELECT b.restart_of IS NULL OR b.restart_of NOT IN (SELECT run_id FROM bench_runs)
          FROM bench_runs b WHERE b.run_id = w.cur) AS at_root
  FROM walk w
),
res AS (
  SELECT b.run_id, max(e.cur) FILTER (WHERE e.at_root) AS root_run_id,
         CAST(max(e.depth) FILTER (WHERE e.at_root) AS INTEGER) AS depth
  FROM bench_runs b LEFT JOIN ends e ON e.run_id = b.run_id GROUP BY b.run_id
)
SELECT r.run_id, r.root_run_id, r.depth,
       CASE WHEN r.root_run_id IS NOT NULL
            THEN (SELECT count(*) FROM res r2 WHERE r2.root_run_id = r.root_run_id) END AS chain_runs
FROM res r
"""

ENGINE_COMPARISON_SQL = f"""
WITH r AS (SELECT run_id, lower(trim(engine)) AS engine FROM bench_runs),
m AS (SELECT r.engine, count(*) AS messages FROM deliveries d JOIN r ON d.run_id = r.run_id GROUP BY r.engine),
l AS (SELECT r.engine, o.latency_ms FROM ({OK_LATENCIES_SQL}) o JOIN r ON o.run_id = r.run_id),
k AS (SELECT engine, latency_ms, row_number() OVER (PARTITION BY engine ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY engine) AS n FROM l),
s AS (SELECT engine, max(n) AS ok_rows, min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
             avg(latency_ms) AS mean_latency_ms FROM k GROUP BY engine)
SELECT e.engine, e.runs, coalesce(m.messages, 0) AS messages, coalesce(s.ok_rows, 0) AS ok_rows,
       s.p50_ms, s.mean_latency_ms
FROM (SELECT engine, count(*) AS runs FROM r GROUP BY engine) e
LEFT JOIN m ON e.engine = m.engine LEFT JOIN s ON e.engine = s.engine
"""

LOAD_LATENCY_CURVE_SQL = f"""
WITH d AS (
  SELECT run_id, floor(received_ms / 1000) AS second, bool_or(status = 'ok') AS ok,
         max(received_ms - sent_ms) FILTER (status = 'ok') AS latency_ms
  FROM ({DECODED_DELIVERIES_SQL}) GROUP BY run_id, topic, "partition", "offset", received_ms),
l AS (SELECT lower(trim(engine)) AS engine, d.*, count(*) OVER (PARTITION BY d.run_id, second) AS load
      FROM d JOIN bench_runs r ON d.run_id = r.run_id),
b AS (SELECT *, CAST(1 AS BIGINT) << (length(bin(load)) - 1) AS load_from FROM l),
k AS (SELECT *, row_number() OVER (PARTITION BY engine, load_from ORDER BY latency_ms NULLS LAST) AS rn,
             count(latency_ms) OVER (PARTITION BY engine, load_from) AS n FROM b)
SELECT engine, load_from, count(DISTINCT (run_id, second)) AS seconds, count(*) AS messages, count(*) FILTER (ok) AS ok_rows,
       min(latency_ms) FILTER (rn * 100 >= 50 * n) AS p50_ms, min(latency_ms) FILTER (rn * 100 >= 99 * n) AS p99_ms
FROM k GROUP BY engine, load_from
"""

COMPARE_WITH_PREVIOUS_RUN_SQL = f"""
WITH subs AS (
  SELECT DISTINCT run_id, trim(t) AS topic FROM (SELECT run_id, unnest(string_split(topics, ',')) AS t FROM bench_runs)
  WHERE length(trim(t)) > 0),
k AS (SELECT run_id, topic, latency_ms, row_number() OVER (PARTITION BY run_id, topic ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY run_id, topic) AS n FROM ({OK_LATENCIES_SQL})),
p AS (SELECT run_id, topic, min(latency_ms) FILTER (rn * 100 >= 50 * n) AS p50_ms,
             min(latency_ms) FILTER (rn * 100 >= 99 * n) AS p99_ms FROM k GROUP BY ALL),
c AS (SELECT run_id, topic, count(*) AS n FROM deliveries GROUP BY ALL),
f AS (SELECT s.run_id, s.topic, lower(trim(engine)) AS engine, started_at, coalesce(c.n, 0) / nullif(duration_s, 0) AS throughput_per_s,
             p50_ms, p99_ms
      FROM subs s JOIN bench_runs r ON s.run_id = r.run_id
      LEFT JOIN c ON s.run_id = c.run_id AND s.topic = c.topic LEFT JOIN p ON s.run_id = p.run_id AND s.topic = p.topic)
SELECT run_id, topic, lag(run_id) OVER w AS previous_run_id,
       throughput_per_s, throughput_per_s - lag(throughput_per_s) OVER w AS throughput_change,
       p50_ms, p50_ms - lag(p50_ms) OVER w AS p50_change_ms, p99_ms, p99_ms - lag(p99_ms) OVER w AS p99_change_ms
FROM f WINDOW w AS (PARTITION BY engine, topic ORDER BY started_at, run_id)
"""

PRODUCER_CONFIG_CUBE_SQL = f"""
SELECT b.acks, b.linger_ms, b.batch_size, count(DISTINCT o.run_id) AS runs, count(*) AS ok_rows,
       avg(o.latency_ms) AS mean_latency_ms
FROM ({OK_LATENCIES_SQL}) o JOIN bench_runs b ON o.run_id = b.run_id
GROUP BY CUBE (b.acks, b.linger_ms, b.batch_size)
"""

RUN_INTERFERENCE_SQL = f"""
WITH load AS (SELECT run_id, min(send_ms) AS a, max(send_ms) AS b FROM published GROUP BY run_id),
pair AS (
  SELECT x.run_id, y.run_id AS other_run_id, greatest(x.a, y.a) AS overlap_from_ms, least(x.b, y.b) AS overlap_to_ms
  FROM load x JOIN load y ON x.run_id <> y.run_id AND x.a <= y.b AND y.a <= x.b),
lat AS ({OK_LATENCIES_SQL})
SELECT p.*,
       (SELECT count(*) FROM (SELECT topic FROM published WHERE run_id = p.run_id
                              INTERSECT SELECT topic FROM published WHERE run_id = p.other_run_id)) AS shared_topics,
       count(latency_ms) FILTER (sent_ms BETWEEN overlap_from_ms AND overlap_to_ms) AS rows_during,
       avg(latency_ms) FILTER (sent_ms BETWEEN overlap_from_ms AND overlap_to_ms) AS mean_during_ms,
       avg(latency_ms) FILTER (NOT sent_ms BETWEEN overlap_from_ms AND overlap_to_ms) AS mean_otherwise_ms
FROM pair p LEFT JOIN lat ON lat.run_id = p.run_id GROUP BY ALL
"""
