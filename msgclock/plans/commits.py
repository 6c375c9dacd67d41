"""Consumer offset commits: lag, cadence, rewinds and where a consumer resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.operators.asof import join_latest_before
from msgclock.operators.broadcast import checked_broadcast
from msgclock.operators.deliveries import drop_copies
from msgclock.operators.scan import ordered_scan
from msgclock.sources.tables import DELIVERY_COPY_KEY, read_table

PARTITION_KEY = ["run_id", "topic", "partition"]
# Commit sequence numbers are scanned in blocks of this many batches.
BATCH_BLOCK = 1024


def distinct_commits(offset_commits: DataFrame) -> DataFrame:
    """Commit rows with whole-row repeats removed (a commit is identified by its
    run, topic, partition and batch_id)."""
    return offset_commits.dropDuplicates([*PARTITION_KEY, "batch_id"])


def consumer_lag_per_partition(offset_commits: DataFrame, published: DataFrame) -> DataFrame:
    """At every commit, how far the group was behind the end of the partition's log.

    ``log_end`` is 1 + the largest acknowledged offset sent at or before the
    commit time.  This as-of lookup is a single ordered scan over the union
    of sends and commits per (run, topic, partition) in time order, sends
    first on equal times; a commit reads the running maximum offset of
    everything before it.
    """
    commits = distinct_commits(offset_commits).select(
        *PARTITION_KEY, "batch_id", "commit_ms", "committed_offset",
        F.col("commit_ms").alias("__t"), F.lit(1).alias("__kind"),
        F.lit(None).cast("long").alias("__sent_offset"))
    sends = (published.where(F.col("acked") & F.col("offset").isNotNull())
             .groupBy(*PARTITION_KEY, F.col("send_ms").alias("__t"))
             .agg(F.max("offset").alias("__sent_offset"))
             .select(*PARTITION_KEY, F.lit(None).cast("long").alias("batch_id"),
                     F.lit(None).cast("long").alias("commit_ms"),
                     F.lit(None).cast("long").alias("committed_offset"),
                     "__t", F.lit(0).alias("__kind"), "__sent_offset"))
    events = commits.unionByName(sends)
    scanned = ordered_scan(events, PARTITION_KEY, ["__t", "__kind", "batch_id"], "__t", 1000,
                           prior_maxes={"__end": "__sent_offset"})
    log_end = F.coalesce(F.col("__end") + 1, F.lit(0)).cast("long")
    return (scanned.where(F.col("__kind") == 1)
            .select(*PARTITION_KEY, "batch_id", "commit_ms", "committed_offset",
                    log_end.alias("log_end"), (log_end - F.col("committed_offset")).alias("lag")))


def commit_cadence(offset_commits: DataFrame) -> DataFrame:
    """Per run, topic and partition: commits, their span and the longest pause."""
    commits = distinct_commits(offset_commits).select(*PARTITION_KEY, "batch_id", "commit_ms")
    scanned = ordered_scan(commits, PARTITION_KEY, ["batch_id"], "batch_id", BATCH_BLOCK,
                           previous={"__prev_ms": "commit_ms"})
    return scanned.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("commits"), F.min("commit_ms").alias("first_commit_ms"),
        F.max("commit_ms").alias("last_commit_ms"),
        F.max(F.col("commit_ms") - F.col("__prev_ms")).alias("max_gap_ms"))


def commit_regressions(offset_commits: DataFrame) -> DataFrame:
    """Commits whose offset went backwards relative to the previous batch of the partition."""
    commits = distinct_commits(offset_commits).select(*PARTITION_KEY, "batch_id", "committed_offset")
    scanned = ordered_scan(commits, PARTITION_KEY, ["batch_id"], "batch_id", BATCH_BLOCK,
                           previous={"previous_offset": "committed_offset"})
    return (scanned.where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*PARTITION_KEY, "batch_id", "committed_offset", "previous_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("rewound")))


def resume_offsets_after_stop(offset_commits: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per run, topic and partition: the last committed offset, and how many distinct
    delivered offsets lie at or beyond it (read again after a restart)."""
    last = (offset_commits.groupBy(*PARTITION_KEY)
            .agg(F.max_by(F.struct("committed_offset", "commit_ms"), "batch_id").alias("__last"))
            .select(*PARTITION_KEY, F.col("__last.committed_offset").alias("resume_offset"),
                    F.col("__last.commit_ms").alias("last_commit_ms")))
    resume = checked_broadcast(last)
    pending = (deliveries.select(*PARTITION_KEY, "offset").join(resume, PARTITION_KEY, "inner")
               .where(F.col("offset") >= F.col("resume_offset"))
               .groupBy(*PARTITION_KEY).agg(F.count_distinct("offset").alias("pending_records")))
    return (resume.join(pending, PARTITION_KEY, "left")
            .select(*PARTITION_KEY, "resume_offset", "last_commit_ms",
                    F.coalesce("pending_records", F.lit(0)).alias("pending_records")))


def crash_replay_exposure(deliveries: DataFrame, offset_commits: DataFrame) -> DataFrame:
    """What a crash right after each delivery would cost: the offsets read since the last commit.

    The last commit is the latest one of the partition at or before the receipt.
    Without one, a restart reads from offset 0.  ``uncommitted`` is signed: at 0 or
    less the record had been committed before it was read (again).
    """
    received = drop_copies(deliveries.select(*DELIVERY_COPY_KEY))
    commits = distinct_commits(offset_commits).select(*PARTITION_KEY, "commit_ms", "batch_id", "committed_offset")
    joined = join_latest_before(received, commits, PARTITION_KEY, "received_ms", "commit_ms", ["batch_id"], "last")
    return joined.select(
        *DELIVERY_COPY_KEY, "last.batch_id", "last.committed_offset",
        (F.col("received_ms") - F.col("last.commit_ms")).alias("commit_age_ms"),
        (F.col("offset") + 1 - F.coalesce("last.committed_offset", F.lit(0))).alias("uncommitted"))


# --- jobs over a folder of log tables -------------------------------------------------

def consumer_lag_per_partition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consumer_lag_per_partition(read_table(spark, source_dir, "offset_commits"),
                                      read_table(spark, source_dir, "published"))


def commit_cadence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return commit_cadence(read_table(spark, source_dir, "offset_commits"))


def commit_regressions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return commit_regressions(read_table(spark, source_dir, "offset_commits"))


def resume_offsets_after_stop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resume_offsets_after_stop(read_table(spark, source_dir, "offset_commits"),
                                     read_table(spark, source_dir, "deliveries"))


def crash_replay_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crash_replay_exposure(read_table(spark, source_dir, "deliveries"),
                                 read_table(spark, source_dir, "offset_commits"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_DISTINCT_COMMITS_SQL = """
SELECT DISTINCT ON (run_id, topic, "partition", batch_id) * FROM offset_commits
"""

CONSUMER_LAG_PER_PARTITION_SQL = f"""
WITH c AS ({_DISTINCT_COMMITS_SQL}),
e AS (
  SELECT c.run_id, c.topic, c."partition", c.batch_id, c.commit_ms, c.committed_offset,
         coalesce((SELECT max(p."offset") FROM published p
                   WHERE p.acked AND p.run_id = c.run_id AND p.topic = c.topic
                     AND p."partition" = c."partition" AND p.send_ms <= c.commit_ms) + 1, 0) AS log_end
  FROM c)
SELECT *, log_end - committed_offset AS lag FROM e
"""

COMMIT_CADENCE_SQL = f"""
WITH c AS ({_DISTINCT_COMMITS_SQL}),
g AS (SELECT *, commit_ms - lag(commit_ms) OVER (PARTITION BY run_id, topic, "partition"
                                                 ORDER BY batch_id) AS gap FROM c)
SELECT run_id, topic, "partition", count(*) AS commits, min(commit_ms) AS first_commit_ms,
       max(commit_ms) AS last_commit_ms, max(gap) AS max_gap_ms
FROM g GROUP BY ALL
"""

COMMIT_REGRESSIONS_SQL = f"""
WITH c AS ({_DISTINCT_COMMITS_SQL}),
g AS (SELECT *, lag(committed_offset) OVER (PARTITION BY run_id, topic, "partition"
                                             ORDER BY batch_id) AS previous_offset FROM c)
SELECT run_id, topic, "partition", batch_id, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound
FROM g WHERE committed_offset < previous_offset
"""

RESUME_OFFSETS_AFTER_STOP_SQL = """
WITH l AS (SELECT run_id, topic, "partition", arg_max(committed_offset, batch_id) AS resume_offset,
                  arg_max(commit_ms, batch_id) AS last_commit_ms
           FROM offset_commits GROUP BY ALL)
SELECT l.run_id, l.topic, l."partition", l.resume_offset, l.last_commit_ms,
       (SELECT count(DISTINCT d."offset") FROM deliveries d
        WHERE d.run_id = l.run_id AND d.topic = l.topic AND d."partition" = l."partition"
          AND d."offset" >= l.resume_offset) AS pending_records
FROM l
"""

CRASH_REPLAY_EXPOSURE_SQL = f"""
WITH c AS ({_DISTINCT_COMMITS_SQL}),
latest AS (SELECT run_id, topic, "partition", commit_ms, max(batch_id) AS batch_id, arg_max(committed_offset, batch_id) AS committed_offset
           FROM c GROUP BY ALL),
d AS (SELECT DISTINCT run_id, topic, "partition", "offset", received_ms FROM deliveries)
SELECT d.*, latest.batch_id, latest.committed_offset, received_ms - commit_ms AS commit_age_ms,
       "offset" + 1 - coalesce(latest.committed_offset, 0) AS uncommitted
FROM d ASOF LEFT JOIN latest ON d.run_id = latest.run_id AND d.topic = latest.topic AND d."partition" = latest."partition"
  AND d.received_ms >= latest.commit_ms
"""
