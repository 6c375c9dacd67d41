"""Spark session settings and the shared scratch folder used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for any timestamp that is rendered,
# adaptive execution so shuffle sizes, broadcast decisions and skewed
# partitions are re-planned from runtime statistics, and the RocksDB state
# store so streaming state (one row per record for de-duplication) lives off
# the JVM heap and spills to local disk, with changelog checkpoints.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Read splits and post-shuffle partitions of about 256 MB: large enough to
    # keep task counts manageable on a multi-terabyte log, small enough to fit
    # an executor core's memory share without spilling.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    # Stored intermediate results go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "msgclock",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[N]``.  ``shuffle_partitions`` is the starting number of shuffle
    partitions, which adaptive execution coalesces toward the advisory
    size: set it to about the shuffled bytes / 256 MB of the largest job (tens
    of thousands for a full 100 TB log).  Streaming queries keep the number
    they were first started with in their checkpoint (it is the number of
    state store partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session (``setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Only when none is set and Spark runs
    in local mode (one machine, as in tests) is a fresh scratch folder
    created and set; on a cluster a machine-local folder would be invisible
    to the executors, so the job stops with an error instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir (or call "
                "sparkContext.setCheckpointDir) to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="msgclock-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a fresh lineage,
    so a lost executor never recomputes what produced it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """How many partitions ``rows`` need so that a task's memory doesn't grow with them;
    at least the session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/msgclock/{name}-{uuid.uuid4().hex[:12]}"
