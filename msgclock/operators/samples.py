"""Counts, throughput, latest-latency-per-message and the latency sample summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgclock.functions.payload import OK
from msgclock.operators.deliveries import decode_deliveries, with_latency
from msgclock.operators.topn import bucket_counts, first_n_per_group
from msgclock.sources.tables import ARRIVAL_ORDER

# The measuring job admits the first 4,999 records of a run into its sample.
DEFAULT_SAMPLE_SLOTS = 4999


def arrival_order() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL_ORDER]


def message_count(messages: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Messages received per group, counted before decoding: repeats and bad payloads included."""
    return messages.groupBy(*by).agg(F.count(F.lit(1)).alias("message_count"))


def truncating_div(a: Column, b: Column) -> Column:
    """Exact integer division truncating toward zero (-7 div 2 = -3); NULL when b is 0 or NULL."""
    return F.call_function("div", a.cast("long"), F.when(b != 0, b.cast("long")))


def exact_sum(values: Column | str) -> Column:
    """Sum of bigints as a decimal, which no number of them can exceed (``F.sum`` fails there)."""
    return F.sum((F.col(values) if isinstance(values, str) else values).cast("decimal(20,0)"))


def integer_throughput(count: Column, duration_s: Column) -> Column:
    """Messages per second as the measuring harness reports it: ``count div duration_s``.

    NULL when the duration is unknown (NULL) or not positive.
    """
    return F.when(duration_s > 0, truncating_div(count, duration_s)).cast("long")


def arrival_histogram(messages: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Deliveries per run and second of consumer clock (``__bucket``, ``__rows``).

    Small (runs x seconds), it both prunes the first-arrivals ranking and
    gives each run's message count without another pass over the log.
    """
    return bucket_counts(messages, by, F.col("received_ms"), 1000)


def first_arrivals(messages: DataFrame, n: int = DEFAULT_SAMPLE_SLOTS,
                   by: Sequence[str] = ("run_id",),
                   order_cols: Sequence[str] = ARRIVAL_ORDER, prune: bool = True,
                   histogram: DataFrame | None = None) -> DataFrame:
    """The first ``n`` deliveries of each run in arrival order, numbered from 1 in ``arrival``.

    Arrival order is (received_ms, topic, partition, offset); whole-row
    repeats are separate deliveries and tie.  With ``prune``, buckets of one
    second of consumer clock after the n-th arrival are dropped before any
    ranking (``histogram`` may pass ``arrival_histogram`` of the same rows);
    without it -- for input already bounded, like one micro-batch -- only
    the salted two-phase ranking runs.  ``order_cols`` must start with
    ``received_ms``.
    """
    return first_n_per_group(messages, n, by, [F.col(c).asc() for c in order_cols],
                             lead=F.col(order_cols[0]) if prune else None, bucket_width=1000,
                             rank_col="arrival", counts=histogram)


def latest_latency(latencies: DataFrame, order_col: Column | None = None,
                   by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per run and message number, the latency of the latest arrival (last write wins).

    ``order_col`` orders arrivals; by default the arrival order struct.
    Also returns ``deliveries`` (rows per key) and ``last_received_ms``.
    """
    if order_col is None:
        order_col = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (latencies.groupBy(*by, "message_no")
            .agg(F.max_by(F.struct("latency_ms", "received_ms"), order_col).alias("__last"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select(*by, "message_no",
                    F.col("__last.latency_ms").alias("latency_ms"),
                    F.col("__last.received_ms").alias("last_received_ms"),
                    "deliveries"))


def sample_summary(sample: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Size, total and integer mean (truncated toward zero) of a latency sample.

    A message without a latency counts in the size alone; a total beyond a bigint is NULL."""
    agg = sample.groupBy(*by).agg(F.count(F.lit(1)).alias("sample_size"), exact_sum("latency_ms").alias("__total"))
    return agg.select(*by, "sample_size", F.col("__total").try_cast("long").alias("total_latency_ms"),
                      F.call_function("div", "__total", F.col("sample_size").cast("decimal(20,0)")).alias("avg_latency_ms"))


def sample_slots(messages: DataFrame, n: int = DEFAULT_SAMPLE_SLOTS,
                 by: Sequence[str] = ("run_id",),
                 order_cols: Sequence[str] = ARRIVAL_ORDER,
                 histogram: DataFrame | None = None) -> DataFrame:
    """The ok deliveries among the first ``n`` arrivals of each run, with latency.

    Every arrival takes a slot whatever its payload; slots holding a bad
    payload add nothing.  Columns: ``by``, order columns, arrival,
    message_no, sent_ms, latency_ms.
    """
    cols = list(dict.fromkeys([*by, *order_cols]))
    slots = first_arrivals(messages.select(*cols, "value"), n, by, order_cols, histogram=histogram)
    decoded = decode_deliveries(slots, keep=[*cols, "arrival"])
    return with_latency(decoded.where(F.col("status") == OK)).drop("status")


def latency_sample(messages: DataFrame, n: int = DEFAULT_SAMPLE_SLOTS,
                   by: Sequence[str] = ("run_id",),
                   order_cols: Sequence[str] = ARRIVAL_ORDER,
                   histogram: DataFrame | None = None) -> DataFrame:
    """The sample of the measuring job: among the first ``n`` arrivals of a run,
    the ok ones, and for each message number the latency of its latest one.

    Bad payloads and duplicates use up slots, so the sample can hold fewer
    than ``n`` messages.  Columns: ``by``, message_no, latency_ms.
    """
    ok = sample_slots(messages, n, by, order_cols, histogram)
    return (ok.groupBy(*by, "message_no")
              .agg(F.max_by("latency_ms", "arrival").alias("latency_ms")))
