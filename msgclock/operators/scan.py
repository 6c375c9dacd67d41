"""Ordered scans (row numbers, running sums and maxima, previous values) per group,
without sending a whole group to one task.

A window ``partitionBy(run_id).orderBy(...)`` sorts all of a run's rows in a
single task.  Here the rows are cut into buckets that are contiguous in the
order.  Each (group, bucket) is scanned by its own window; a small
per-bucket summary table -- one row per group and bucket -- is scanned per
group to give what came before each bucket; the two are joined on
(group, bucket).

Buckets are, by default, the partitions of a range partitioning on
(group, order columns): Spark samples the key distribution and cuts equal
shares, splitting even rows with the same leading value by the remaining
order columns, so no bucket holds more than its share however hot one run
or one instant is.  The bucketed rows are stored once in the checkpoint
folder.  ``buckets="time"`` instead cuts the leading column into fixed
widths (no sampling, no stored copy; a bucket then holds whatever arrived
in that slice).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgclock.functions.timeutil import floor_to
from msgclock.session import cut_lineage

_B = "__bucket"


def ordered_scan(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 lead: str, width: int, *,
                 row_number: str | None = None,
                 running_sums: Mapping[str, str] | None = None,
                 prior_maxes: Mapping[str, str] | None = None,
                 previous: Mapping[str, str] | None = None,
                 buckets: str = "range", num_buckets: int | None = None) -> DataFrame:
    """Add ordered-scan columns to ``df``.

    ``order_cols`` are sorted ascending and must start with ``lead``, a
    numeric column (cut into buckets of ``width`` when ``buckets="time"``).
    With ``buckets="range"`` there are ``num_buckets`` range partitions
    (default: the session's shuffle partitions).  Ties in the order are
    broken arbitrarily but consistently within one scan.

    Rows with a NULL in ``group_cols`` form groups like any other value.

    * ``row_number``: name of a 1-based row number per group.
    * ``running_sums``: output name -> column; sum over the rows up to and
      including the current one.
    * ``prior_maxes``: output name -> column; maximum over the rows strictly
      before the current one (NULL for the first).
    * ``previous``: output name -> column; the value of the previous row
      (NULL for the first).
    """
    group_cols = list(group_cols)
    running_sums = dict(running_sums or {})
    prior_maxes = dict(prior_maxes or {})
    previous = dict(previous or {})
    order = [F.col(c).asc() for c in order_cols]

    if buckets == "range":
        n = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Range boundaries come from a sample whose rows depend on arrival
        # order after a shuffle, so the assignment is stored once: the
        # windows, the bucket table and any task retried later all see the
        # same buckets.
        data = cut_lineage(df.repartitionByRange(n, *[F.col(c).asc() for c in [*group_cols, *order_cols]])
                           .withColumn(_B, F.spark_partition_id().cast("long")))
    elif buckets == "time":
        data = df.withColumn(_B, floor_to(F.col(lead), width))
    else:
        raise ValueError(f"buckets must be 'range' or 'time', not {buckets!r}")
    part = [*group_cols, _B]
    w_run = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    w_prior = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    w_rank = Window.partitionBy(*part).orderBy(*order)

    inner: dict[str, Column] = {"__rn_in": F.row_number().over(w_rank)}
    for name, col in running_sums.items():
        inner[f"__sum_in_{name}"] = F.sum(F.col(col)).over(w_run)
    for name, col in prior_maxes.items():
        inner[f"__max_in_{name}"] = F.max(F.col(col)).over(w_prior)
    for name, col in previous.items():
        inner[f"__prev_in_{name}"] = F.lag(F.col(col)).over(w_rank)
    scanned = data.withColumns(inner)

    # One row per (group, bucket): totals and the bucket's last values.
    last_key = F.struct(*[F.col(c) for c in order_cols])
    aggs = [F.count(F.lit(1)).alias("__cnt")]
    aggs += [F.sum(F.col(c)).alias(f"__bsum_{n}") for n, c in running_sums.items()]
    aggs += [F.max(F.col(c)).alias(f"__bmax_{n}") for n, c in prior_maxes.items()]
    aggs += [F.max_by(F.col(c), last_key).alias(f"__blast_{n}") for n, c in previous.items()]
    bucket_table = data.groupBy(*part).agg(*aggs)

    w_before = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    w_b = Window.partitionBy(*group_cols).orderBy(_B)
    before: dict[str, Column] = {"__cnt_before": F.coalesce(F.sum("__cnt").over(w_before), F.lit(0))}
    for n in running_sums:
        before[f"__sum_before_{n}"] = F.coalesce(F.sum(f"__bsum_{n}").over(w_before), F.lit(0))
    for n in prior_maxes:
        before[f"__max_before_{n}"] = F.max(f"__bmax_{n}").over(w_before)
    for n in previous:
        before[f"__last_before_{n}"] = F.lag(f"__blast_{n}").over(w_b)
    prefixes = bucket_table.withColumns(before).select(
        *[F.col(c).alias(f"__of_{c}") for c in part], *before.keys())

    # Rows without a group key are a group of their own.
    joined = scanned.join(prefixes, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in part], "inner")
    out: dict[str, Column] = {}
    if row_number:
        out[row_number] = (F.col("__cnt_before") + F.col("__rn_in")).cast("long")
    for n in running_sums:
        out[n] = F.col(f"__sum_before_{n}") + F.col(f"__sum_in_{n}")
    for n in prior_maxes:
        out[n] = F.greatest(F.col(f"__max_before_{n}"), F.col(f"__max_in_{n}"))
    for n in previous:
        out[n] = F.when(F.col("__rn_in") == 1, F.col(f"__last_before_{n}")) \
                  .otherwise(F.col(f"__prev_in_{n}"))
    result = joined.withColumns(out)
    return result.select(*df.columns, *out.keys())
