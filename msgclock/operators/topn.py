"""The first n rows of every group in a given order, without hot groups in one task.

A plain ``row_number`` window sends every row of a group to one task, so a
run holding a third of the log would be sorted by a single core.  Instead:

1. **Prune.**  A leading order column is cut into buckets and rows are counted
   per (group, bucket) with a map-side combined aggregate.  A running sum
   over the few bucket counts of each group gives the last bucket that still
   holds one of the first n rows; everything after it is filtered out.  Only
   the per-group cut-offs (one row per group) are joined back, broadcast
   after their size is measured.
2. **Rank in two phases.**  The surviving rows are salted across ``salt``
   sub-groups; each sub-group keeps its own first n, and the final rank
   runs over at most ``salt * n`` rows per group.

The result is exact: every row of the first n survives both steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgclock.functions.timeutil import floor_to
from msgclock.operators.broadcast import checked_broadcast
from msgclock.session import task_count

DEFAULT_SALT = 16
# A task ranks the groups that keep about so many rows in all.
ROWS_PER_TASK = 250_000


def bucket_counts(df: DataFrame, group_cols: Sequence[str], lead: Column,
                  bucket_width: int = 1000) -> DataFrame:
    """Rows per (group, bucket of ``lead``): the small histogram the pruning step uses.

    Map-side combined, so only one row per group and bucket is shuffled.
    It can be computed once and shared, e.g. to also give per-group counts.
    """
    return (df.groupBy(*group_cols, floor_to(lead, bucket_width).alias("__bucket"))
            .agg(F.count(F.lit(1)).alias("__rows")))


def first_n_per_group(df: DataFrame, n: int, group_cols: Sequence[str],
                      order: Sequence[Column], lead: Column | None = None,
                      bucket_width: int = 1000, salt: int = DEFAULT_SALT,
                      rank_col: str = "rank", counts: DataFrame | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n in ``rank_col``.

    ``lead`` is a numeric column that never decreases along ``order`` (the
    first sort key, or its negation for a descending sort); when given, whole
    buckets of ``bucket_width`` beyond the n-th row are pruned before any
    ranking.  ``counts`` may pass a histogram already computed by
    ``bucket_counts`` with the same lead and width.  Ties in ``order`` are
    broken arbitrarily.
    """
    group_cols = list(group_cols)
    if n <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("long")).limit(0)

    if lead is not None:
        bucket = "__bucket"
        with_bucket = df.withColumn(bucket, floor_to(lead, bucket_width))
        if counts is None:
            counts = bucket_counts(df, group_cols, lead, bucket_width)
        w = (Window.partitionBy(*group_cols).orderBy(bucket)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cutoffs = (counts
                   .withColumn("__before", F.sum("__rows").over(w) - F.col("__rows"))
                   .where(F.col("__before") < n)
                   .groupBy(*group_cols).agg(F.max(bucket).alias("__cut")))
        cutoffs = checked_broadcast(cutoffs)
        # Null-safe equality keeps groups whose key is NULL.
        cond = [with_bucket[c].eqNullSafe(cutoffs[c]) for c in group_cols]
        df = (with_bucket.join(cutoffs, cond, "inner")
              .where(F.col(bucket) <= F.col("__cut"))
              .select(*[with_bucket[c] for c in with_bucket.columns if c != bucket]))

    if salt > 1:
        salt_col = "__salt"
        salted = df.withColumn(salt_col, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt)))
        w1 = Window.partitionBy(*group_cols, salt_col).orderBy(*order)
        df = (salted.withColumn("__r1", F.row_number().over(w1))
              .where(F.col("__r1") <= n).drop("__r1", salt_col))

    if lead is not None:
        df = df.repartition(task_count(df.sparkSession, cutoffs.count() * n, ROWS_PER_TASK), *group_cols)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w2).cast("long"))
              .where(F.col(rank_col) <= n))
