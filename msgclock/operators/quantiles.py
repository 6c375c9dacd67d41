"""Exact nearest-rank percentiles per group, computed on value counts.

Percentile p of a group is the smallest value L such that at least p percent
of the group's values are <= L.  Rows are first collapsed to
(group, value, count) by a map-side combined aggregate, so the ranking window
sees one row per distinct value -- bounded by the range of latencies in
milliseconds, not by the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_fraction(p: float | str | Fraction) -> Fraction:
    return Fraction(str(p)) if not isinstance(p, Fraction) else p


def nearest_rank_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             percents: Mapping[str, float | str],
                             rows_col: str | None = "rows",
                             max_col: str | None = None,
                             times_col: str | None = None) -> DataFrame:
    """One row per group with a column per entry of ``percents`` (name -> percent).

    The rank test is done in exact integer arithmetic: ``cum * d >= p * d * n``
    with ``p * d`` an integer, so 99.9 compares exactly.  NULL values are
    ignored.  With ``times_col``, each row stands for that many equal ones.
    """
    group_cols = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg((F.sum(times_col) if times_col else F.count(F.lit(1))).alias("__n")))
    running = (Window.partitionBy(*group_cols).orderBy(value_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*group_cols)
    ranked = (counts.withColumn("__cum", F.sum("__n").over(running))
                    .withColumn("__total", F.sum("__n").over(whole)))
    aggs = []
    if rows_col:
        aggs.append(F.max("__total").alias(rows_col))
    for name, p in percents.items():
        frac = _as_fraction(p) / 100
        num, den = frac.numerator, frac.denominator
        reached = F.col("__cum") * F.lit(den) >= F.col("__total") * F.lit(num)
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(name))
    if max_col:
        aggs.append(F.max(value_col).alias(max_col))
    return ranked.groupBy(*group_cols).agg(*aggs)
