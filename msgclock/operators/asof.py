"""As-of join: to each row, the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgclock.operators.scan import ordered_scan


def join_latest_before(df: DataFrame, other: DataFrame, keys: Sequence[str], time: str, other_time: str,
                       ties: Sequence[str] = (), name: str = "latest") -> DataFrame:
    """``df`` with the column ``name``: the row of ``other`` (as a struct of its columns) that
    agrees in ``keys`` and has the greatest ``other_time`` not above ``time``; NULL without one.

    A NULL key agrees with NULL.  Among equal times the greatest in ``ties`` counts.  Both tables go through one
    ordered scan, in which a row reads the greatest of what came before it.  The
    scan's range buckets split a key with many rows, and even one busy instant.
    """
    keys = list(keys)
    rest = [c for c in other.columns if c not in {*keys, other_time, *ties}]
    found = F.struct(other_time, *ties, *rest)
    own = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    rows = df.select(*keys, F.col(time).alias("__time"), F.lit(1).alias("__kind"), F.xxhash64(own).alias("__any"),
                     own.alias("__row"), F.lit(None).cast(other.select(found).schema[0].dataType).alias("__found"))
    others = other.select(*keys, F.col(other_time).alias("__time"), F.lit(0).alias("__kind"), F.lit(0).cast("long").alias("__any"),
                          F.lit(None).cast(df.select(own).schema[0].dataType).alias("__row"), found.alias("__found"))
    scanned = ordered_scan(rows.union(others), keys, ["__time", "__kind", "__any"], "__time", 1000,
                           prior_maxes={"__latest": "__found"})
    return scanned.where("__kind = 1").select("__row.*", F.col("__latest").alias(name))
