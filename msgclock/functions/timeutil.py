"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000


# The first and last millisecond of the years 1 to 9999, UTC.
TIMESTAMP_RANGE_MS = (-62135596800000, 253402300799999)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms: Column | str, width: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``width`` (toward minus infinity);
    NULL where that is below the smallest bigint."""
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(width).cast("long")))


def floor_div(ms: Column | str, width: Column | int) -> Column:
    """Exact integer division rounding toward minus infinity (``-1 // 10 == -1``)."""
    ms = _col(ms)
    w = width if isinstance(width, Column) else F.lit(width).cast("long")
    return F.call_function("div", ms - F.pmod(ms, w), w).cast("long")


def epoch_micros(df: DataFrame, ts: str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a timestamp column.

    A TIMESTAMP_NTZ (wall-clock time without zone) is read as UTC; a
    TIMESTAMP is already an instant.  Either way the result does not depend
    on the session time zone.
    """
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
    return F.unix_micros(F.col(ts))


def epoch_ms(ts: Column | str) -> Column:
    """A TIMESTAMP as whole epoch milliseconds, truncated (``unix_millis``)."""
    return F.unix_millis(_col(ts))


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def utc_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant (millisecond precision); NULL outside
    the years 1 to 9999, such as for a clock in nanoseconds."""
    ms = _col(ms)
    return F.timestamp_millis(F.when(ms.between(*TIMESTAMP_RANGE_MS), ms))


def received_clock(mode: str = "row") -> Column:
    """The consumer's wall clock in epoch milliseconds when a record is processed.

    ``row`` reads the clock for every row, like a per-record callback would;
    ``batch`` uses one value per query or micro-batch (``current_timestamp``),
    which is reproducible within a batch but hides time spent inside it.
    """
    if mode == "row":
        return F.call_function("reflect", F.lit("java.lang.System"),
                               F.lit("currentTimeMillis")).cast("long")
    if mode == "batch":
        return F.unix_millis(F.current_timestamp())
    raise ValueError(f"unknown clock mode {mode!r}")
