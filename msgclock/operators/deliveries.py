"""Building blocks over the delivery log: decoding, copies and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgclock.functions.payload import OK, with_decoded
from msgclock.functions.timeutil import received_clock, utc_timestamp
from msgclock.sources.tables import DELIVERY_COPY_KEY


def decode_deliveries(deliveries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Deliveries with ``message_no``, ``sent_ms`` and ``status`` decoded from ``value``.

    ``keep`` selects the delivery columns carried along (default: all but
    ``value`` and ``key``), so the wide payload text is dropped right after
    parsing and never shuffled.
    """
    if keep is None:
        keep = [c for c in deliveries.columns if c not in ("value", "key")]
    return with_decoded(deliveries.select(*keep, "value")).drop("value")


def with_received(df: DataFrame, clock: str = "row", name: str = "received_ms") -> DataFrame:
    """Stamp each consumed record with the consumer clock when it is processed: per
    row (``"row"``) or once per query or micro-batch (``"batch"``).
    Store the stamped rows before reusing them; the clock changes on every run."""
    return df.withColumn(name, received_clock(clock))


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Attach ``event_time``: the payload's send time as a TIMESTAMP, for event-time windows."""
    return decoded.withColumn("event_time", utc_timestamp("sent_ms"))


def with_latency(decoded: DataFrame) -> DataFrame:
    """``latency_ms = received_ms - sent_ms``: signed, never clamped; NULL without ``sent_ms``
    and where the difference exceeds a bigint."""
    return decoded.withColumn("latency_ms", F.try_subtract("received_ms", "sent_ms"))


def drop_copies(df: DataFrame) -> DataFrame:
    """Count whole-row repeats once: rows equal in run, topic, partition, offset
    and received_ms are copies of one delivery.

    The shuffle is keyed by all five columns, so one large run is spread over
    many tasks, and duplicates are already removed map-side before it.
    """
    return df.dropDuplicates(DELIVERY_COPY_KEY)


def ok_latencies(deliveries: DataFrame, copies_once: bool = True,
                 keep: list[str] | None = None) -> DataFrame:
    """Ok deliveries with ``message_no``, ``sent_ms`` and ``latency_ms``.

    With ``copies_once`` whole-row repeats count once.  Decoding happens
    before the de-duplication shuffle so only numbers cross the network.
    """
    base = ["run_id", "topic", "partition", "offset", "received_ms"]
    cols = list(dict.fromkeys(base + (keep or [])))
    decoded = decode_deliveries(deliveries, keep=cols)
    ok = decoded.where(F.col("status") == OK).drop("status")
    if copies_once:
        ok = drop_copies(ok)
    return with_latency(ok)
