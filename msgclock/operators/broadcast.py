"""Broadcast a side of a join only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgclock.session import cut_lineage

# Largest row count broadcast to every executor.  The sides broadcast by the
# jobs are per-run or per-topic tables of a few narrow columns, so this keeps
# the broadcast well under the default 8 GB limit even for wide rows.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, count it, and mark it for
    broadcast when it has at most ``max_rows`` rows.

    Beyond the bound the table is returned unmarked and the planner falls
    back to a shuffle join.  Checkpointing first means the count and the join
    read the same stored rows and the lineage is cut, so a lost executor does
    not recompute the aggregate that produced it.
    """
    stored = cut_lineage(df)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored
