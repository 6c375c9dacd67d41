"""Join of rows whose intervals overlap, as an equi-join on stretches of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgclock.functions.timeutil import floor_div


def join_overlapping(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str],
                     width: int, keys: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows that agree in ``keys`` and whose intervals share a point, each pair once.

    A span names the columns of an interval's first and last point, both included.
    Intervals are cut at multiples of ``width`` and meet in the stretches that both
    touch; a pair counts only in the one where the later of the two begins.  So an
    interval is sent once for each stretch: choose a width near the usual length.
    Rows with a NULL or a last point before the first match nothing.  Apart from
    ``keys`` the tables must not share column names.
    """
    def cut(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        stretches = F.sequence(floor_div(span[0], width), floor_div(span[1], width))
        return df.where(F.col(span[0]) <= F.col(span[1])).withColumn("__stretch", F.explode(stretches))

    later = F.greatest(left_span[0], right_span[0])
    return (cut(left, left_span).join(cut(right, right_span), [*keys, "__stretch"])
            .where((F.col(left_span[0]) <= F.col(right_span[1])) & (F.col(right_span[0]) <= F.col(left_span[1]))
                   & (floor_div(later, width) == F.col("__stretch")))
            .drop("__stretch"))
