"""The straight line under each group's points that comes closest to them.

Of all lines with no point below them, the closest one runs along the lower
convex hull: it is the edge over the points' mean time.  A point can be left out
as soon as it lies above the line between two others of its group, so every task
thins out its own points, and a group's few remaining ones meet at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comparisons of doubles this close are left to the exact step.
_ROUNDING = 1e-15


def thin_out(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop points that are surely above the lower hull of their group.

    Passes over all points end once one of them drops less than a sixteenth."""
    order = np.lexsort([y, x, group])
    group, x, y = group[order], x[order], y[order]
    lowest = np.ones(len(x), bool)
    lowest[1:] = (group[1:] != group[:-1]) | (x[1:] != x[:-1])
    group, x, y = group[lowest], x[lowest], y[lowest]
    while len(x) > 2:
        height = y.astype(float)
        before, after = (x[1:-1] - x[:-2]).astype(float), (x[2:] - x[1:-1]).astype(float)
        above = (height[1:-1] - height[:-2]) * after - (height[2:] - height[1:-1]) * before
        unsure = _ROUNDING * (np.abs(height[:-2]) + np.abs(height[1:-1]) + np.abs(height[2:])) * (np.abs(before) + np.abs(after))
        keep = np.ones(len(x), bool)
        keep[1:-1] = (group[:-2] != group[2:]) | (above <= unsure)
        group, x, y = group[keep], x[keep], y[keep]
        if keep.sum() * 16 > len(keep) * 15:
            break
    return group, x, y


def lower_hull(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the lower convex hull from left to right, in exact integers."""
    hull: list[tuple[int, int]] = []
    for x, y in sorted(points):
        if hull and hull[-1][0] == x:
            continue
        while len(hull) > 1 and ((hull[-1][1] - hull[-2][1]) * (x - hull[-1][0])
                                 >= (y - hull[-1][1]) * (hull[-1][0] - hull[-2][0])):
            hull.pop()
        hull.append((x, y))
    return hull


def closest_line_below(points: Iterable[tuple[int, int]], n: int, sum_x: int) -> tuple[Fraction, Fraction]:
    """Slope, and height at x = 0, of the highest line under ``n`` points at their mean x.

    ``points`` need only hold the lowest ones.  Where the mean lies on a corner,
    the edge to its left counts; points of one x have a level line."""
    hull = lower_hull(points)
    for (x1, y1), (x2, y2) in zip(hull, hull[1:]):
        if sum_x <= n * x2:
            slope = Fraction(y2 - y1, x2 - x1)
            return slope, y1 - slope * x1
    return Fraction(0), Fraction(hull[-1][1])


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = list(thin_out(*[np.append(h, c.to_numpy()) for h, c in zip(held, batch.columns)]))
    yield pa.RecordBatch.from_arrays([pa.array(h) for h in held], ["group", "x", "y"])


def _fit(key: tuple, rows: pa.Table) -> pa.Table:
    n, first_x, sum_x, sum_y = (int(rows[c][0].as_py()) for c in ("n", "first_x", "sum_x", "sum_y"))
    slope, at_zero = closest_line_below(zip(rows["x"].to_pylist(), rows["y"].to_pylist()), n, sum_x)
    return pa.table({"group": [key[0].as_py()], "n": [n], "start": [float(at_zero + slope * first_x)], "slope": [float(slope)],
                     "mean_above": [float((sum_y - slope * sum_x) / n - at_zero)]})


def floor_lines(points: DataFrame) -> DataFrame:
    """(group, n, start, slope, mean_above) for ``points`` of (group, x, y), all whole numbers
    without NULLs: the line's height at the group's first x, its slope, and the mean
    distance of the points from it."""
    points = points.toDF("group", "x", "y").select(*[F.col(c).cast("long") for c in ("group", "x", "y")])
    lowest = points.mapInArrow(_candidates, "group long, x long, y long")
    exact = "decimal(38,0)"
    sums = points.groupBy("group").agg(
        F.count("*").alias("n"), F.min("x").alias("first_x"), F.sum(F.col("x").cast("decimal(20,0)")).cast(exact).alias("sum_x"),
        F.sum(F.col("y").cast("decimal(20,0)")).cast(exact).alias("sum_y"))
    return (lowest.join(sums, "group").groupBy("group")
            .applyInArrow(_fit, "group long, n long, start double, slope double, mean_above double"))
