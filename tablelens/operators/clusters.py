"""k-means over a few numeric columns, from spread starting centres and checked between several starts.

Each pass is one aggregation over the rows for all starts together; only k centres for each start
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

STARTS = 4
#: Passes end when no centre moves further, in units of the columns.
TOLERANCE = 1e-4

Centre = tuple[float, ...]


def _distance(point: Sequence[Column], centre: Centre) -> Column:
    """Squared Euclidean distance."""
    total = F.lit(0.0)
    for x, c in zip(point, centre):
        total = total + (x - F.lit(c)) * (x - F.lit(c))
    return total


def nearest_centre(cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """struct (distance, cluster) of the nearest centre; ties go to the first."""
    point = [F.col(c) for c in cols]
    return F.array_min(F.array(*(F.struct(_distance(point, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres))))


def _spread_centres(df: DataFrame, cols: Sequence[str], k: int, starts: int) -> list[list[Centre]]:
    """k rows for each start, each drawn with a chance that grows with the squared distance from those before.

    A row's exponential random number, divided by its distance, is smallest with just that chance. The
    number follows from the row's values, so equal rows count once and a repeated task draws the same.
    """
    found: list[list[Centre]] = [[] for _ in range(starts)]
    for _ in range(k):
        draws = []
        for start, centres in enumerate(found):
            uniform = (F.pmod(F.xxhash64(F.lit(start), F.lit(len(centres)), *cols), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            weight = nearest_centre(cols, centres)["distance"] if centres else F.lit(1.0)
            draws.append(F.min(F.when(weight > 0, F.struct((-F.log(uniform) / weight).alias("draw"), *cols))).alias(f"s{start}"))
        row = df.agg(*draws).first()
        for start, centres in enumerate(found):
            if row[f"s{start}"] is not None:
                centres.append(tuple(row[f"s{start}"][1:]))
    return found


def _assigned(points: DataFrame, centres: Mapping[int, Sequence[Centre]]) -> list[Row]:
    """For each start and cluster: its number of rows, their squared distances, their mean and the farthest of them.

    Each batch of rows is added up where it is read, so only a few sums are grouped.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            out = []
            for start, own in centres.items():
                distances = sum((rows[:, i, None] - c) ** 2 for i, c in enumerate(np.array(own).T))
                nearest, least = distances.argmin(axis=1), distances.min(axis=1)
                for cluster in np.unique(nearest).tolist():
                    inside = nearest == cluster
                    cost, members = least[inside], rows[inside]
                    far = max(members[cost == cost.max()].tolist())
                    out.append({"start": start, "cluster": cluster, "n": len(members), "cost": cost.sum(), "total": members.sum(axis=0).tolist(), "distance": cost.max(), "far": far})
            yield pa.RecordBatch.from_pylist(out, schema)

    numbers = pa.list_(pa.float64())
    schema = pa.schema({"start": pa.int32(), "cluster": pa.int32(), "n": pa.int64(), "cost": pa.float64(), "total": numbers, "distance": pa.float64(), "far": numbers})
    sums = points.mapInArrow(add_up, "start int, cluster int, n long, cost double, total array<double>, distance double, far array<double>")
    mean = F.array(*(F.sum(F.get("total", F.lit(i))) / F.sum("n") for i in range(len(points.columns))))
    return sums.groupBy("start", "cluster").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), mean.alias("mean"), F.max(F.struct("distance", "far")).alias("far")).collect()


def fit_clusters(df: DataFrame, cols: Sequence[str], k: int, starts: int = STARTS, tolerance: float = TOLERANCE) -> list[Centre]:
    """Centres of k clusters of the rows (fewer if there are fewer distinct points), largest cluster first.

    Every centre is the mean of the rows that are nearest to it, up to tolerance. An emptied cluster
    starts again at the row farthest from its centre. Of all starts, the one with the smallest sum of
    squared distances is returned. No column may hold a gap.
    """
    points = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    centres = _spread_centres(points, cols, k, starts)
    if not centres[0]:
        return []
    moving = set(range(starts))
    costs, sizes = [0.0] * starts, [[0] * len(c) for c in centres]
    while moving:
        sums = _assigned(points, {s: centres[s] for s in sorted(moving)})
        for start in sorted(moving):
            own = {r["cluster"]: r for r in sums if r["start"] == start}
            far = sorted(((r["far"]["distance"], *r["far"]["far"]) for r in own.values()), reverse=True)
            costs[start], sizes[start] = sum(r["cost"] for r in own.values()), [own[i]["n"] if i in own else 0 for i in range(len(centres[start]))]
            moved = [tuple(own[i]["mean"]) if i in own else far.pop(0)[1:] for i in range(len(centres[start]))]
            shift = max(sum((a - b) ** 2 for a, b in zip(old, new)) ** 0.5 for old, new in zip(centres[start], moved))
            if len(own) == len(moved) and shift <= tolerance:
                moving.discard(start)
            else:
                centres[start] = moved
    best = min(range(starts), key=lambda s: (costs[s], centres[s]))
    return [c for _, c in sorted(zip(sizes[best], centres[best]), reverse=True)]
