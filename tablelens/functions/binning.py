"""Right-closed interval bins ``(lo, hi]`` over a fixed, increasing list of edges.

A value on the lowest edge, outside the edges, NULL or NaN gets no bin. Spark's
``Bucketizer`` and ``width_bucket`` are left-closed, so they would misplace every
value that sits exactly on an edge; this expression is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def step_edges(start: float, stop: float, step: float) -> list[float]:
    """Edges start, start + step, ..., stop (inclusive)."""
    n = int(round((stop - start) / step))
    return [float(start + i * step) for i in range(n + 1)]


def check_edges(edges: Sequence[float]) -> list[float]:
    out = [float(e) for e in edges]
    if len(out) < 2 or any(b <= a for a, b in zip(out, out[1:])):
        raise ValueError(f"bin edges must be at least two strictly increasing values: {out}")
    return out


def right_closed_bin(col: Column | str, edges: Sequence[float]) -> Column:
    """Index i of the bin (edges[i], edges[i+1]] holding the value, else NULL."""
    e = check_edges(edges)
    c = F.col(col) if isinstance(col, str) else col
    inside = (c > F.lit(e[0])) & (c <= F.lit(e[-1])) & ~F.isnan(c)
    expr = None
    for i, hi in enumerate(e[1:]):
        cond = c <= F.lit(hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(inside, expr).cast("int")


def bin_bounds(index: Column | str, edges: Sequence[float]) -> tuple[Column, Column]:
    """(lo, hi) edges of the bin with this index; NULL without a bin."""
    e = check_edges(edges)
    i = F.col(index) if isinstance(index, str) else index
    arr = F.array(*[F.lit(x) for x in e])
    lo = F.when(i.isNotNull(), F.element_at(arr, i + 1))
    hi = F.when(i.isNotNull(), F.element_at(arr, i + 2))
    return lo, hi
