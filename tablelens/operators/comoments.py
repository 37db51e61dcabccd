"""Pairwise co-moments of many numeric columns in one pass, with missing values allowed.

For every ordered pair of columns (a, b) the statistics cover only the rows where both are
present, which is what a pairwise-complete correlation needs. Each Spark task turns its
Arrow batches into a NumPy matrix and accumulates, with a few matrix products, the pair
counts, sums, sums of squares and cross products of mean-shifted values, plus the minimum
and maximum of each column over each pair's rows (to recognise exactly constant columns).
A task emits one vector of these partial statistics; the vectors are summed in two levels
of Spark aggregation, so even a very large number of input partitions never meets in a
single reducer all at once. Only the final d x d statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial vectors are first summed within this many buckets, then once more.
REDUCE_BUCKETS = 256


def _partials(d: int, shift: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((d, d))
        sa = np.zeros((d, d))
        saa = np.zeros((d, d))
        sab = np.zeros((d, d))
        lo = np.full((d, d), np.inf)
        hi = np.full((d, d), -np.inf)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan) - shift
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            x0 = np.where(present, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
            if present.all():
                lo = np.minimum(lo, x.min(axis=0)[:, None])
                hi = np.maximum(hi, x.max(axis=0)[:, None])
            else:
                for b in range(d):
                    rows = present[:, b]
                    if not rows.any():
                        continue
                    sub = np.where(present[rows], x[rows], np.nan)
                    with np.errstate(all="ignore"):
                        has = present[rows].any(axis=0)
                        col_lo = np.where(has, np.nanmin(np.where(has, sub, 0.0), axis=0), np.inf)
                        col_hi = np.where(has, np.nanmax(np.where(has, sub, 0.0), axis=0), -np.inf)
                    lo[:, b] = np.minimum(lo[:, b], col_lo)
                    hi[:, b] = np.maximum(hi[:, b], col_hi)
        if not seen:
            return
        sums = np.concatenate([n.ravel(), sa.ravel(), saa.ravel(), sab.ravel()])
        yield pd.DataFrame({"sums": [sums.tolist()], "lo": [lo.ravel().tolist()], "hi": [hi.ravel().tolist()]})

    return run


def pair_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, np.ndarray]:
    """d x d pair statistics: n, sa, saa, sab (of mean-shifted values), lo, hi, and the shift.

    ``sa[a, b]`` sums column a over rows where both a and b are present; NaN counts as
    missing. Two passes: the column means (the shift), then the co-moments.
    """
    cols = list(cols)
    d = len(cols)
    means = df.agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(d)])
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = data.mapInPandas(_partials(d, shift), "sums array<double>, lo array<double>, hi array<double>")
    parts = parts.withColumn("__bucket", (F.spark_partition_id() % REDUCE_BUCKETS).cast("int"))
    vectors = parts.select("__bucket", array_to_vector("sums").alias("s"), array_to_vector("lo").alias("l"), array_to_vector("hi").alias("h"))
    level1 = vectors.groupBy("__bucket").agg(
        Summarizer.sum(F.col("s")).alias("s"), Summarizer.min(F.col("l")).alias("l"), Summarizer.max(F.col("h")).alias("h")
    )
    row = level1.agg(Summarizer.sum(F.col("s")).alias("s"), Summarizer.min(F.col("l")).alias("l"), Summarizer.max(F.col("h")).alias("h")).first()
    if row is None or row["s"] is None:
        zero = np.zeros((d, d))
        return {"n": zero, "sa": zero, "saa": zero, "sab": zero, "lo": zero + np.inf, "hi": zero - np.inf, "shift": shift}
    s = row["s"].toArray().reshape(4, d, d)
    return {
        "n": s[0],
        "sa": s[1],
        "saa": s[2],
        "sab": s[3],
        "lo": row["l"].toArray().reshape(d, d),
        "hi": row["h"].toArray().reshape(d, d),
        "shift": shift,
    }


def pairwise_correlation(stats: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pearson r (NaN where undefined: fewer than two rows or a constant side) and pair counts."""
    n, sa, saa, sab, lo, hi = (stats[k] for k in ("n", "sa", "saa", "sab", "lo", "hi"))
    sb = sa.T
    sbb = saa.T
    with np.errstate(all="ignore"):
        cxy = sab - sa * sb / n
        cxx = saa - sa * sa / n
        cyy = sbb - sb * sb / n
        r = cxy / np.sqrt(cxx * cyy)
    constant = (lo >= hi) | (lo.T >= hi.T)
    r = np.where((n >= 2) & ~constant & np.isfinite(r), np.clip(r, -1.0, 1.0), np.nan)
    return r, n
