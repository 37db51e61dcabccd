"""Exact and approximate quantiles, quantile bins and box-plot statistics.

Exact quantiles use linear interpolation: quantile p sits at position p(n-1) of the sorted
values. Spark's exact ``percentile`` keeps every value of a group in one aggregation buffer,
which fails for a hot group holding a large share of a big table. Here equal values are counted
first, and running totals over range partitions then tell which ranks each value takes, so a
group of any size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.ordering import running_totals
from tablelens.operators.relational import join_small
from tablelens.session import materialize

DEFAULT_ACCURACY = 10_000


def _values(df: DataFrame, value: str, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-missing values as ``__v`` with the group keys; an ungrouped input gets one constant key."""
    v = F.col(value).cast("double")
    keys = list(by) or ["__g"]
    key_cols = [F.col(b) for b in by] or [F.lit(0).alias("__g")]
    out = df.select(*key_cols, v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    for b in by:
        out = out.where(F.col(b).isNotNull())
    return out, keys


def _materialize(data: DataFrame) -> DataFrame:
    """Write the narrow (keys, value) rows once to the shared work folder.

    The quantile passes then read two columns instead of re-deriving them from a wide
    source, and a lost executor cannot change what the later passes see.
    """
    return materialize(data, "quantiles")


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), max_groups: int | None = None, data: DataFrame | None = None
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns the group columns, ``n`` and one column ``q{i}`` per entry of ``probs``.
    NULL and NaN values are ignored; groups with a NULL key are ignored. ``max_groups``
    is a proven bound on the number of groups, whose sizes are then broadcast.
    """
    if data is None:
        data, keys = _values(df, value, by)
    else:
        keys = list(by) or ["__g"]
    counts = data.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    placed = materialize(running_totals(counts, keys, "__v", ["__c"]), "quantiles")
    sizes = placed.groupBy(*keys).agg(F.max("__c_total").alias("n"))
    ranked = join_small(placed, sizes, on=keys, bounded=max_groups is not None or not by)
    picks = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(at)), ("hi", F.ceil(at))):
            picks.append(F.max(F.when((F.col("__c_total") - F.col("__c") <= rank) & (rank < F.col("__c_total")), F.col("__v"))).alias(f"__{side}{i}"))
    found = ranked.groupBy(*keys, "n").agg(*picks)
    outs = []
    for i, p in enumerate(probs):
        lo, hi, at = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.lit(float(p)) * (F.col("n") - 1)
        share = at - F.floor(at)
        outs.append(F.when(share == 0, lo).otherwise(lo + share * (hi - lo)).alias(f"q{i}"))
    return found.select(*by, "n", *outs)


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY, data: DataFrame | None = None
) -> DataFrame:
    """Observed values whose rank is within n/accuracy of each target rank, per group."""
    if data is None:
        data, keys = _values(df, value, by)
    else:
        keys = list(by) or ["__g"]
    out = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", list(probs), accuracy).alias("__q"),
    )
    return out.select(*by, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(probs))])


def quantile_edges(df: DataFrame, value: str, q: int, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> list[float]:
    """Edges e0..eq of q equal-frequency bins (e0 the minimum, eq the maximum)."""
    probs = [i / q for i in range(q + 1)]
    if exact:
        row = exact_quantiles(df, value, probs).first()
        if row is None:
            raise ValueError(f"{value} has no values to bin")
        return [float(row[f"q{i}"]) for i in range(q + 1)]
    data, _ = _values(df, value, [])
    inner = probs[1:-1]
    row = data.agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"), F.percentile_approx("__v", inner, accuracy).alias("mid")).first()
    if row is None or row["lo"] is None:
        raise ValueError(f"{value} has no values to bin")
    return [float(row["lo"])] + [float(x) for x in row["mid"]] + [float(row["hi"])]


def quantile_bin(col: str, edges: Sequence[float]):
    """Bin index for quantile edges: bin 0 is [e0, e1], bin k > 0 is (ek, ek+1]."""
    c = F.col(col)
    expr = F.when((c >= F.lit(edges[0])) & (c <= F.lit(edges[1])), F.lit(0))
    for k in range(1, len(edges) - 1):
        expr = expr.when((c > F.lit(edges[k])) & (c <= F.lit(edges[k + 1])), F.lit(k))
    return expr.cast("int")


def box_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
    max_groups: int | None = None,
) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3, whiskers and the outlier count.

    Each whisker is the most extreme observed value within 1.5 IQR of the box, clamped so
    that it never lies inside the box; values beyond the two limits are outliers. With
    ``exact=False`` the quartiles are observed values within n/accuracy ranks of the target.
    """
    by = list(by)
    data, keys = _values(df, value, by)
    data = _materialize(data)
    if exact:
        qs = exact_quantiles(df, value, [0.25, 0.5, 0.75], by, max_groups=max_groups, data=data)
    else:
        qs = approx_quantiles(df, value, [0.25, 0.5, 0.75], by, accuracy=accuracy, data=data)
    # One row per group: materialised once, so that Spark knows the size before it joins.
    qs = materialize(qs, "box_quartiles")
    if not by:
        qs = qs.withColumn("__g", F.lit(0))
        max_groups = 1
    qs = qs.select(*keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    qs = qs.withColumn("__lo", F.col("q1") - 1.5 * iqr).withColumn("__hi", F.col("q3") + 1.5 * iqr)
    joined = join_small(data, qs.select(*keys, "__lo", "__hi"), on=keys, bounded=max_groups is not None)
    v = F.col("__v")
    tails = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("__wlo"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("__whi"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("n_outliers"),
    )
    out = qs.join(tails, on=keys, how="inner")
    return out.select(
        *by,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("__wlo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("__whi"), F.col("q3")).alias("whisker_hi"),
        "n_outliers",
    )
