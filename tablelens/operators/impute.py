"""Filling gaps: group means and a regression tree over a few coded features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relational import join_small


def group_means(df: DataFrame, by: Sequence[str], col: str, mean_name: str) -> DataFrame:
    """Mean of the non-null values of ``col`` per group; NULL keys form no group."""
    keyed = df
    for k in by:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*by).agg(F.avg(col).alias(mean_name))


def group_mean_fill(
    df: DataFrame,
    by: Sequence[str],
    col: str,
    filled_name: str,
    mean_name: str,
    keep_unmatched: bool = False,
    max_groups: int | None = None,
) -> DataFrame:
    """Fill missing ``col`` with its group's mean, keeping the mean as ``mean_name``.

    The means are one row per group, aggregated with map-side partial sums, and joined
    back. By default the join is inner, so rows whose group key is NULL drop out; with
    ``keep_unmatched`` they stay with a NULL mean. A group without any known value keeps
    NULL. ``max_groups`` is a proven bound on the number of groups (such as the number
    of declared bins) that lets the means be broadcast without counting them.
    """
    means = group_means(df, by, col, mean_name)
    how = "left" if keep_unmatched else "inner"
    joined = join_small(df, means, on=list(by), how=how, bounded=max_groups is not None)
    return joined.withColumn(filled_name, F.coalesce(F.col(col), F.col(mean_name)))
