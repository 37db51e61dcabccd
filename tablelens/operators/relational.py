"""Joins against small tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    ``bounded`` states a proven bound on the small side (for instance one row per declared
    bin), which is then broadcast. Otherwise Spark chooses by the measured size in bytes, and
    adaptive execution splits skewed keys.
    """
    return big.join(F.broadcast(small) if bounded else small, on=on, how=how)


def filter_in(df: DataFrame, col: str, values: Sequence | DataFrame, value_col: str | None = None) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``values`` (a literal list or a DataFrame column).

    With a DataFrame the match is a left-semi join on distinct values, so a value listed
    twice cannot duplicate rows and nulls never match.
    """
    if isinstance(values, DataFrame):
        vc = value_col or col
        keys = values.select(F.col(vc).alias(col)).where(F.col(col).isNotNull()).distinct()
        return join_small(df, keys, on=col, how="left_semi")
    return df.where(F.col(col).isin(list(values)))


def attach_columns(df: DataFrame, other: DataFrame, key: str | Sequence[str], cols: Sequence[str], how: str = "left") -> DataFrame:
    """Append ``cols`` of ``other`` to the rows of ``df`` with the same key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(other.select(*keys, *cols), on=keys, how=how)
