"""The largest distance between the distributions of two samples, exactly, for many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.ordering import running_totals
from tablelens.session import materialize


def value_counts_by_side(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, value, a, b): how often each value of each column occurs in the first and the second table."""

    def long(df: DataFrame, a: int, b: int) -> DataFrame:
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols)))
        return df.select(cells.alias("cell")).select("cell.*", F.lit(a).alias("a"), F.lit(b).alias("b"))

    both = long(first, 1, 0).unionByName(long(second, 0, 1)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return both.groupBy("name", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def distribution_distances(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, distance) for the columns with values on both sides: the largest difference, over all x,
    between the two sides' shares of values up to x.

    Equal values are counted first; running totals then follow the sorted values over range
    partitions, so no task holds a whole column.
    """
    counts = materialize(running_totals(value_counts_by_side(first, second, cols), ["name"], "value", ["a", "b"]), "distributions")
    totals = counts.groupBy("name").agg(F.max("a_total").alias("all_a"), F.max("b_total").alias("all_b"))  # one row a column
    shares = counts.join(F.broadcast(totals), "name").where("all_a > 0 AND all_b > 0")
    return shares.groupBy("name").agg(F.max(F.abs(F.col("a_total") / F.col("all_a") - F.col("b_total") / F.col("all_b"))).alias("distance"))
