"""Whole-table profiles: shape, missing values, completeness, frequencies and correlations.

Each profile is a single aggregation pass (partial aggregates per partition, one small
final merge) followed by reshaping the one-row result into long form.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.missing import is_missing
from tablelens.operators.ordering import rank_by


def _long(row_df: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return row_df.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in table order)."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing (NULL, or NaN in floats) and present counts per column, with its position."""
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(is_missing(c, types[c])).alias(f"__m{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    position = {c: df.columns.index(c) + 1 for c in cols}
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(position[c]).cast("int").alias("position"),
            F.col(f"__m{i}").alias("n_missing"),
            (F.col("__n") - F.col(f"__m{i}")).alias("n_present"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(one, structs)


def missing_count(df: DataFrame, cols: Sequence[str]):
    """Per-row number of missing values among ``cols`` (an int expression)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    total = None
    for c in cols:
        t = F.when(is_missing(c, types[c]), 1).otherwise(0)
        total = t if total is None else total + t
    return total.cast("int")


def completeness_curve(df: DataFrame, cols: Sequence[str], max_missing: int = 15) -> DataFrame:
    """For m = 0..max_missing, the rows with at most m missing values among ``cols``."""
    counted = df.select(missing_count(df, cols).alias("__miss"))
    aggs = [F.count_if(F.col("__miss") <= m).alias(f"__c{m}") for m in range(max_missing + 1)]
    one = counted.agg(*aggs)
    structs = [F.struct(F.lit(m).cast("int").alias("max_missing"), F.col(f"__c{m}").alias("n_rows")) for m in range(max_missing + 1)]
    return _long(one, structs)


def incomplete_counts(df: DataFrame, cols: Sequence[str], exempt: Iterable[str]) -> DataFrame:
    """Rows with any missing value, with one outside ``exempt``, and with both."""
    skip = set(exempt)
    types = {f.name: f.dataType for f in df.schema.fields}
    any_missing = None
    outside = None
    for c in cols:
        m = is_missing(c, types[c])
        any_missing = m if any_missing is None else any_missing | m
        if c not in skip:
            outside = m if outside is None else outside | m
    outside = outside if outside is not None else F.lit(False)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_missing).alias("n_any_missing"),
        F.count_if(outside).alias("n_missing_outside_money"),
        F.count_if(any_missing & outside).alias("n_both"),
    )


def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Rows per distinct non-null value (partial counts are merged map-side)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def ranked_counts(df: DataFrame, col: str, count_name: str = "n", rank_name: str = "rank") -> DataFrame:
    """``value_counts`` with rank 1 for the most rows, ties by ascending value.

    The ranking is a distributed sort, so it scales with the number of distinct values.
    """
    counts = value_counts(df, col, count_name)
    return rank_by(counts, [F.col(count_name).desc(), F.col(col).asc()], name=rank_name)


def filtered_mean(df: DataFrame, predicate, col: str) -> DataFrame:
    """Rows matching ``predicate``, those with a value, and the mean value over them."""
    v = F.col(col)
    hit = df.where(predicate)
    return hit.agg(F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_with_value"), F.avg(v).alias("mean"))


def correlations(df: DataFrame, cols: Sequence[str], with_counts: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, diagonal included.

    Each pair uses the rows where both values are present (NULL and NaN are missing). The
    result is NULL when fewer than two such rows exist or either side is constant over
    them. The pair statistics come from one distributed co-moment pass; the d x d
    result is returned as a DataFrame of d * d rows.
    """
    import math

    from tablelens.operators.comoments import pair_moments, pairwise_correlation

    cols = list(cols)
    r, n = pairwise_correlation(pair_moments(df, cols))
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            value = float(r[i, j])
            value = None if math.isnan(value) else value
            rows.append((a, b, value, int(round(n[i, j]))) if with_counts else (a, b, value))
    schema = "a string, b string, r double, n long" if with_counts else "a string, b string, r double"
    return df.sparkSession.createDataFrame(rows, schema)


def bin_summary(
    df: DataFrame,
    bin_col: str,
    edges: Sequence[float],
    measures: dict,
    index_name: str = "bin",
) -> DataFrame:
    """One row per declared bin, empty bins included, with aggregate ``measures`` per bin.

    ``measures`` maps output names to aggregate expressions. Bins come from a generated
    range of the bin count, left-joined to the per-bin aggregates (a table of at most
    that many rows).
    """
    n_bins = len(edges) - 1
    spark = df.sparkSession
    agg = df.where(F.col(bin_col).isNotNull()).groupBy(F.col(bin_col).alias(index_name)).agg(*[e.alias(k) for k, e in measures.items()])
    arr = F.array(*[F.lit(float(x)) for x in edges])
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias(index_name))
    bins = bins.select(index_name, F.element_at(arr, F.col(index_name) + 1).alias("lo"), F.element_at(arr, F.col(index_name) + 2).alias("hi"))
    return bins.join(F.broadcast(agg), on=index_name, how="left")
