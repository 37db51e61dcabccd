"""Row and column selection: completeness filters and schema-driven feature choice."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tablelens.functions.missing import is_missing, is_present, present_count


def complete_except(df: DataFrame, cols: Sequence[str], exempt: Iterable[str] = ()) -> DataFrame:
    """Keep rows with no missing value (NULL, or NaN in floats) in ``cols`` outside ``exempt``."""
    skip = set(exempt)
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for c in cols:
        if c in skip:
            continue
        p = is_present(c, types[c])
        cond = p if cond is None else cond & p
    return df if cond is None else df.where(cond)


def min_present(df: DataFrame, cols: Sequence[str], n: int, count_name: str | None = None) -> DataFrame:
    """Keep rows with at least ``n`` present values among ``cols``; optionally keep the count."""
    counted = df.withColumn("__present", present_count(df, cols))
    kept = counted.where(F.col("__present") >= n)
    if count_name:
        return kept.withColumnRenamed("__present", count_name)
    return kept.drop("__present")


def missing_flags(df: DataFrame, cols: Sequence[str]):
    """One boolean expression per column: is the value missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: is_missing(c, types[c]) for c in cols}


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns of numeric or boolean type, sorted by name in byte order, minus ``exclude``."""
    skip = set(exclude)
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (NumericType, BooleanType)) and f.name not in skip
    ]
    return sorted(names, key=lambda s: s.encode("utf-8"))


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed columns, or drop the listed ones."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def split_on_null(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``col`` is known, and rows whose ``col`` is missing (NULL, or NaN in floats)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = is_missing(col, types[col])
    return df.where(~missing), df.where(missing)
