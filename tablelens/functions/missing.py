"""Missing-value rules: NULL is missing everywhere and NaN is missing in floating columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(name: str, dtype: DataType) -> Column:
    """True when the value is NULL, or NaN in a floating column."""
    c = F.col(name)
    if _is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(name: str, dtype: DataType) -> Column:
    return ~is_missing(name, dtype)


def present_count(df: DataFrame, cols: Iterable[str]) -> Column:
    """Number of present values among ``cols`` in each row, as an int."""
    types = {f.name: f.dataType for f in df.schema.fields}
    terms = [F.when(is_present(c, types[c]), 1).otherwise(0) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them, or those listed)."""
    wanted = set(cols) if cols is not None else None
    exprs = []
    for f in df.schema.fields:
        if _is_float(f.dataType) and (wanted is None or f.name in wanted):
            exprs.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)
