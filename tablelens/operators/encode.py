"""Dense codes over observed values, and dictionaries of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dictionaries larger than this are not gathered on the Spark driver.
MAX_DICTIONARY = 100_000


def observed_values(df: DataFrame, cols: Sequence[str], max_size: int = MAX_DICTIONARY) -> dict[str, list]:
    """Sorted distinct non-null values of each column.

    Meant for bounded-cardinality columns such as bin indexes. At most one value more than
    max_size is gathered; a larger dictionary raises.
    """
    out = {}
    for c in cols:
        rows = df.select(c).where(F.col(c).isNotNull()).distinct().limit(max_size + 1).collect()
        if len(rows) > max_size:
            raise ValueError(f"{c} has more than {max_size} distinct values")
        out[c] = sorted(r[0] for r in rows)
    return out


def code_of(col: Column | str, values: Sequence) -> Column:
    """Position of the value in the sorted dictionary ``values`` (0-based); NULL if absent."""
    c = F.col(col) if isinstance(col, str) else col
    if not values:
        return F.lit(None).cast("int")
    # One literal-map lookup: the input expression is referenced once, so an inlined
    # upstream expression (such as a bin) is not evaluated again per reference.
    pairs = [x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def label_encode(df: DataFrame, cols: Sequence[str], dictionaries: dict[str, list] | None = None) -> tuple[DataFrame, dict[str, list]]:
    """Replace each column by its dense code over the observed values in natural order.

    NULL stays NULL. Returns the encoded table and the dictionaries, so the same codes can
    be applied to other rows later.
    """
    dicts = dictionaries if dictionaries is not None else observed_values(df, cols)
    return df.withColumns({c: code_of(c, dicts[c]) for c in cols}), dicts
