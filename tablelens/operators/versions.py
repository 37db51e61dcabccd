"""Versions of records: runs of successive records of one key that agree in all compared columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.ordering import row_index, running_totals
from tablelens.session import materialize

BLOCK_ROWS = 10_000  # numbered rows that one task compares with their neighbours; keys with more records are split


def with_neighbour(df: DataFrame, number: str, step: int, cols: Sequence[str], name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name`` = the ``cols`` of the row numbered one less (step -1) or one more (step 1), or null.

    ``number`` must be dense. Rows are dealt out in blocks of their numbers, and the row at a block's
    edge is also sent to the block beside it, so keys of any size spread over many tasks.
    """
    block = F.floor(F.col(number) / block_rows)
    edge = F.col(number) % block_rows == (block_rows - 1 if step < 0 else 0)
    dealt = df.withColumn("__block", F.explode(F.when(edge, F.array(block, block - step)).otherwise(F.array(block))))
    window = Window.partitionBy("__block").orderBy(number)
    found = dealt.withColumn(name, F.lag(F.struct(*cols), -step).over(window))
    return found.where(F.col("__block") == block).drop("__block")


def record_versions(df: DataFrame, key: str, order_by: Sequence[str], time: str, compared: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per key and version: its first record, with version, valid_from, valid_to, n_records and changed_columns.

    Records are ordered by ``order_by`` within a key; ties are broken by the compared columns. Null agrees
    with null. valid_to is the ``time`` of the next version, null for the last one. changed_columns names
    the columns that differ from the version before, null for the first. Records without a key are left out.

    The records of a key are brought together once. Only keys with more than ``block_rows`` records are
    numbered across tasks instead, so that none of them has to fit into one.
    """
    own = [c for c in compared if c != key]
    named = df.where(F.col(key).isNotNull()).select(key, *dict.fromkeys([*order_by, time]), *own)
    long_keys = materialize(named.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows).select(key), "long_keys")
    if long_keys.isEmpty():
        return _short_key_versions(named, key, order_by, time, own)
    short, long = (named.join(F.broadcast(long_keys), key, how) for how in ("left_anti", "left_semi"))
    return _short_key_versions(short, key, order_by, time, own).unionByName(_long_key_versions(long, key, order_by, time, own, block_rows))


def _changes(own: Sequence[str], last: str) -> Column:
    """The names of the columns that differ from those of the struct ``last``, joined with commas."""
    return F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"{last}.{c}")), F.lit(c)) for c in own])


def _short_key_versions(named: DataFrame, key: str, order_by: Sequence[str], time: str, own: Sequence[str]) -> DataFrame:
    """Versions by windows over each key, which all share one shuffle and one sort."""
    records = Window.partitionBy(key).orderBy(*order_by, *own)
    beside = named.withColumns({"__row": F.row_number().over(records), "__last": F.lag(F.struct(*own)).over(records), "__n": F.count(F.lit(1)).over(Window.partitionBy(key))})
    marked = beside.withColumn("changed_columns", F.when(F.col("__row") > 1, _changes(own, "__last"))).drop("__last")
    starts = marked.where("changed_columns is null or changed_columns != ''")
    return starts.select(
        key, F.row_number().over(records).alias("version"), F.col(time).alias("valid_from"), F.lead(time).over(records).alias("valid_to"),
        (F.coalesce(F.lead("__row").over(records), F.col("__n") + 1) - F.col("__row")).alias("n_records"), "changed_columns", *own,
    )


def _long_key_versions(named: DataFrame, key: str, order_by: Sequence[str], time: str, own: Sequence[str], block_rows: int) -> DataFrame:
    """Versions by comparing numbered rows in blocks, for keys of any size."""
    rows = row_index(named, [key, *order_by, *own], "__row")
    beside = with_neighbour(rows, "__row", -1, [key, *own], "__last", block_rows)
    first = ~F.col(key).eqNullSafe(F.col(f"__last.{key}"))
    marked = beside.withColumn("changed_columns", F.when(~first, _changes(own, "__last"))).drop("__last")
    starts = row_index(marked.where("changed_columns is null or changed_columns != ''").withColumn("__version", F.lit(1)), ["__row"], "__at")
    following = with_neighbour(starts, "__at", 1, [key, time, "__row"], "__next", block_rows)
    counted = running_totals(following, [key], "__row", ["__version"])
    return counted.select(
        key, F.col("__version_total").cast("int").alias("version"), F.col(time).alias("valid_from"),
        F.when(F.col(f"__next.{key}") == F.col(key), F.col(f"__next.{time}")).alias("valid_to"),
        (F.coalesce("__next.__row", F.lit(rows.count())) - F.col("__row")).alias("n_records"), "changed_columns", *own,
    )
