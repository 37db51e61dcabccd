"""Global order without a single-task window: dense row numbers, ranks and top-k.

A window with no partition clause moves every row into one task. Instead the rows are
range-partitioned and sorted by Spark, each partition's size is counted, and a row's
number is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in the low 33 bits


def row_index(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index", start: int = 0) -> DataFrame:
    """Add ``name`` = start + number of rows before this one in ``order_by`` order.

    The order should be total (end it with a unique key) for the numbering to be
    reproducible. The sorted rows, tagged with their partition and position, are written
    once to the shared work folder, so the partition counts and the final numbering see
    the same tags even if an executor is lost in between.
    """
    tagged = materialize(
        df.orderBy(*order_by).withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()),
        "row_index",
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, total = [], start
    for row in sorted(sizes, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], total))
        total += row["__n"]
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets or [(0, start)], "__pid int, __off long")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offs), on="__pid", how="inner")
    return out.withColumn(name, (F.col("__off") + local).cast("long")).drop("__pid", "__mid", "__off")


def rank_by(df: DataFrame, order_by: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Rank 1, 2, ... in ``order_by`` order (a total order gives distinct ranks)."""
    return row_index(df, order_by, name=name, start=1)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (fewer if there are fewer rows).

    ``orderBy().limit()`` plans as a distributed partial top-k, so only k rows per
    partition move; the rank is then numbered over those at most k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    if rank_name is None:
        return top
    from pyspark.sql import Window

    # The window runs over at most k rows that the limit already brought together.
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str, initial=None) -> DataFrame:
    """Add ``name`` = largest ``value_col`` among rows earlier in ``order_col`` order.

    ``initial`` seeds the maximum (for instance the largest value of earlier batches).
    Rows are range-partitioned on the order column; each partition's maximum is gathered
    (one value per partition), turned into a prefix maximum over earlier partitions, and
    combined with a running maximum inside the partition, so no task sees more than one
    range partition.
    """
    from pyspark.sql import Window

    tagged = materialize(df.repartitionByRange(F.col(order_col)).withColumn("__pid", F.spark_partition_id()), "running_max")
    maxima = sorted(tagged.groupBy("__pid").agg(F.max(value_col).alias("__m")).collect(), key=lambda r: r["__pid"])
    prefix, best = [], initial
    for row in maxima:
        prefix.append((row["__pid"], best))
        if row["__m"] is not None and (best is None or row["__m"] > best):
            best = row["__m"]
    vtype = df.schema[value_col].dataType.simpleString()
    offs = df.sparkSession.createDataFrame(prefix or [(0, initial)], f"__pid int, __before {vtype}")
    w = Window.partitionBy("__pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(offs), on="__pid", how="inner")
    out = out.withColumn(name, F.greatest(F.max(value_col).over(w), F.col("__before")))
    return out.drop("__pid", "__before")


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Add ``<value>_total`` = sum of ``value`` over the group's rows up to this one in ``order_col`` order.

    Rows are range-partitioned by group and order column, so a group of any size spreads over many
    tasks. Each partition's sums per group are added to the running sums of the group's later
    partitions. ``order_col`` must be unique in a group, and no column may hold a null.
    """
    from pyspark.sql import Window

    part = ["__pid", *group_cols]
    tagged = materialize(df.repartitionByRange(*group_cols, order_col).withColumn("__pid", F.spark_partition_id()), "running_totals")
    sums = tagged.groupBy(*part).agg(*[F.sum(v).alias(f"__part_{v}") for v in value_cols])
    # One row for each partition that holds some of the group.
    earlier = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*part, *[F.coalesce(F.sum(f"__part_{v}").over(earlier), F.lit(0)).alias(f"__before_{v}") for v in value_cols])
    within = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(before, on=part).withColumns({f"{v}_total": F.col(f"__before_{v}") + F.sum(v).over(within) for v in value_cols})
    return out.drop("__pid", *(f"__before_{v}" for v in value_cols))
