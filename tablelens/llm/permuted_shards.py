"""A reproducible global shuffle into shards, computed from row numbers alone.

Rows are numbered densely in key order. A Feistel network permutes 0 .. 4^k - 1; numbers that land
outside the table are permuted again until they fall inside (cycle walking), which makes it a
permutation of exactly 0 .. n - 1. Position p of the shuffle is slot p // shards of shard
p % shards, so shard sizes differ by one row at most, and either direction is a computation:
`permute` gives a row's position, `restore` the row at a position, without any lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import mix
from tablelens.operators.ordering import row_index
from tablelens.sources.tables import read_table

ROUNDS = 6


def _network(values: np.ndarray, half: int, keys: np.ndarray, backwards: bool) -> np.ndarray:
    """One pass through the Feistel network over 2 * half bits."""
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = values >> shift, values & mask
    for key in keys[::-1] if backwards else keys:
        if backwards:
            left, right = right ^ (mix(left ^ key) & mask), left
        else:
            left, right = right, left ^ (mix(right ^ key) & mask)
    return (left << shift) | right


def _walk(numbers: np.ndarray, size: int, seed: int, backwards: bool) -> np.ndarray:
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1000003 % (1 << 63)))
    out = _network(np.asarray(numbers, np.uint64), half, keys, backwards)
    while (outside := np.flatnonzero(out >= np.uint64(size))).size:
        out[outside] = _network(out[outside], half, keys, backwards)
    return out.astype(np.int64)


def permute(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Shuffled positions of row numbers 0 .. size - 1."""
    return _walk(numbers, size, seed, backwards=False)


def restore(positions: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Row numbers at shuffled positions; the inverse of `permute`."""
    return _walk(positions, size, seed, backwards=True)


def assign_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 .. shards - 1) and `slot` (gapless from 0 in each shard) to every row.

    order_by fixes the row numbers; equal rows may take each other's places, and nulls come first.
    An empty table stays empty. Columns named shard or slot are replaced.
    """
    numbered = row_index(rows.drop("shard", "slot"), order_by, name="__number")
    size = numbered.count()

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = numbered.withColumn("__position", position("__number"))
    return placed.withColumns({
        "shard": (F.col("__position") % shards).cast("int"),
        "slot": F.expr(f"__position div {shards}"),
    }).drop("__number", "__position")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over eight shards, with its size and text checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, ["doc_id", "text_crc32", "size"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
