"""Importance resampling: a sample of documents whose words are distributed like those of target texts.

Words are hashed into buckets. A bucket's gain is the logarithm of how much more frequent it is in the
target texts, a document's weight the mean gain of its words, looked up in one array. Gumbel noise, which
follows from seed and id, turns the highest scores into a sample drawn by weight.

The lowest score that is still drawn is found exactly without sorting all documents. Every block of
rows gives the median of its remaining keys; the median of those, weighted by how many keys remain in
each block, leaves at least a quarter of them on either side, so each pass discards a fixed share.
Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.ordering import rank_by
from tablelens.session import materialize
from tablelens.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

PIECE_BYTES = 1 << 20  # of a text, whose words are listed at once
BLOCK_ROWS = 1 << 20  # keys of which one median is taken

#: Digits, letters and all bytes of characters beyond ASCII, in lower-cased text.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")

SCORED = "doc_id long, n_features long, weight long, score long"

Key = tuple[int, int]  # (-score, doc_id): smaller is drawn first


def word_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of the text's words, piece by piece; a piece ends between two words."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = _WORD.findall(text[start:end].lower())
        yield np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
        start = end


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for buckets in word_buckets(text.as_py() or b""):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 ln(share in the target / share in the source) of each bucket, smoothed by one and floored."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())])


def gumbel(seed: int, doc_id: int | None) -> int:
    """1000 times standard Gumbel noise, floored, from a hash of seed and id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, number of words, weight and score (weight plus noise) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n = total = 0
                for buckets in word_buckets(text.as_py() or b""):
                    n += buckets.size
                    total += int(gain[buckets].sum())
                weight = total // n if n else 0
                rows.append((doc_id, n, weight, weight + gumbel(seed, doc_id)))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_features", "weight", "score"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, SCORED)


_SIDES = "side string, major long, minor long, n long"


def _side_medians(low: Key | None, high: Key | None, pivot: Key | None):
    """For each block of the keys between low and high: (side, median, number) below, at and above pivot."""

    def after(major: np.ndarray, minor: np.ndarray, key: Key) -> np.ndarray:
        return (major > key[0]) | ((major == key[0]) & (minor > key[1]))

    def describe(major: np.ndarray, minor: np.ndarray) -> Iterator[tuple]:
        inside = np.ones(major.size, bool)
        if low:
            inside &= after(major, minor, low)
        if high:
            inside &= ~after(major, minor, high) & ~((major == high[0]) & (minor == high[1]))
        above = after(major, minor, pivot) if pivot else np.zeros(major.size, bool)
        same = (major == pivot[0]) & (minor == pivot[1]) if pivot else above
        for side, chosen in (("below", inside & ~above & ~same), ("same", inside & same), ("above", inside & above)):
            a, b = major[chosen], minor[chosen]
            if a.size:
                middle = np.lexsort((b, a))[(a.size - 1) // 2]
                yield side, int(a[middle]), int(b[middle]), a.size

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list) -> pa.RecordBatch:
            rows = list(describe(*(np.concatenate(c) for c in zip(*parts))))
            columns = zip(*rows) if rows else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3))], ["side", "major", "minor", "n"])

        parts, size = [], 0
        for batch in batches:
            parts.append([batch.column(i).to_numpy() for i in range(2)])
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield block(parts)
                parts, size = [], 0
        if parts:
            yield block(parts)

    return medians


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The first key at which half of all weights are reached."""
    medians, reached = sorted(medians), 0
    half = sum(n for _, n in medians) / 2
    for key, n in medians:
        reached += n
        if reached >= half:
            return key
    raise ValueError("no keys remain")


def cutoff_key(keys: DataFrame, place: int) -> Key:
    """The key (major, minor) at the given place, from 0, in ascending order.

    Passes read only what may still hold the key: the rest is left behind once it is eight times as much.
    """
    low = high = pivot = None
    stored = None
    while True:
        sides = {"below": [], "same": [], "above": []}
        for side, major, minor, n in keys.mapInArrow(_side_medians(low, high, pivot), _SIDES).collect():
            sides[side].append(((major, minor), n))
        below, same = (sum(n for _, n in sides[s]) for s in ("below", "same"))
        if pivot is None or place < below:
            high, remaining = pivot, sides["below"]
        elif place < below + same:
            return pivot
        else:
            place, low, remaining = place - below - same, pivot, sides["above"]
        left = sum(n for _, n in remaining)
        stored = stored or left
        if 8 * left < stored and left > BLOCK_ROWS:
            key = F.struct("major", "minor")
            bound = lambda k: F.struct(F.lit(k[0]).cast("long").alias("major"), F.lit(k[1]).cast("long").alias("minor"))
            keys, stored = materialize(keys.where((key > bound(low) if low else F.lit(True)) & (key < bound(high) if high else F.lit(True))), "sampling_keys"), left
        pivot = weighted_median(remaining)


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with its score and, if drawn, its rank from 1 (else null).

    docs has doc_id and text, target has text. Of the documents with min_words words or more, percent
    are drawn (rounded down): the highest scores, equal ones by smaller id, null ids last. Null and
    empty texts have no words and weight 0. Repeated rows are scored and drawn each; an empty table
    gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialize(score_documents(docs, gains, seed), "sampling_scores")
    enough = F.col("n_features") >= min_words
    wanted = scored.where(enough).count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    keys = scored.where(enough).select((-F.col("score")).alias("major"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("minor"))
    major, minor = cutoff_key(keys, wanted - 1)
    last = F.coalesce("doc_id", F.lit(2**63 - 1)) <= F.lit(minor)
    wins = enough & ((F.col("score") > -major) | ((F.col("score") == -major) & last))
    ranked = rank_by(scored.where(wins), [F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))  # copies of the last one may exceed it
    return drawn.unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, the tenth that resembles the benchmark's texts ranked."""
    return draw_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
