"""Groups of near-duplicate documents by similarity sketches, banding and exact verification.

A document's set holds its distinct word pairs. The sketch has a fixed number of coordinates. In
each round every element falls into one coordinate by its hash, which keeps the smallest value, and
earlier rounds count as smaller; large sets fill all coordinates in the first rounds, so sketching
costs the size of the set rather than its product with the sketch. After as many rounds as
coordinates, each coordinate still empty takes the least hash over the whole set, so none stays empty.
Like plain MinHash, two sketches agree in a coordinate with the sets' Jaccard similarity as
probability, and the shares concentrate about as sharply.

Documents with equal sets are one class from the start, so copies cost nothing further. Class
representatives whose sketches agree in one band become a family; within families, links are
confirmed on the full sets. With 64 bands of 8 coordinates, a pair of similarity 0.8 shares no band
with probability 8e-6, and unrelated texts hardly ever share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.graph import components
from tablelens.llm.words import hashed_words, mix
from tablelens.session import materialize
from tablelens.sources.tables import read_table

BANDS, ROWS = 64, 8
SIMILAR_PERCENT = 80
BLOCK_DOCUMENTS = 1024  # of one family that a task compares with as many others
MAP_BITS = 1 << 26  # of the map that tells which texts are worth comparing

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_ROW_SEEDS = _SEEDS[:ROWS]
_BAND_SEEDS = _SEEDS[ROWS : ROWS + BANDS]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of word pairs; a single word stands for itself."""
    for words in hashed_words(texts):
        pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) if words.hashes.size > 1 else words.hashes[:0]
        edges = words.offsets.tolist()
        for a, b in zip(edges, edges[1:]):
            yield np.unique(pairs[a : b - 1]) if b - a > 1 else words.hashes[a:b]


def sketch(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The similarity sketch of a non-empty set; size is a power of two."""
    out, done = np.full(size, _EMPTY), 0
    while done < size:
        rounds = np.arange(done, min(size, done + 1 + size // elements.size), dtype=np.uint64)
        hashes = mix(elements[None, :] ^ _SEEDS[rounds][:, None])
        values = (rounds[:, None] << np.uint64(50)) | (hashes >> np.uint64(14))
        np.minimum.at(out, (hashes & np.uint64(size - 1)).ravel(), values.ravel())
        done += rounds.size
        if not (out == _EMPTY).any():
            return out
    for empty in np.flatnonzero(out == _EMPTY):
        out[empty] = (np.uint64(size + empty) << np.uint64(50)) | (mix(elements ^ _SEEDS[size + empty]).min() >> np.uint64(14))
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key for each band; keys of different bands differ."""
    return mix(mix(coordinates.reshape(BANDS, ROWS) ^ _ROW_SEEDS).sum(axis=1, dtype=np.uint64) ^ _BAND_SEEDS)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, tests, keys = [], [], [], []
        for elements in shingle_sets(batch.column(1)):
            sizes.append(elements.size)
            sums.append(elements.sum(dtype=np.uint64))
            tests.append(mix(elements).sum(dtype=np.uint64))
            keys.append(band_keys(sketch(elements)) if elements.size else elements)
        edges = np.cumsum([0, *map(len, keys)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(tests, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)))],
            ["doc_id", "n_shingles", "set_sum", "set_test", "bands"],
        )


def links_in_block(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar sets of the list, as pairs of positions.

    The set that shares most with the rest is compared with all others first. What is linked to it
    is connected already, so only the remaining sets have to be compared with all.
    """
    sizes = np.array([s.size for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(code, kind="stable")
    posted, first = owner[order], np.cumsum(counts) - counts
    begins = np.cumsum(sizes) - sizes

    def similar(i: int) -> np.ndarray:
        own = code[begins[i] : begins[i] + sizes[i]]
        many = counts[own]
        at = np.arange(many.sum()) + np.repeat(first[own] - np.cumsum(many) + many, many)
        shared = np.bincount(posted[at], minlength=len(sets))
        return np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))

    hub = int(np.argmax(np.add.reduceat(counts[code], begins) / sizes))
    near = similar(hub)
    rest = np.setdiff1d(np.arange(len(sets)), near)
    return [(int(i), hub) for i in near if i != hub] + [(int(j), int(i)) for i in rest for j in similar(int(i)) if i != j]


def _verified(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    links = links_in_block(list(shingle_sets(table["text"]))) if len(ids) > 1 else []
    pairs = ids[np.array(links, np.int64).reshape(-1, 2)]
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _possible(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs whose doc_id may be among ids: all that are, and few others.

    The ids set bits in a map of fixed size, which is small enough for every task; the more ids
    there are, the more other rows pass. It spares most texts the shuffle of the join that follows.
    """
    place = lambda c: F.xxhash64(c).bitwiseAND(F.lit(MAP_BITS - 1))
    parts = ids.select((place("doc_id") + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():  # at most MAP_BITS / 32768 rows
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        at = places.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return docs.where(marked(place("doc_id")))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    component_id is the smallest id that links of similar sets reach; the document with that id is
    kept. A text without words is similar to none. Rows that repeat an id are each returned, and
    rows without an id stay by themselves, with a null component, and are kept.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(docs.mapInArrow(_sketched, "doc_id long, n_shingles long, set_sum long, set_test long, bands array<long>"), "sketches")
    equal = ["n_shingles", "set_sum", "set_test"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*equal).agg(F.min("doc_id").alias("class_id"))

    members = filled.select("doc_id", F.explode("bands").alias("key"), *equal).join(classes, equal).where("doc_id = class_id").select("key", "doc_id").distinct()
    buckets = members.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    family = materialize(components(members.join(buckets, "key").select("doc_id", "hub")), "families")
    family = family.union(family.select(F.col("root").alias("node"), "root").distinct())
    sizes = family.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("node"), F.col("slots")).cast("int")
    blocks = (
        family.join(sizes, "root").withColumn("slot", slot)
        .select(F.col("node").alias("doc_id"), "root", "slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("other"))
        .select("doc_id", "root", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"))
    )
    candidates = _possible(docs, family.select(F.col("node").alias("doc_id"))).join(blocks, "doc_id").dropDuplicates(["doc_id", "root", "low", "high"])
    confirmed = components(candidates.groupBy("root", "low", "high").applyInArrow(_verified, "a long, b long"))

    resolved = sketches.select("doc_id", *equal).join(classes, equal, "left").join(confirmed.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("root", "class_id", "doc_id")
    return resolved.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document and whether it stays for its group."""
    return group_near_copies(read_table(spark, data_dir, "documents"))
