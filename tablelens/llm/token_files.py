"""Token ids of a corpus as Parquet list columns that can be read selectively.

Documents are sorted by id, encoded and written with delta-encoded ids, bounded row groups and
small pages. The page indexes let a reader fetch the tokens of a few documents, or only the
metadata columns, without touching the rest. A small table beside the token files holds the number
of tokens in each part, from which every document's global start follows.

Encoding is shared between repetitions: a text is cut where any split of it breaks (between a
character that is no white space and white space), and each distinct piece is encoded once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import WHITE, hashed_pieces, text_bytes
from tablelens.session import job_folder
from tablelens.sources.tables import read_table

JOINED_PIECES = 200
CACHED_BYTES = 20 << 20  # distinct pieces and their ids that a worker remembers before it starts afresh

WRITER = {
    "parquet.writer.version": "v2",  # delta encoding for numbers
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "500",
    "compression": "zstd",
}


class PieceEncoder:
    """Encodes Arrow text columns with a tokenizers JSON definition, remembering distinct pieces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, rank in vocabulary.items():
            self._lengths[rank] = len(token)  # each byte is written as one character
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._counts, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces. Those that begin with white space and end without are joined first:
        the text splits between them again, and one long string costs less than many short ones."""
        joined = WHITE[data[starts]] & (data[ends - 1] > 0x20) & (data[ends - 1] < 0x7F)
        order = np.argsort(~joined, kind="stable")
        keys, starts, ends, many = keys[order], starts[order], ends[order], int(joined.sum())
        sizes = ends - starts
        picked = data[np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)].tobytes()
        edges = np.concatenate([[0], np.cumsum(sizes)])
        cuts = [*edges[:many:JOINED_PIECES].tolist(), *edges[many:].tolist()]
        texts = [picked[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate([np.asarray(x.ids, np.int32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        tokens = np.searchsorted(np.cumsum(self._lengths[ids]), edges, side="right")
        begun = tokens[:-1] + self._ids.size
        self._ids = np.concatenate([self._ids, ids])
        merged = np.concatenate([self._keys, keys])
        order = np.argsort(merged, kind="stable")
        self._keys, self._starts, self._counts = merged[order], np.concatenate([self._starts, begun])[order], np.concatenate([self._counts, np.diff(tokens)])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in order, and the number of ids of each row."""
        data, offsets = text_bytes(texts)
        ids, counts = [], []
        for part in hashed_pieces(data, offsets):
            keys, first, inverse = np.unique(part.hashes, return_index=True, return_inverse=True)
            if sum(x.nbytes for x in (self._keys, self._starts, self._counts, self._ids)) > CACHED_BYTES:
                self._forget()
            at = np.searchsorted(self._keys, keys)
            known = np.zeros(keys.size, bool)
            if self._keys.size:
                known = self._keys[np.minimum(at, self._keys.size - 1)] == keys
            if not known.all():
                new = first[~known]
                self._learn(keys[~known], data[part.begin : part.end], part.starts[new], part.ends[new])
                at = np.searchsorted(self._keys, keys)
            source, size = self._starts[at][inverse], self._counts[at][inverse]
            ends = np.cumsum(size)
            ids.append(self._ids[np.arange(ends[-1] if ends.size else 0) + np.repeat(source - ends + size, size)])
            counts.append(np.diff(np.concatenate([[0], ends])[part.offsets]))
        return (np.concatenate(ids) if ids else np.zeros(0, np.int32)), (np.concatenate(counts) if counts else np.zeros(0, np.int64))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(definition)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every row's whole text, followed by end_id, in ascending doc_id order.

    folder/tokens holds doc_id, part, start_in_part, n_tokens and token_ids; folder/parts the
    number of tokens of each part. A null or empty text has just end_id; null ids come first and
    repeated ids stand side by side.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = encoder.encode(batch.column(1))
            rows = counts + 1
            ends = np.cumsum(rows)
            with_end = np.full(int(ends[-1]) if ends.size else 0, end_id, np.int32)
            inside = np.ones(with_end.size, bool)
            inside[ends - 1] = False
            with_end[inside] = ids
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(start + ends - rows), pa.array(rows), pa.ListArray.from_arrays(offsets, pa.array(with_end))],
                ["doc_id", "part", "start_in_part", "n_tokens", "token_ids"],
            )
            start += int(ends[-1]) if ends.size else 0

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>")
    encoded.write.options(**WRITER).parquet(f"{folder}/tokens")
    spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).repartition(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids of each document.

    Columns that a query doesn't use are not read, and filters on doc_id skip row groups and pages.
    """
    before, starts = 0, []
    for part, size in sorted(map(tuple, spark.read.parquet(f"{folder}/parts").select("part", "n_tokens").collect())):
        starts.append((part, before))
        before += size
    offsets = spark.createDataFrame(starts, "part int, before long")  # one row for each part file
    tokens = spark.read.parquet(f"{folder}/tokens")
    return tokens.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        edges = lists.offsets.to_numpy().tolist()
        values = np.asarray(lists.values, "<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids as token files and return what reading them back gives."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = job_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), definition, folder)
    return read_token_files(spark, folder).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
