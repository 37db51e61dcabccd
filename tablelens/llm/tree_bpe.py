"""Byte-level BPE of long texts as a tree reduction.

A text is halved until the parts are short, the parts are encoded, and neighbours are joined by
encoding again only a window around their seam. The window grows until both of its ends lie at
positions where every split of the text breaks, whatever surrounds them: between a character that
is no white space and white space, or between a letter and punctuation. The tokens outside such
positions are the same with or without the neighbour, so the result equals encoding the whole text
at once. Decoding concatenates the bytes of both halves up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tablelens.sources.tables import read_table

#: How texts are split before byte pairs are merged; belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 4096
FIRST_WINDOW = 64

#: Positions at which every split breaks; the classes name only characters on which all regular
#: expression engines agree.
_BREAK = re.compile(r"(?<=\S)(?=[\t\n\v\f\r ])|(?<=[A-Za-z一-鿿])(?=[!-/:-@\[-`{-~、。])")


class TreeEncoder:
    """Encodes and decodes texts with the given ranks (one "base64 rank" line per token)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self._bytes = {rank: len(token) for token, rank in merges.items()}
        self._leaf = max(2, leaf_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._encoding.encode_ordinary(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        width = FIRST_WINDOW
        while True:
            low, high = max(0, cut - width), min(len(text), cut + width)
            before = [m.start() for m in _BREAK.finditer(text, low, cut)]
            after = _BREAK.search(text, cut + 1, high)
            if (before or low == 0) and (after or high == len(text)):
                break
            width *= 2
        start, end = before[-1] if before else 0, after.start() if after else len(text)
        kept = len(left) - self._covering(reversed(left), text[start:cut])
        skipped = self._covering(right, text[cut:end])
        return left[:kept] + self._encoding.encode_ordinary(text[start:end]) + right[skipped:]

    def _covering(self, tokens, text: str) -> int:
        """How many of the tokens hold exactly the text's bytes."""
        missing, taken = len(text.encode()), 0
        if missing:
            for token in tokens:
                missing, taken = missing - self._bytes[token], taken + 1
                if missing <= 0:
                    break
        if missing:
            raise ValueError("the window does not end between two tokens")
        return taken

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= self._leaf:
            return self._encoding.decode_bytes(tokens)
        cut = len(tokens) // 2
        return self.decode(tokens[:cut]) + self.decode(tokens[cut:])


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> TreeEncoder:
    """One encoder for all tasks of a Python worker."""
    return TreeEncoder(ranks)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with `tokens` (array of int) of its whole text; a null or empty text has none.

    Repeated rows and null ids are kept as they are; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            tokens = [encoder.encode(text) if text else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.int32()))], ["id", "tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_column)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids and of the bytes decoded from those ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for text in batch.column(1).to_pylist():
                tokens = encoder.encode(text or "")
                counts.append(len(tokens))
                ids.append(hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(tokens)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the multilingual ranks of tokenizer_dir."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, data_dir, "documents"), read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
