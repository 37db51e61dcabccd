"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact, tokenise.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the columns
doc_id, text, lang, source and n_chars; the last one returns the tokens of each document.

Null and empty texts pass through every stage that doesn't reject them by their score, and end
without tokens. Rows that repeat an id are one document and stay or go together. Rows without an id
are never near copies or leaks, since no report can name them. Empty tables give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.near_copies import group_near_copies
from tablelens.llm.pairwise_quality import ACCEPT, fit_quality, with_quality
from tablelens.llm.secret_spans import redact_secrets
from tablelens.llm.template_leaks import find_leaks
from tablelens.llm.tree_bpe import encode_texts, read_ranks
from tablelens.session import materialize
from tablelens.sources.tables import read_table


def accepted_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model, "__score").where(F.col("__score") >= ACCEPT).drop("__score")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = group_near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that leak no benchmark question."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality", accepted_quality),
    ("near_copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of data_dir, each one written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
