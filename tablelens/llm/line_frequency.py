"""Quality rules for documents, among them lines that many documents of one host repeat.

Lines are counted by hash over the documents of a host. Those above the limit are taken out of the
texts, and a document left with too little text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize
from tablelens.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

MIN_DOCUMENTS = 20  # a line in so many documents of a host is taken out, however large the host
MIN_LEFT = 0.5  # of a document's characters

def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of so many words that occur twice or more in the array.

    Windows are compared by 64-bit hashes, sorted together with their positions, so that equal windows
    become neighbours; documents without a repetition skip that.
    """
    every = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window))))
    hashes = F.slice(every, F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(0)))

    def positions(sorted_windows: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(sorted_windows, i)["hash"] == w["hash"], F.lit(False))
        return F.sort_array(F.filter(F.transform(sorted_windows, lambda w, i: F.when(same(w, i - 1) | same(w, i + 1), w["place"])), lambda p: p.isNotNull()))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    repeated = _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _bind(_bind(placed(h), positions), covered)).otherwise(F.lit(0)))
    return F.when(F.size(words) > window, repeated).otherwise(F.lit(0)).cast("long")


def _bind(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """The hash of a normalised line (lower case, digits as 0, no blanks around); null without a word."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.xxhash64(F.regexp_replace(F.lower(trimmed), "[0-9]", "0")))


def _with_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and text, with counts of words, characters, symbols and repetitions."""
    text, trimmed = F.coalesce("text", F.lit("")), lambda c: F.length(F.btrim(c, F.lit(BLANKS))) > 0
    words = F.when(trimmed(text), F.split(F.btrim(text, F.lit(BLANKS)), BLANK_RUN)).otherwise(F.array().cast("array<string>"))
    split = docs.select("doc_id", "source", "text", words.alias("words"), F.filter(_lines(text), trimmed).alias("lines"))
    return split.select(
        "doc_id", "source", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.length(text).cast("long").alias("n_chars"),
    )


def frequent_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(host, hash) of lines in at least min_documents distinct documents of a host.

    lines has host, document and the array hashes.
    """
    each = lines.select("host", "document", F.explode("hashes").alias("hash"))
    return each.groupBy("host", "hash").agg(F.count_distinct("document").alias("documents")).where(F.col("documents") >= min_documents).select("host", "hash")


def without_frequent_lines(docs: DataFrame) -> DataFrame:
    """All rows of docs (doc_id, text, source), with the lines that many documents of a host repeat taken out of text.

    The other lines keep their order; a text without such lines stays as it is. Documents without a
    source share one nameless host, and one without an id counts by its text. What is taken out is
    joined back by the hash of id, host and text: copies under many ids spread over the tasks, and
    repeated rows stay equal.
    """
    host, text = F.coalesce("source", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", host, text)
    hashes = F.array_compact(F.array_distinct(F.transform(_lines(text), _line_hash)))
    lines = materialize(docs.select(host.alias("host"), key.alias("__key"), F.coalesce("doc_id", F.xxhash64(text)).alias("document"), hashes.alias("hashes")), "line_hashes")
    found = lines.select("__key", "host", F.explode("hashes").alias("hash")).join(frequent_lines(lines), ["host", "hash"])
    frequent = found.groupBy("__key").agg(F.collect_set("hash").alias("__frequent"))
    rest = F.filter(_lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains("__frequent", _line_hash(x)), F.lit(False)))
    joined = docs.withColumn("__key", key).join(frequent, "__key", "left")
    return joined.withColumn("text", F.when(F.col("__frequent").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))).select(docs.columns)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's text without frequent lines, counts of its whole text, and whether it is kept.

    `n_removed_chars` went with the frequent lines and their line breaks. A document is kept if it
    has enough words and few repeated windows (else `base_failed`), and at least half of its
    characters are left. A null text counts as empty.
    """
    left = F.coalesce(F.length("text"), F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        without_frequent_lines(_with_counts(docs)).drop("source")
        .withColumn("n_removed_chars", F.col("n_chars") - left)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_LEFT * F.col("n_chars")))
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).drop("text")
