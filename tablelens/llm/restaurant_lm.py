"""A hierarchical Pitman-Yor language model, fitted and applied by joins and grouped sums.

Every word is a context with a restaurant of its own, in which the words that follow it are served;
the start of a text is one more context. In each restaurant customers (occurrences of a word) sit at
tables, and each table is a customer of the parent that all restaurants share. The parent holds one
table for each known word and keeps the rest of its probability for all unknown words together.

Seatings are sampled by Gibbs sweeps. A sweep takes all customers of one word in one restaurant away
and draws the number of tables at which they sit anew from its exact distribution, given the tables
of all others. That is done for all pairs of context and word at once, with the others' tables as the
sweep before left them. Occurrences that stand alone always have one table and are never drawn.
Predictive probabilities are averaged over several sweeps.

Pairs, contexts and words are ordinary rows, which Spark joins and adds up; only a few sums over the
whole corpus and a short list of its most frequent words reach the driver. Draws depend on the pair and the sweep alone, so a task that runs
again gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import hashed_words, mix
from tablelens.session import WorkFiles
from tablelens.sources.tables import read_table

BURN_IN, SAMPLES = 2, 2  # sweeps that are passed over, and sweeps that are averaged
STRENGTH = 1.0
EXACT_CUSTOMERS = 512  # beyond, table numbers follow the limit for many customers
BLOCK_TOKENS = 1 << 19  # texts scored together; memory of a task follows it
SLICES = 4  # parts of all contexts that are moved one after the other; a power of two
ROWS = 1024  # rows, at most, in which a block asks for a slice, unless there are more buckets

_START, _END = mix(np.array([0x57A, 0xE0F], np.uint64))
END = int(_END.view(np.int64))
_SPREAD = 0x9E3779B1  # sets the parts of a context apart


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of the values from each start to the next, as one binary value each."""
    offsets = np.append(starts, values.size) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and how many each row has."""
    values, sizes = [np.zeros(0, kind)], [np.zeros(0, np.int64)]
    for chunk in column.cast(pa.large_binary()).chunks:
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            values.append(np.frombuffer(chunk.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind))
            sizes.append(np.diff(offsets) // np.dtype(kind).itemsize)
    return np.concatenate(values), np.concatenate(sizes)


def _positions(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among distinct keys; their number if it is missing."""
    order = np.argsort(keys)
    at = np.append(order, keys.size)[np.searchsorted(keys, wanted, sorter=order)]
    return np.where(np.append(keys, keys.dtype.type(0))[at] == wanted, at, keys.size)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, held_out, text) gathered into blocks, one row each.

    A block has the ids and marks of its texts, its distinct words, and all texts behind each other as
    numbers of these words, each text between a start and an end.
    """
    ids, held, lines, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        found = pa.array(np.concatenate(lines)).dictionary_encode()
        words, places = np.unique(_numbers(found.dictionary), return_inverse=True)
        tokens = places.astype(np.int32)[_numbers(found.indices)]
        rows = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (pa.concat_arrays(ids), pa.concat_arrays(held))]
        return pa.RecordBatch.from_arrays([*rows, _packed(words, [0]), _packed(tokens, [0])], ["doc_id", "held_out", "words", "tokens"])

    for batch in batches:
        for part in hashed_words(batch.column(2)):
            rows = part.offsets.size - 1
            starts, ends = part.offsets[:-1] + 2 * np.arange(rows), part.offsets[1:] + 2 * np.arange(rows) + 1
            line, inside = np.empty(part.hashes.size + 2 * rows, np.uint64), np.ones(part.hashes.size + 2 * rows, bool)
            inside[starts] = inside[ends] = False
            line[starts], line[ends], line[inside] = _START, _END, part.hashes
            ids.append(batch.column(0).slice(part.first, rows))
            held.append(batch.column(1).slice(part.first, rows))
            lines.append(line)
            size += line.size
            if size >= BLOCK_TOKENS:
                yield block()
                ids, held, lines, size = [], [], [], 0
    if lines:
        yield block()


class Buckets(NamedTuple):
    """How contexts are dealt over tasks; the pairs of a frequent context are dealt over 64 parts by the word."""

    number: int
    frequent: np.ndarray

    def of_pairs(self, contexts: np.ndarray, words: np.ndarray, often: np.ndarray) -> np.ndarray:
        """Numbers whose remainder by the number of buckets is the bucket, and which are finer than it in small inputs."""
        finer = self.number * -(-ROWS // self.number)
        return ((contexts >> np.uint64(32)) + np.where(often, words >> np.uint64(58), np.uint64(0)) * np.uint64(_SPREAD)) % np.uint64(finer)

    def of_rows(self) -> Column:
        """The bucket of rows with a context and a part."""
        return F.pmod(F.shiftrightunsigned("context", 32) + F.col("part") * F.lit(_SPREAD), F.lit(self.number)).cast("int")


class Followers:
    """The distinct pairs of neighbours in a block whose contexts belong to one of the slices.

    Pairs are ordered by bucket, context and word. `rows` has the first pair of each row that is sent
    to a bucket, and `first` the first pair of each context in a row.
    """

    def __init__(self, words: np.ndarray, tokens: np.ndarray, held: np.ndarray, number: int, buckets: Buckets):
        begins = tokens == np.searchsorted(words, _START)
        self.texts = np.cumsum(begins) - 1
        self.at = np.flatnonzero(~begins[1:] & (words % np.uint64(SLICES) == number)[tokens[:-1]])
        codes, pair = np.unique(tokens[self.at].astype(np.int64) * words.size + tokens[self.at + 1], return_inverse=True)
        context, word = np.divmod(codes, words.size)
        row = buckets.of_pairs(words[context], words[word], np.isin(words, buckets.frequent)[context])
        order = np.argsort(row.astype(np.uint16) if row.size and row.max() < 1 << 16 else row, kind="stable")
        place = np.empty(order.size, np.int64)
        place[order] = np.arange(order.size)
        self.pair, self.context, self.word, row = place[pair], context[order], word[order], row[order]
        self.learned = np.bincount(self.pair, ~held[self.texts[self.at]], codes.size).astype(np.int32)
        change = np.ones(codes.size, bool)
        change[1:] = row[1:] != row[:-1]
        self.rows = np.flatnonzero(change)
        self.buckets = (row[self.rows] % np.uint64(buckets.number)).astype(np.int32)
        change[1:] |= self.context[1:] != self.context[:-1]
        self.first = np.flatnonzero(change)


def _block(words: pa.Scalar, tokens: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(tokens.as_buffer(), np.int32)


def _frequent_words(blocks: DataFrame) -> np.ndarray:
    """Up to 1,000 words that make up a thousandth of some block, the most frequent ones of all."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                words, tokens = _block(*row)
                counts = np.bincount(tokens)
                many = np.flatnonzero(counts * 1000 > tokens.size)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)[many]), pa.array(counts[many])], ["word", "n"])

    found = blocks.select("words", "tokens").mapInArrow(often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r.word for r in found.orderBy(F.desc("n"), "word").limit(1000).collect()], np.int64).view(np.uint64)


def _asked(blocks: DataFrame, number: int, buckets: Buckets) -> DataFrame:
    """Each block's contexts of one slice with the words that follow, and how often in training texts.

    A row has several contexts of one bucket, how many words follow each, and all these words.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held, words, tokens in zip(*batch.columns):
                words, tokens = _block(words, tokens)
                found = Followers(words, tokens, _numbers(held.values), number, buckets)
                rows, first = found.rows, found.first
                contexts = np.searchsorted(first, rows)
                columns = [
                    *map(pa.array, (found.buckets, np.full(rows.size, block.as_py()), np.arange(rows.size))),
                    _packed(words[found.context[first]], contexts), _packed(np.diff(first, append=found.word.size).astype(np.int32), contexts),
                    _packed(words[found.word], rows), _packed(found.learned, rows),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "row", "contexts", "followers", "words", "learned"])

    return blocks.select("block", "held_out", "words", "tokens").mapInArrow(asked, "bucket int, block long, row long, contexts binary, followers binary, words binary, learned binary")


def _counted(asked: pa.Table) -> pa.Table:
    """The pairs of a bucket that occur in training texts; `sought` if a block has them only in others."""
    words, learned = _unpacked(asked["words"], np.uint64)[0], _unpacked(asked["learned"], np.int32)[0]
    contexts = np.repeat(_unpacked(asked["contexts"], np.uint64)[0], _unpacked(asked["followers"], np.int32)[0])
    pairs, at = np.unique(mix(contexts) + words, return_inverse=True)
    n, sought, context = np.bincount(at, learned, pairs.size).astype(np.int64), np.zeros(pairs.size, bool), np.empty_like(pairs)
    context[at], sought[at[learned == 0]] = contexts, True
    order = np.argsort(context)
    order = order[n[order] > 0]
    word = pairs[order] - mix(context[order])
    return pa.table({"context": context[order].view(np.int64), "word": word.view(np.int64), "n": n[order], "sought": sought[order]})


@lru_cache(maxsize=2)
def seating_weights(discount: float, size: int = EXACT_CUSTOMERS) -> np.ndarray:
    """[n, t]: the log of the summed weights of all ways to seat n customers at t tables."""
    logs = np.full((size + 1, size + 1), -np.inf)
    logs[1, 1] = 0.0
    for n in range(1, size):
        logs[n + 1, 1 : n + 2] = np.logaddexp(logs[n, : n + 1], np.log(np.maximum(n - discount * np.arange(1, n + 2), 1e-300)) + logs[n, 1 : n + 2])
    return logs


def draw_tables(customers: np.ndarray, in_context: np.ndarray, in_parent: np.ndarray, everywhere: np.ndarray, uniform: np.ndarray, discount: float, parent_discount: float) -> np.ndarray:
    """The number of tables for the customers of each pair, by a uniform number in [0, 1).

    in_context, in_parent and everywhere count the tables of other pairs: in the same restaurant, with
    the same word, and all.
    """

    def steps(rows: np.ndarray, size: int) -> np.ndarray:
        """Log weights of 1 to size tables without the ways to seat customers at them."""
        more = np.arange(1, size)
        context, parent, total = (x[rows, None] + more for x in (in_context, in_parent, everywhere))
        gains = np.log((STRENGTH + discount * context) * (parent - parent_discount) / (STRENGTH + total))
        return np.concatenate([np.zeros((len(rows), 1)), np.cumsum(gains, axis=1)], axis=1)

    def chosen(logs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        sums = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
        return 1 + np.sum(sums[:, :-1] <= uniform[rows, None] * sums[:, -1:], axis=1)

    tables = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    values, starts = np.unique(customers[order], return_index=True)
    for n, rows in zip(values.tolist(), np.split(order, starts[1:])):
        if 1 < n <= EXACT_CUSTOMERS:
            tables[rows] = chosen(steps(rows, n) + seating_weights(discount)[n, 1 : n + 1], rows)
        elif n > 1:
            for row in rows[:, None]:
                size = 0
                while size < n:  # until more tables have no chance
                    size = min(n, max(256, 2 * size))
                    logs = steps(row, size)
                    logs[:, 1:] -= np.cumsum(np.log(discount * np.arange(1, size)))
                    if logs[0, -1] < logs.max() - 40:
                        break
                tables[row] = chosen(logs, row)
    return tables


def _discount(once: int | None, twice: int | None) -> float:
    """The usual estimate from how many counts are one and two."""
    return float(np.clip((once or 0) / max((once or 0) + 2 * (twice or 0), 1), 0.05, 0.95))


class Restaurants:
    """Counted pairs (context, word, n) and their seating.

    `seated` has the pairs with two or more customers, how many lone customers their context and their
    word have, their present number of tables, and in `draw0`, `draw1` and so on those of the sweeps to
    be averaged.
    """

    def __init__(self, pairs: DataFrame):
        self.pairs, self.files = pairs, WorkFiles(pairs.sparkSession, "lm_restaurants")
        alone = F.count_if(F.col("n") == 1).alias("alone")
        self.contexts = self.files.add("contexts", pairs.groupBy("context").agg(F.sum("n").alias("customers"), alone))
        self.words = self.files.add("words", pairs.groupBy("word").agg(F.sum("n").alias("count"), alone, F.count_if(F.col("n") > 0).alias("kinds")))
        twice = pairs.agg(F.count_if(F.col("n") == 2)).first()[0]
        sums = self.words.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum("alone"), F.count_if(F.col("kinds") == 1), F.count_if(F.col("kinds") == 2)).first()
        self.tokens, self.known, self.alone = (x or 0 for x in sums[:3])
        self.discount, self.parent_discount = _discount(self.alone, twice), _discount(*sums[3:])
        seated = pairs.where("n > 1").select("context", "word", "n", F.lit(1).cast("long").alias("tables"))
        for totals, key in ((self.contexts, "context"), (self.words, "word")):
            seated = seated.join(totals.select(key, F.col("alone").alias(f"{key}_alone")).hint("shuffle_hash"), key)
        self.seated = self.files.add("seated", seated.select("context", "word", "n", "context_alone", "word_alone", "tables"))

    def sweep(self, number: int, keep: bool) -> None:
        """Seat the customers of every pair anew; keep tells whether this seating is averaged."""
        everywhere = self.alone + (self.seated.agg(F.sum("tables")).first()[0] or 0)
        discount, parent_discount = self.discount, self.parent_discount

        @F.arrow_udf("long")
        def draw(customers: pa.Array, tables: pa.Array, context: pa.Array, word: pa.Array, random: pa.Array) -> pa.Array:
            n, own, in_context, in_parent = (x.to_numpy(zero_copy_only=False) for x in (customers, tables, context, word))
            uniform = (random.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(11)) / 2.0**53
            return pa.array(draw_tables(n, in_context - own, in_parent - own, everywhere - own, uniform, discount, parent_discount))

        joined = self.seated
        for key in ("context", "word"):
            drawn = self.seated.groupBy(key).agg(F.sum("tables").alias(f"{key}_drawn"))
            joined = joined.join(drawn.hint("shuffle_hash"), key).withColumn(f"{key}_tables", F.col(f"{key}_alone") + F.col(f"{key}_drawn"))
        drawn = joined.withColumn("tables", draw("n", "tables", "context_tables", "word_tables", F.xxhash64("context", "word", F.lit(number))))
        kept = [F.col("tables").alias(f"draw{len(self.seated.columns) - 6}")] if keep else []
        self.seated = self.files.replace("seated", drawn.select(*self.seated.columns, *kept))

    def totals(self, samples: int) -> tuple[DataFrame, DataFrame, list[float]]:
        """What the kept draws give for contexts (customers, fresh), for words (count, parent), and for unknown words.

        fresh is the weight of a new table in the context, parent the word's probability at the parent.
        """
        each = range(samples)
        drawn = lambda key: self.seated.groupBy(key).agg(*(F.sum(f"draw{i}").alias(f"d{i}") for i in each))
        sums = self.seated.agg(*(F.sum(f"draw{i}") for i in each)).first()
        tables = lambda i: F.col("alone") + F.coalesce(f"d{i}", F.lit(0))
        everywhere = [STRENGTH + self.alone + (sums[i] or 0) for i in each]
        unknown = [(STRENGTH + self.parent_discount * self.known) / x for x in everywhere]
        fresh = F.array(*(STRENGTH + self.discount * tables(i) for i in each))
        parent = F.array(*(F.when(F.col("count") > 0, (tables(i) - self.parent_discount) / everywhere[i]).otherwise(unknown[i]) for i in each))
        contexts = self.contexts.join(drawn("context"), "context", "left").select("context", "customers", fresh.alias("fresh"))
        return contexts, self.words.join(drawn("word"), "word", "left").select("word", "count", parent.alias("parent")), unknown

    def own(self, samples: int) -> DataFrame:
        """The customers of each pair with several of them, less the discounts of its tables."""
        mean = sum((F.col(f"draw{i}") for i in range(samples)), F.lit(0.0)) / samples
        return self.seated.select("context", "word", (F.col("n") - self.discount * mean).alias("own"))

    def chances(self, samples: int) -> DataFrame:
        """context, word, the word's count, and its probability in the context, averaged over the kept draws."""
        contexts, words, _ = self.totals(samples)
        single = self.pairs.where("n < 2").select("context", "word", (F.col("n") * (1 - self.discount)).alias("own"))
        joined = single.union(self.own(samples)).join(contexts, "context").join(words, "word")
        fresh = F.aggregate(F.zip_with("fresh", "parent", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b) / samples
        return joined.select("context", "word", "count", ((F.col("own") + fresh) / (STRENGTH + F.col("customers"))).alias("chance"))


def _answers(unseen: list[float], number: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Give each row asked for its context's values, and for its words what the pairs have of their own."""

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        is_pair = _numbers(model["word"].is_valid())
        contexts, size = _numbers(model["context"]).view(np.uint64), len(unseen)
        (wanted, in_row), (words, words_in_row) = (_unpacked(asked[c], np.uint64) for c in ("contexts", "words"))
        pairs = mix(contexts[is_pair]) + _numbers(model["word"].drop_null()).view(np.uint64)
        own = np.append(_numbers(model["value0"])[is_pair], 0.0)[_positions(pairs, np.repeat(mix(wanted), _unpacked(asked["followers"], np.int32)[0]) + words)]
        table = np.stack([np.append(_numbers(model[f"value{i}"])[~is_pair], unseen[i]) for i in range(size)], axis=1)
        found = table[_positions(contexts[~is_pair], wanted)]
        columns = [asked["block"], pa.array(np.full(len(asked), number)), asked["row"], _packed(found.ravel(), size * (np.cumsum(in_row) - in_row)), _packed(own, np.cumsum(words_in_row) - words_in_row)]
        return pa.table(columns, ["block", "slice", "row", "values", "own"])

    return answer


def _scores(restaurants: Restaurants, buckets: Buckets, ending: list[float], samples: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the texts of a block with the answers to what it asked."""
    tokens_learned, known, alone = restaurants.tokens, restaurants.known, 1 - restaurants.discount

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, held_out = (block[c].combine_chunks().flatten() for c in ("doc_id", "held_out"))
        words, tokens = _block(block["words"][0], block["tokens"][0])
        answers = answers.sort_by([("slice", "ascending"), ("row", "ascending")])
        own, values = _unpacked(answers["own"], np.float64)[0], _unpacked(answers["values"], np.float64)[0].reshape(-1, len(ending))
        slices = [Followers(words, tokens, _numbers(held_out), i, buckets) for i in range(SLICES)]
        table = np.empty((words.size, len(ending)))
        table[np.searchsorted(words, _END)] = ending
        table[np.concatenate([x.context[x.first] for x in slices])] = values
        count, customers, fresh, parent = table[:, 0], table[:, 1], table[:, 2 : 2 + samples], table[:, 2 + samples :]
        logs, first = np.zeros(tokens.size), 0
        for x in slices:
            mine = own[first : first + x.word.size]
            mine = np.where((mine == 0) & (x.learned > 0), alone, mine)  # seen once, here
            chance = (mine + np.mean(fresh[x.context] * parent[x.word], axis=1)) / (STRENGTH + customers[x.context])
            logs[x.at + 1] = np.log10(chance)[x.pair]
            first += x.word.size
        texts, inside = slices[0].texts, tokens != np.searchsorted(words, _START)
        add = lambda x: np.bincount(texts, np.where(inside, x, 0), len(doc_ids))
        base = np.log10((count + 1) / (tokens_learned + known + 1))
        whole = lambda x: pa.array(x.astype(np.int64))
        columns = [doc_ids, held_out, whole(add(1)), whole(add(count[tokens] > 0)), whole(np.full(len(doc_ids), tokens_learned)), pa.array(add(base[tokens])), pa.array(add(logs))]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, held_out: Column, burn_in: int = BURN_IN, samples: int = SAMPLES) -> DataFrame:
    """Learn from the rows where held_out is false and score all rows (doc_id, text).

    Each row gives its number of tokens (words and one end), how many of them occur in the training
    rows, the log10 probability of the text under add-one smoothed word frequencies (base_score) and
    under the model (score). Null and empty texts have just an end. Repeated rows count and are
    scored each; an empty table gives no rows. Other columns are ignored.

    Texts are kept as blocks of numbered words. Blocks ask for the pairs that they have, one slice of
    all contexts after the other, so that only a part of the pairs is on its way at any time.
    """
    files, kind = WorkFiles(docs.sparkSession, "lm_scores"), docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    found = chosen.mapInArrow(text_blocks, f"doc_id array<{kind}>, held_out array<boolean>, words binary, tokens binary")
    blocks = files.add("blocks", found.withColumn("block", F.monotonically_increasing_id()))
    buckets = Buckets(max(16, blocks.count() // SLICES), _frequent_words(blocks))

    for number in range(SLICES):
        asked = _asked(blocks, number, buckets).select("bucket", "contexts", "followers", "words", "learned")
        pairs = files.add("pairs", asked.groupBy("bucket").applyInArrow(_counted, "context long, word long, n long, sought boolean"))
    restaurants = Restaurants(pairs)
    sought = files.add("sought", pairs.where("n = 1 and sought").select("context", "word", F.lit(1 - restaurants.discount).alias("own")))
    files.drop("pairs")
    for number in range(burn_in + samples):
        restaurants.sweep(number, number >= burn_in)

    contexts, words, unknown = restaurants.totals(samples)
    unseen = [0.0, 0.0, *[STRENGTH] * samples, *unknown]
    often = F.col("context").isin(buckets.frequent.view(np.int64).tolist())
    parts = F.when(often, F.array(*(F.lit(i).cast("long") for i in range(64)))).otherwise(F.array(F.lit(0).cast("long")))
    numbers = [F.coalesce("count", F.lit(0)), F.coalesce("customers", F.lit(0)), *(F.get(c, F.lit(i)) for c in ("fresh", "parent") for i in range(samples))]
    values = [F.coalesce(x.cast("double"), F.lit(y)).alias(f"value{i}") for i, (x, y) in enumerate(zip(numbers, unseen))]
    each = contexts.join(words.withColumnRenamed("word", "context"), "context", "full").select("context", F.lit(None).cast("long").alias("word"), *values)
    own = restaurants.own(samples).union(sought).withColumnRenamed("own", "value0")
    own = own.withColumn("part", F.when(often, F.shiftrightunsigned("word", 58)).otherwise(0).cast("long"))
    model = files.add("model", each.withColumn("part", F.explode(parts)).unionByName(own, allowMissingColumns=True))
    restaurants.files.drop("contexts", "words", "seated")
    files.drop("sought")
    ending = next(([r[f"value{i}"] for i in range(len(unseen))] for r in model.where((F.col("context") == END) & F.col("word").isNull()).limit(1).collect()), unseen)

    for number in range(SLICES):
        asked = _asked(blocks, number, buckets).drop("learned")
        known = model.where(F.col("context").bitwiseAND(F.lit(SLICES - 1)) == number).select(buckets.of_rows().alias("bucket"), *model.drop("part").columns)
        given = asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(_answers(unseen, number), "block long, slice long, row long, values binary, own binary")
        answers = files.add("answers", given)
    files.drop("model")

    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    score = _scores(restaurants, buckets, ending, samples)
    for number in range(SLICES):
        some = F.pmod(F.xxhash64("block"), F.lit(SLICES)) == number
        scored = blocks.where(some).groupBy("block").cogroup(answers.where(some).groupBy("block")).applyInArrow(score, schema)
        scores = files.add("scores", scored)
    files.drop("blocks", "answers")
    return scores


def perplexity(scores: DataFrame, score: str = "score") -> DataFrame:
    """One row: the perplexity of all held-out texts together (null without any)."""
    return scores.where("held_out").select(F.pow(F.lit(10.0), -F.sum(score) / F.sum("n_tokens")).alias("perplexity"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    return score_texts(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
