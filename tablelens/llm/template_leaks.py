"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, units behind them and names inside sentences are replaced by
placeholders. Windows of five template words are looked up by hash among the benchmark's windows.
Windows found at about the same distance from their places in the question form one occurrence of it.
Within an occurrence the replaced values must correspond: one value of the question always stands for
the same value of the document. A document leaks a question if the windows that pass in one occurrence
make up four fifths of the question's.

Names are told by their capital letters, which a copy may have lost. So windows of the plain words, in
lower case, are looked up in the same way. A question shorter than a window is found where its words
stand as a sentence or line of their own.

The benchmark is shared with all tasks in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import BYTE_VALUE, LOWER, blocks, hash_runs, hashed_words, mix, run_starts, text_bytes
from tablelens.sources.tables import read_table

WINDOW = 5
MIN_LITERAL = 2  # words of a window that are no placeholders
MIN_COVERAGE = 0.8
BLOCK_CHARS = 16 << 20  # benchmark text that is shared with all tasks at once

UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles mg g kg t lb lbs oz pound pounds ml l litre litres liter liters gallon gallons "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "percent degrees dollars euros usd eur gbp cents mph kmh kph w kw v j kj cal kcal gb mb kb hz"
)

_WORD = np.ones(256, bool)
_WORD[:48] = _WORD[58:65] = _WORD[91:97] = _WORD[123:128] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:;\n\"")] = True
_UNIT_HASHES = np.sort(np.concatenate([w.hashes for w in hashed_words(pa.array(UNITS.split()))]))
_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (1, 2, 3))
_PLACES = mix(np.arange(11, 11 + WINDOW, dtype=np.uint64))
_LITERAL = np.uint64(4)


class Templates:
    """Template words of rows first .. : rows[i]:rows[i+1] are row i's; values keep what was replaced."""

    def __init__(self, first: int, part: np.ndarray, edges: np.ndarray):
        inside = _WORD[part]
        starts = run_starts(inside, edges)
        values = hash_runs(np.where(inside, BYTE_VALUE[LOWER[part]], np.uint64(0)), starts)
        number = _DIGIT[part[starts]]
        opens = np.isin(starts, edges)
        gap = part[np.maximum(starts - 1, 0)]
        joined = np.zeros(starts.size, bool)  # 3.5 and 1,000 are one number
        joined[1:] = number[1:] & number[:-1] & np.isin(gap[1:], list(b".,")) & inside[np.maximum(starts[1:] - 2, 0)] & ~opens[1:]
        ends = np.concatenate([[0], np.cumsum(_ENDS[part])])
        begins = opens.copy()  # the first word of a row or sentence
        if starts.size:
            begins[0] = True
            begins[1:] |= ends[starts[1:]] > ends[starts[:-1]]
            begins |= np.isin(np.arange(starts.size), np.searchsorted(starts, edges))
        name = (part[starts] >= 65) & (part[starts] <= 90) & ~begins
        unit = np.zeros(starts.size, bool)
        unit[1:] = number[:-1] & np.isin(values[1:], _UNIT_HASHES) & ~begins[1:]
        codes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values | _LITERAL)))
        keep = ~joined
        self.first, self.codes, self.values, self.begins = first, codes[keep], values[keep], begins[keep]
        self.plain = self.values | _LITERAL
        self.rows = np.searchsorted(starts[keep], edges)

    def windows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that lie in one row and have enough literal words."""
        n = codes.size - WINDOW + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes, literal = np.zeros(n, np.uint64), np.zeros(n, np.int8)
        for k in range(WINDOW):
            hashes += mix(codes[k : k + n] ^ _PLACES[k])
            literal += codes[k : k + n] > _NAME
        whole = literal >= MIN_LITERAL
        for k in range(1, WINDOW):
            inner = self.rows[1:-1] - k
            whole[inner[(inner >= 0) & (inner < n)]] = False
        starts = np.flatnonzero(whole)
        return starts, mix(hashes[starts])

    def short_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows, starts, ends and hashes of the runs of whole sentences that are shorter than a window."""
        breaks = np.append(self.begins, True)
        starts = np.flatnonzero(self.begins)
        found = []
        for size in range(1, WINDOW):
            own = starts[starts + size <= self.plain.size]
            own = own[breaks[own + size]]
            row = np.searchsorted(self.rows, own, side="right") - 1
            inside = own + size <= self.rows[row + 1]
            own, row = own[inside], row[inside]
            hashes = np.full(own.size, size, np.uint64)
            for k in range(size):
                hashes = mix(hashes) ^ self.plain[own + k]
            found.append((row, own, own + size, mix(hashes)))
        return tuple(np.concatenate(x) for x in zip(*found))


def templates(texts: pa.Array) -> Iterator[Templates]:
    data, offsets = text_bytes(texts)
    for low, high in blocks(offsets):
        if offsets[high] > offsets[low]:
            yield Templates(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])


class Windows:
    """The windows of a block of benchmark items in one reading of their words, for lookup by hash."""

    def __init__(self, parts: list[Templates], items: int, reading: str):
        owners, places, hashes, codes, values = [], [], [], [], []
        for part in parts:
            starts, found = part.windows(getattr(part, reading))
            rows = np.searchsorted(part.rows, starts, side="right") - 1
            owners.append(rows + part.first)
            places.append(starts - part.rows[rows])
            hashes.append(found)
            at = starts[:, None] + np.arange(WINDOW)
            codes.append(getattr(part, reading)[at])
            values.append(part.values[at])
        none = np.zeros((0, WINDOW), np.uint64)
        hashes = np.concatenate([*hashes, none[:, 0]])
        order = np.argsort(hashes, kind="stable")
        self.reading, self.hashes = reading, hashes[order]
        self.owners, self.places = (np.concatenate([*x, np.zeros(0, np.int64)])[order] for x in (owners, places))
        self.codes, self.values = (np.concatenate([*x, none])[order] for x in (codes, values))
        self.totals = np.bincount(self.owners, minlength=items)
        self._known = np.zeros(1 << 22, bool)  # spares most windows the search
        self._known[self.hashes & np.uint64((1 << 22) - 1)] = True

    def leaks(self, part: Templates) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, coverage, replaced values) of every item that a row leaks."""
        starts, hashes = part.windows(getattr(part, self.reading))
        maybe = np.flatnonzero(self._known[hashes & np.uint64((1 << 22) - 1)])
        low, high = (np.searchsorted(self.hashes, hashes[maybe], side=s) for s in ("left", "right"))
        hits = defaultdict(list)
        for i in np.flatnonzero(high > low):
            start = starts[maybe[i]]
            row = int(np.searchsorted(part.rows, start, side="right")) - 1
            for window in range(low[i], high[i]):
                hits[row, int(self.owners[window])].append((int(start), window))
        for (row, item), pairs in hits.items():
            found = [self._consistent(part, own, self.totals[item]) for own in self._occurrences(pairs, self.totals[item])]
            coverage, replaced = max(found, key=lambda x: (x[0], -x[1]), default=(0.0, 0))
            if coverage >= MIN_COVERAGE:
                yield row, item, coverage, replaced

    def _occurrences(self, pairs: list[tuple[int, int]], total: int) -> Iterator[list[tuple[int, int]]]:
        """Groups of hits with enough of the question's windows, at distances that differ by little.

        They may differ by less than a window, so that a phrase repeated behind the question stays
        apart, or by the question's length, for questions with words put in between.
        """
        if len({window for _, window in pairs}) < MIN_COVERAGE * total:
            return
        pairs = sorted(pairs, key=lambda p: p[0] - self.places[p[1]])
        shifts = np.array([start - self.places[window] for start, window in pairs])
        for tolerance in {WINDOW - 1, max(WINDOW - 1, int(total))}:
            lows = np.unique(shifts, return_index=True)[1]
            highs, before = np.searchsorted(shifts, shifts[lows] + tolerance, side="right"), 0
            for low, high in zip(lows.tolist(), highs.tolist()):
                if high > before and high - low >= MIN_COVERAGE * total and len({window for _, window in pairs[low:high]}) >= MIN_COVERAGE * total:
                    yield pairs[low:high]
                before = high

    def _consistent(self, part: Templates, pairs: list[tuple[int, int]], total: int) -> tuple[float, int]:
        """The share of the question's windows whose replaced values agree with the occurrence's usual ones."""
        slots = {
            (start, window): [(int(a), int(b)) for a, b, code in zip(self.values[window], part.values[start : start + WINDOW], self.codes[window]) if code <= _NAME]
            for start, window in pairs
        }
        seen = defaultdict(Counter)
        for found in slots.values():
            for mine, theirs in found:
                seen[mine][theirs] += 1
        usual = {mine: counts.most_common(1)[0][0] for mine, counts in seen.items()}
        passed = {window for (_, window), found in slots.items() if all(usual[a] == b for a, b in found)}
        return len(passed) / total, sum(a != b for a, b in usual.items())


class Questions:
    """A block of benchmark items, to be found in texts."""

    def __init__(self, items: pa.Table):
        self.ids, parts = items["item_id"].to_pylist(), list(templates(items["text"]))
        self.readings = [Windows(parts, len(self.ids), reading) for reading in ("codes", "plain")]
        self.short = defaultdict(list)
        for part in parts:
            rows, starts, ends, hashes = part.short_runs()
            whole = (part.rows[rows] == starts) & (part.rows[rows + 1] == ends)
            for row, own in zip(rows[whole].tolist(), hashes[whole].tolist()):
                self.short[own].append(row + part.first)
        self._short = np.fromiter(self.short, np.uint64, len(self.short))

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, object, float, int]]:
        """(row, item_id, coverage, replaced values) of every question that a row leaks."""
        for part in templates(texts):
            best = {}
            for reading in self.readings:
                for row, item, coverage, replaced in reading.leaks(part):
                    best[row, item] = max(best.get((row, item), (0.0, 0)), (coverage, -replaced))
            if self.short:
                rows, _, _, hashes = part.short_runs()
                for i in np.flatnonzero(np.isin(hashes, self._short)):
                    best |= {(int(rows[i]), item): (1.0, 0) for item in self.short[int(hashes[i])]}
            for (row, item), (coverage, replaced) in best.items():
                yield row + part.first, self.ids[item], coverage, -replaced


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, n_replaced) for each document and question that it leaks.

    docs has doc_id and text, benchmark item_id and text. Null and empty texts match nothing.
    Repeated rows of docs give repeated results; an empty table on either side gives none.
    """
    spark, kind = docs.sparkSession, benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks_needed = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    schema = f"doc_id long, item_id {kind}, coverage double, n_replaced long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks_needed):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks_needed)) == block).toArrow()
        shared = spark.sparkContext.broadcast(Questions(own))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(shared.value.leaks(batch.column(1)))
                ids = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([r[1] for r in rows], own.schema.field("item_id").type), pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int64())],
                    ["doc_id", "item_id", "coverage", "n_replaced"],
                )

        found = found.union(docs.select("doc_id", "text").mapInArrow(scan, schema)) if block else docs.select("doc_id", "text").mapInArrow(scan, schema)
    return found


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark questions found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
