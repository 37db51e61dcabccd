"""Fill gaps in numeric columns from a row's other values, under one multivariate normal distribution.

Values are scaled to sign(x) ln(1 + |x|). The most likely mean and covariance follow from expectation-
maximisation. An E-step needs of the rows only, for each pattern of gaps, their number, sums and cross
products, so these are gathered once and every step runs on them; their size follows the number of
patterns, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps end when no filled value can move further, in standard deviations of its scaled column.
#: It is well below the deviation that users notice because steps shrink slowly towards the end.
TOLERANCE = 1e-7
MAX_COLUMNS = 24  # a pattern is one bit a column
PATTERNS_AT_ONCE = 4096
DETERMINED = 1e-4  # a column with a smaller share of its deviation left is settled by the others
_RIDGE = 1e-10  # keeps columns that determine each other solvable


def scaled(x: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.log1p(np.abs(x))


def unscaled(z: np.ndarray) -> np.ndarray:
    return np.sign(z) * np.expm1(np.abs(z))


def _scaled_column(name: str) -> Column:
    x = F.col(name).cast("double")
    return F.when(~F.isnan(x), F.signum(x) * F.log1p(F.abs(x)))


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.to_numpy(dtype=np.float64, na_value=np.nan)


@dataclass(frozen=True)
class NormalFill:
    """Centres and deviations of the scaled columns, and mean and covariance in units of these.

    A constant column has deviation 0 and is filled with its value in constants; a column without values
    has NaN there and stays empty.
    """

    constants: np.ndarray
    centres: np.ndarray
    deviations: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    def _weights(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return regressions(self.mean, self.covariance, present[None, self.deviations > 0])

    def fill(self, values: np.ndarray, cache: dict[bytes, tuple]) -> np.ndarray:
        """The rows with their gaps (NaN) filled; present values stay as they are."""
        present, live = ~np.isnan(values), self.deviations > 0
        out = np.where(present | live, values, self.constants)
        units = (scaled(values[:, live]) - self.centres[live]) / self.deviations[live]
        patterns, rows = np.unique(present, axis=0, return_inverse=True)
        for number, pattern in enumerate(patterns):
            gaps = np.flatnonzero(~pattern & live)
            if not gaps.size:
                continue
            if pattern.tobytes() not in cache:
                cache[pattern.tobytes()] = tuple(x[0] for x in self._weights(pattern))
            base, weights = cache[pattern.tobytes()]
            own = np.flatnonzero(rows.ravel() == number)
            expected = base + np.where(pattern[live], units[own], 0.0) @ weights.T
            out[np.ix_(own, gaps)] = unscaled(expected * self.deviations[live] + self.centres[live])[:, ~pattern[live]]
        return out


    def surprise(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each present value should be given the row's others, and its distance from that in deviations.

        Both are NaN for gaps, constant columns and values that the others determine.
        """
        live = np.flatnonzero(self.deviations > 0)
        units = (scaled(values[:, live]) - self.centres[live]) / self.deviations[live]
        expected, distance = np.full(values.shape, np.nan), np.full(values.shape, np.nan)
        patterns, rows = np.unique(~np.isnan(units), axis=0, return_inverse=True)
        for number, pattern in enumerate(patterns):
            own, known = np.flatnonzero(rows.ravel() == number), np.flatnonzero(pattern)
            covariance = self.covariance[np.ix_(known, known)]
            precision = np.linalg.inv(covariance + _RIDGE * np.eye(known.size))
            spread = 1 / np.sqrt(np.diag(precision))  # of a value given the others
            gap = (units[np.ix_(own, known)] - self.mean[known]) @ precision * spread**2
            free = spread >= DETERMINED * np.sqrt(np.diag(covariance))
            place = np.ix_(own, live[known[free]])
            hoped = (units[np.ix_(own, known)] - gap) * self.deviations[live[known]] + self.centres[live[known]]
            expected[place], distance[place] = unscaled(hoped)[:, free], (gap / spread)[:, free]
        return expected, distance


def regressions(mean: np.ndarray, covariance: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pattern, base and weights with which base + weights @ x is the expected row given the present x."""
    both = present[:, :, None] & present[:, None, :]
    size = mean.size
    inverse = np.linalg.inv(np.where(both, covariance + _RIDGE * np.eye(size), np.eye(size)))
    weights = np.where(present[:, :, None], np.eye(size), covariance @ np.where(both, inverse, 0.0)) * present[:, None, :]
    return mean - weights @ mean, weights


def pattern_moments(df: DataFrame, cols: Sequence[str], centres: np.ndarray, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of present columns, and for each the number of rows, sums and cross products."""
    size = len(cols)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        rows = lambda: pd.DataFrame({"pattern": list(found), "sums": [s.tolist() for s in found.values()]})
        for pdf in batches:
            values = (scaled(_matrix(pdf)) - centres) / deviations
            present = ~np.isnan(values)
            values = np.where(present, values, 0.0)
            codes = present @ (1 << np.arange(size))
            order = np.argsort(codes, kind="stable")
            patterns, starts = np.unique(codes[order], return_index=True)
            for pattern, own in zip(patterns.tolist(), np.split(values[order], starts[1:])):
                sums = np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
                found[pattern] = found.get(pattern, 0.0) + sums
            if len(found) > PATTERNS_AT_ONCE:
                yield rows()
                found.clear()
        yield rows()

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(gather, "pattern long, sums array<double>")
    rows = parts.groupBy("pattern").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    present = (np.array([r["pattern"] for r in rows], np.int64)[:, None] >> np.arange(size)) & 1 == 1
    return present, np.array([r["sums"].toArray() for r in rows]).reshape(len(rows), 1 + size + size * size)


def most_likely(present: np.ndarray, moments: np.ndarray, reach: np.ndarray, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance under which the present values are most likely.

    reach bounds the size of each column's values, and with it how far a step can move a filled value.
    """
    size = present.shape[1]
    n, sums, products = moments[:, 0], moments[:, 1 : size + 1], moments[:, size + 1 :].reshape(-1, size, size)
    mean, covariance = np.zeros(size), np.eye(size)
    before, chunks = None, [slice(i, i + PATTERNS_AT_ONCE) for i in range(0, len(n), PATTERNS_AT_ONCE)]
    while True:
        now = [regressions(mean, covariance, present[c]) for c in chunks]
        if before and max(np.max(np.abs(a - b) + np.abs(v - w) @ reach) for (a, v), (b, w) in zip(before, now)) <= tolerance:
            return mean, covariance
        first, second = np.zeros(size), np.zeros((size, size))
        for c, (base, weights) in zip(chunks, now):
            known = (weights @ sums[c][:, :, None])[:, :, 0]
            left = np.where(present[c][:, :, None] | present[c][:, None, :], 0.0, covariance - weights @ covariance)
            mixed = known[:, :, None] * base[:, None, :]
            first += (n[c][:, None] * base + known).sum(axis=0)
            second += (weights @ products[c] @ weights.transpose(0, 2, 1) + mixed + mixed.transpose(0, 2, 1) + n[c][:, None, None] * (base[:, :, None] * base[:, None, :] + left)).sum(axis=0)
        mean = first / n.sum()
        covariance = second / n.sum() - np.outer(mean, mean)
        before = now


def fit_normal_fill(df: DataFrame, cols: Sequence[str], tolerance: float = TOLERANCE) -> NormalFill:
    """Learn from all rows of df how to fill gaps in cols (NaN counts as a gap)."""
    if len(cols) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be filled together")
    aggs = [(F.avg, "mean"), (F.stddev_pop, "deviation"), (F.min, "low"), (F.max, "high")]
    statistics = [f(_scaled_column(c)).alias(f"{name}{i}") for i, c in enumerate(cols) for f, name in aggs]
    row = df.agg(*statistics, *[F.min(F.col(c).cast("double")).alias(f"value{i}") for i, c in enumerate(cols)]).first()
    stat = lambda name: np.array([np.nan if row[f"{name}{i}"] is None else row[f"{name}{i}"] for i in range(len(cols))])
    low, high = stat("low"), stat("high")
    varies = low < high
    centres, deviations = np.where(varies, stat("mean"), low), np.where(varies, stat("deviation"), 0.0)
    live = np.flatnonzero(varies)
    if not live.size:
        return NormalFill(stat("value"), centres, deviations, np.zeros(0), np.zeros((0, 0)))
    present, moments = pattern_moments(df, [cols[i] for i in live], centres[live], deviations[live])
    reach = np.maximum(high - centres, centres - low)[live] / deviations[live]
    return NormalFill(stat("value"), centres, deviations, *most_likely(present, moments, reach, tolerance))


def fill_gaps(df: DataFrame, cols: Sequence[str], model: NormalFill) -> DataFrame:
    """df with the columns cols as doubles and their gaps filled; a map-only pass."""
    others = [c for c in df.columns if c not in cols]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others), *(f"`{c}` double" for c in cols)])

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[bytes, tuple] = {}
        for pdf in batches:
            if len(cache) > PATTERNS_AT_ONCE:
                cache.clear()
            values = pd.DataFrame(model.fill(_matrix(pdf[list(cols)]), cache), columns=list(cols), index=pdf.index)
            yield pd.concat([pdf[others], values], axis=1)

    filled = df.select(*others, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(fill, schema)
    return filled.select(*others, *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in cols])


def unlikely_values(df: DataFrame, key: str, cols: Sequence[str], model: NormalFill, min_deviation: float) -> DataFrame:
    """One row for each value of cols at least min_deviation from what the row's other values suggest; map-only."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = _matrix(pdf[list(cols)])
            expected, distance = model.surprise(values)
            row, col = np.nonzero(np.abs(distance) >= min_deviation)  # NaN is never beyond the limit
            yield pd.DataFrame({
                key: pdf[key].to_numpy()[row], "column_name": np.array(cols, object)[col], "value": values[row, col],
                "expected_value": expected[row, col], "deviation": distance[row, col],
            })

    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, column_name string, value double, expected_value double, deviation double"
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(find, schema)
