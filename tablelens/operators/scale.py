"""Standardisation to z-scores with the population standard deviation.

Spark ML's ``StandardScaler`` does not centre by default and divides by the sample
deviation; here the mean and population deviation come from one SQL aggregation, and a
constant column maps to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    features: list[str]
    means: dict[str, float]
    stds: dict[str, float]

    def z(self, name: str) -> Column:
        mean, std = self.means[name], self.stds[name]
        c = F.col(name).cast("double")
        if std is None or std == 0.0 or mean is None:
            return F.when(c.isNotNull(), F.lit(0.0))
        return (c - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns followed by one z-score column per feature (same names)."""
        return df.select(*keep, *[self.z(f).alias(f) for f in self.features])

    def to_dict(self) -> dict:
        return {"features": self.features, "means": self.means, "stds": self.stds}

    @staticmethod
    def from_dict(d: dict) -> Standardizer:
        return Standardizer(list(d["features"]), dict(d["means"]), dict(d["stds"]))


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> Standardizer:
    """Means and population deviations of ``features`` in one aggregation job."""
    feats = list(features)
    aggs = []
    for i, f in enumerate(feats):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = {f: (None if row[f"m{i}"] is None else float(row[f"m{i}"])) for i, f in enumerate(feats)}
    stds = {f: (None if row[f"s{i}"] is None else float(row[f"s{i}"])) for i, f in enumerate(feats)}
    return Standardizer(feats, means, stds)
