"""Turning cleaned catalogue rows into the complete numeric feature table.

Fitting needs only bounded statistics, all gathered in ONE aggregation over the rows,
grouped by (year bin, score bin, score class): at most a few hundred groups whatever the
table size. From that small table come the year-bin budget means, the code dictionaries
of the bins present and the per-cell moments of gross that grow the regression tree.
Applying the fit is then a single map-only pass with literal lookups: no join and no
shuffle touches the rows.

Steps, in order: drop rows incomplete outside gross and budget; bin year and score; drop
rows lacking either bin; fill budget with the year bin's mean (kept as ``budget_y``);
code each bin over the bins present; fill a missing gross with the tree's prediction for
its (score code, year code) cell; drop rows whose budget is still missing; add the film's
age.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.encode import code_of
from tablelens.operators.tree import Cell, CellTree, grow_tree, merge_cells, tree_predictions
from tablelens.plans.catalog import DATA_SCHEMA, SCORE_EDGES, YEAR_EDGES, as_of_year_col, cleaned, score_bin, score_class, year_bin

# Numeric data columns kept as features, in table order (budget enters as budget_x).
NUMERIC_FEATURES = tuple(
    f.name for f in DATA_SCHEMA.fields if f.dataType.typeName() in ("double", "long") and f.name != "budget"
)
_CELL_KEY = 1000  # cell lookup key = score code * 1000 + year code


@dataclass
class PreparedFit:
    """Everything needed to prepare new rows exactly as the fitted ones."""

    year_edges: list[float]
    as_of_year: int | None
    budget_means: dict[int, float | None]
    year_codes: list[int]
    score_codes: list[int]
    class_codes: list[int]
    pc_imdb_codes: list[int] | None
    cell_predictions: dict[tuple[int, int], float]
    seen_cells: set = field(default_factory=set)
    tree_depth: int = 0

    def to_json(self) -> str:
        return json.dumps(
            {
                "year_edges": self.year_edges,
                "as_of_year": self.as_of_year,
                "budget_means": [[k, v] for k, v in self.budget_means.items()],
                "year_codes": self.year_codes,
                "score_codes": self.score_codes,
                "class_codes": self.class_codes,
                "pc_imdb_codes": self.pc_imdb_codes,
                "cell_predictions": [[a, b, v] for (a, b), v in self.cell_predictions.items()],
                "seen_cells": [list(c) for c in sorted(self.seen_cells)],
                "tree_depth": self.tree_depth,
            }
        )

    @staticmethod
    def from_json(text: str) -> PreparedFit:
        d = json.loads(text)
        return PreparedFit(
            year_edges=list(d["year_edges"]),
            as_of_year=d["as_of_year"],
            budget_means={int(k): v for k, v in d["budget_means"]},
            year_codes=list(d["year_codes"]),
            score_codes=list(d["score_codes"]),
            class_codes=list(d["class_codes"]),
            pc_imdb_codes=None if d["pc_imdb_codes"] is None else list(d["pc_imdb_codes"]),
            cell_predictions={(int(a), int(b)): float(v) for a, b, v in d["cell_predictions"]},
            seen_cells={tuple(c) for c in d["seen_cells"]},
            tree_depth=int(d["tree_depth"]),
        )


def within(col: str, edges: Sequence[float]) -> Column:
    """Whether a value lies in one of the right-closed bins, as a plain range."""
    return (F.col(col) > float(edges[0])) & (F.col(col) <= float(edges[-1]))


def binned(df: DataFrame, year_edges: Sequence[float]) -> DataFrame:
    """Cleaned rows with raw bin indexes ``__year``, ``__score``, ``__class``."""
    return cleaned(df).withColumns({"__year": year_bin(year_edges), "__score": score_bin(), "__class": score_class()})


def fit_preparation(df: DataFrame, year_edges: Sequence[float] = YEAR_EDGES, as_of_year: int | None = None, with_pc_imdb: bool = False) -> PreparedFit:
    """Fit budget means, bin codes and the gross tree from one aggregation over ``df``."""
    rows = binned(df, year_edges).where(F.col("__score").isNotNull())
    g = F.col("gross")
    groups = (
        rows.groupBy("__year", "__score", "__class")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("budget").alias("nb"),
            F.sum("budget").alias("sb"),
            F.count(g).alias("ng"),
            F.avg(g).alias("mg"),
            (F.var_pop(g) * F.count(g)).alias("m2"),
            F.min(g).alias("lo"),
            F.max(g).alias("hi"),
        )
        .collect()
    )
    if as_of_year is None:  # fixed here, so that a saved fit gives the same ages next year
        as_of_year = df.sparkSession.range(1).select(F.year(F.current_date())).first()[0]
    return preparation_of(groups, year_edges, as_of_year, with_pc_imdb)


def preparation_of(groups: Sequence, year_edges: Sequence[float], as_of_year: int, with_pc_imdb: bool = False) -> PreparedFit:
    """The fit that follows from the statistics of each year, score and class bin.

    Each group has ``__year``, ``__score``, ``__class`` and its rows' ``n``; ``nb`` and ``sb``, number
    and sum of known budgets; ``ng``, ``mg``, ``m2``, ``lo`` and ``hi``, number, mean, squared
    deviations and range of known gross.
    """
    kept = [r for r in groups if r["__year"] is not None]
    budget_sum: dict[int, float] = {}
    budget_n: dict[int, int] = {}
    for r in kept:
        y = int(r["__year"])
        budget_n[y] = budget_n.get(y, 0) + int(r["nb"])
        budget_sum[y] = budget_sum.get(y, 0.0) + (float(r["sb"]) if r["sb"] is not None else 0.0)
    budget_means = {y: (budget_sum[y] / budget_n[y] if budget_n[y] else None) for y in budget_n}
    year_codes = sorted({int(r["__year"]) for r in kept})
    score_codes = sorted({int(r["__score"]) for r in kept})
    class_codes = sorted({int(r["__class"]) for r in kept})
    pc_imdb = sorted({int(r["__class"]) for r in groups}) if with_pc_imdb else None

    # Per-cell moments of known gross, keyed by (score code, year code).
    parts: dict[tuple[int, int], list[Cell]] = {}
    for r in kept:
        if not r["ng"]:
            continue
        codes = (score_codes.index(int(r["__score"])), year_codes.index(int(r["__year"])))
        parts.setdefault(codes, []).append(Cell(codes, int(r["ng"]), float(r["mg"]), float(r["m2"] or 0.0), float(r["lo"]), float(r["hi"])))
    cells = []
    for codes in sorted(parts):
        group = sorted(parts[codes], key=lambda c: (c.mean, c.n))
        n, mean, m2 = merge_cells(group)
        cells.append(Cell(codes, n, mean, m2, min(c.lo for c in group), max(c.hi for c in group)))
    if not cells:
        raise ValueError("no cleaned rows with a known gross to fit the tree")
    tree = CellTree(["imdb_score_bin", "year_range"], grow_tree(cells, 2), {c.codes for c in cells})
    preds = tree_predictions(tree, [range(len(score_codes)), range(len(year_codes))])
    return PreparedFit(
        year_edges=list(year_edges),
        as_of_year=as_of_year,
        budget_means=budget_means,
        year_codes=year_codes,
        score_codes=score_codes,
        class_codes=class_codes,
        pc_imdb_codes=pc_imdb,
        cell_predictions={(a, b): p for a, b, _, p in preds},
        seen_cells={(a, b) for a, b, seen, _ in preds if seen},
        tree_depth=tree.depth(),
    )


def _lookup(keys_values: dict, key: Column) -> Column:
    items = [x for k, v in sorted(keys_values.items()) if v is not None for x in (F.lit(k), F.lit(float(v)))]
    if not items:
        return F.lit(None).cast("double")
    return F.try_element_at(F.create_map(*items), key)


def apply_preparation(df: DataFrame, fit: PreparedFit, keys: Sequence[str] = ("record_id",), keep_class: bool = True) -> DataFrame:
    """Prepared feature rows for ``df`` using the fitted quantities only."""
    rows = binned(df, fit.year_edges)
    if fit.pc_imdb_codes is not None:
        rows = rows.withColumn("pc_imdb", code_of("__class", fit.pc_imdb_codes))
    rows = rows.where(F.col("__year").isNotNull() & F.col("__score").isNotNull())
    rows = rows.where(within("title_year", fit.year_edges) & within("imdb_score", SCORE_EDGES))  # reaches the Parquet scan
    budget_y = _lookup(fit.budget_means, F.col("__year"))
    year_code = code_of("__year", fit.year_codes)
    score_code = code_of("__score", fit.score_codes)
    class_code = code_of("__class", fit.class_codes)
    rows = rows.withColumns(
        {"budget_y": budget_y, "year_range": year_code, "imdb_score_bin": score_code, "score_class": class_code}
    ).withColumn("budget_x", F.coalesce(F.col("budget"), F.col("budget_y")))
    rows = rows.where(F.col("year_range").isNotNull() & F.col("imdb_score_bin").isNotNull() & F.col("score_class").isNotNull())
    cell_key = F.col("imdb_score_bin") * _CELL_KEY + F.col("year_range")
    pred = _lookup({a * _CELL_KEY + b: v for (a, b), v in fit.cell_predictions.items()}, cell_key)
    rows = rows.withColumn("gross", F.coalesce(F.col("gross"), pred))
    rows = rows.where(F.col("budget_x").isNotNull() & F.col("gross").isNotNull())
    rows = rows.withColumn("age", (as_of_year_col(fit.as_of_year) - F.col("title_year")).cast("double"))
    cols = list(keys) + list(NUMERIC_FEATURES) + ["budget_x", "budget_y", "year_range", "imdb_score_bin", "age"]
    if fit.pc_imdb_codes is not None:
        cols.append("pc_imdb")
    if keep_class:
        cols.append("score_class")
    return rows.select(*cols)


def feature_names(fit: PreparedFit) -> list[str]:
    """The PCA features of a prepared table, sorted by name in byte order."""
    names = list(NUMERIC_FEATURES) + ["budget_x", "budget_y", "year_range", "imdb_score_bin", "age"]
    if fit.pc_imdb_codes is not None:
        names.append("pc_imdb")
    return sorted(names, key=lambda s: s.encode("utf-8"))
