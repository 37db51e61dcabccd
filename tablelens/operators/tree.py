"""A fully grown squared-error regression tree over a few discrete (coded) features.

When the features are small integer codes, every training row falls in one of a bounded
number of cells (one per combination of codes). A tree over such features only ever
separates whole cells, so it can be grown from per-cell sufficient statistics: row count,
mean, sum of squared deviations, minimum and maximum. Spark computes those statistics in
one distributed aggregation; the model-sized cell table is then grown into a tree here.

Growth rule: a node is a leaf when it holds a single cell or a single target value, and
predicts its rows' mean. Otherwise it splits one feature at the midpoint between two
adjacent codes present in the node (codes <= threshold go left), choosing the least total
squared deviation; ties prefer the earlier feature, then the lower threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells beyond this are not gathered on the Spark driver.
MAX_CELLS = 1_000_000


@dataclass(frozen=True)
class Cell:
    codes: tuple
    n: int
    mean: float
    m2: float
    lo: float
    hi: float


@dataclass
class Node:
    prediction: float | None = None
    feature: int | None = None
    threshold: float | None = None
    left: Node | None = None
    right: Node | None = None
    n: int = 0


@dataclass
class CellTree:
    features: list[str]
    root: Node
    seen: set = field(default_factory=set)

    def predict(self, codes: Sequence[int]) -> float:
        node = self.root
        while node.prediction is None:
            node = node.left if codes[node.feature] <= node.threshold else node.right
        return node.prediction

    def depth(self) -> int:
        def walk(node: Node) -> int:
            if node.prediction is not None:
                return 0
            return 1 + max(walk(node.left), walk(node.right))

        return walk(self.root)


def cell_statistics(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Per cell of feature codes: rows, known targets and the target's moments.

    Rows with a NULL feature form no cell. NaN targets must already be NULL.
    """
    keyed = df
    for f in features:
        keyed = keyed.where(F.col(f).isNotNull())
    t = F.col(target)
    return keyed.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(t).alias("n_known"),
        F.avg(t).alias("mean"),
        (F.var_pop(t) * F.count(t)).alias("m2"),
        F.min(t).alias("lo"),
        F.max(t).alias("hi"),
    )


def merge_cells(cells: Sequence[Cell]) -> tuple[int, float, float]:
    n, mean, m2 = 0, 0.0, 0.0
    for c in cells:
        if n == 0:
            n, mean, m2 = c.n, c.mean, c.m2
            continue
        total = n + c.n
        delta = c.mean - mean
        mean = mean + delta * c.n / total
        m2 = m2 + c.m2 + delta * delta * n * c.n / total
        n = total
    return n, mean, m2


def grow_tree(cells: list[Cell], n_features: int) -> Node:
    n, mean, m2 = merge_cells(cells)
    one_value = min(c.lo for c in cells) == max(c.hi for c in cells)
    if len(cells) == 1 or one_value:
        return Node(prediction=cells[0].mean if len(cells) == 1 else mean, n=n)
    tol = 1e-12 * max(m2, 0.0)
    best = None
    for f in range(n_features):
        codes = sorted({c.codes[f] for c in cells})
        for a, b in zip(codes, codes[1:]):
            t = (a + b) / 2.0
            left = [c for c in cells if c.codes[f] <= t]
            right = [c for c in cells if c.codes[f] > t]
            sse = merge_cells(left)[2] + merge_cells(right)[2]
            if best is None or sse < best[0] - tol:
                best = (sse, f, t, left, right)
    _, f, t, left, right = best
    return Node(feature=f, threshold=t, left=grow_tree(left, n_features), right=grow_tree(right, n_features), n=n)


def fit_cell_tree(stats: DataFrame, features: Sequence[str]) -> CellTree:
    """Grow the tree from ``cell_statistics`` output (cells without a known target are ignored)."""
    rows = stats.where(F.col("n_known") > 0).limit(MAX_CELLS + 1).collect()
    if len(rows) > MAX_CELLS:
        raise ValueError("too many feature cells for a cell-level tree")
    cells = sorted(
        (
            Cell(tuple(int(r[f]) for f in features), int(r["n_known"]), float(r["mean"]), float(r["m2"] or 0.0), float(r["lo"]), float(r["hi"]))
            for r in rows
        ),
        key=lambda c: c.codes,
    )
    if not cells:
        raise ValueError("no training rows with a known target")
    return CellTree(list(features), grow_tree(cells, len(features)), {c.codes for c in cells})


def tree_predictions(tree: CellTree, code_lists: Sequence[Sequence[int]]) -> list[tuple]:
    """(codes..., seen, prediction) for every combination of the given codes."""
    out: list[tuple] = [()]
    for values in code_lists:
        out = [prefix + (int(v),) for prefix in out for v in values]
    return [codes + (codes in tree.seen, float(tree.predict(codes))) for codes in out]
