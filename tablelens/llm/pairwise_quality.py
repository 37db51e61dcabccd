"""Document quality as a Bradley-Terry score learned from preference pairs.

Each pair holds a document marked good and one marked bad. The probability that the first is
preferred is the logistic function of the difference of their scores, and a score is a weighted sum
of features of style, so the weights follow from logistic loss on feature differences. They are fitted
on a bounded number of labelled documents. The cut between accepted and rejected documents is a
quantile of the scores of all labelled documents outside the held-out fold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import blocks, hashed_words, text_bytes
from tablelens.operators.quantiles import exact_quantiles
from tablelens.session import materialize
from tablelens.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000  # labelled documents fetched for the fit
PAIRS_PER_BAD = 10
PENALTY = 1e-2
ACCEPT = 0.3  # the score at the cut

_CLASSES = np.zeros((256, 7), np.int32)
for _column, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b"#$%&*<>|=^~{}", b".,;:", b"\n")):
    _CLASSES[list(_bytes), _column] = 1


def style_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text: shares of character classes, repetition, lengths."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), _CLASSES.shape[1]))
    for low, high in blocks(offsets):
        sums = np.zeros((offsets[high] - offsets[low] + 1, _CLASSES.shape[1]), np.int32)
        np.cumsum(_CLASSES[data[offsets[low] : offsets[high]]], axis=0, out=sums[1:])
        counts[low:high] = np.diff(sums[offsets[low : high + 1] - offsets[low]], axis=0)
    words, distinct, doubled = (np.zeros(len(texts)) for _ in range(3))
    for part in hashed_words(texts):
        edges = part.offsets.tolist()
        for i, (a, b) in enumerate(zip(edges, edges[1:]), part.first):
            if b > a:
                own = part.hashes[a:b]
                words[i], distinct[i], doubled[i] = b - a, np.unique(own).size, np.count_nonzero(own[1:] == own[:-1])
    size, letters, some = np.maximum(np.diff(offsets), 1), np.maximum(counts[:, 0] + counts[:, 1], 1), np.maximum(words, 1)
    return np.column_stack([
        counts[:, 0] / letters, *np.sqrt(counts[:, 2:] / size[:, None]).T,
        doubled / some, np.log(some / np.maximum(distinct, 1)) / np.log(some + 1), size / some / 10, np.log1p(words), words == 0,
    ])


@dataclass(frozen=True)
class QualityModel:
    """score = logistic(weights . (features - centre) / scale - cut), moved so that the cut gets ACCEPT."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        shifted = self.raw(features) - self.cut + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def fit_pairs(features: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the weights by Newton's method on sampled pairs. Without both kinds of labels they are 0."""
    centre = features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
    scale = np.maximum(features.std(axis=0), 1e-3) if len(features) else np.ones(features.shape[1])
    weights, better, worse = np.zeros(features.shape[1]), np.flatnonzero(good), np.flatnonzero(~good)
    model = QualityModel(centre, scale, weights, 0.0)
    if not better.size or not worse.size:
        return model
    values, random = np.clip((features - centre) / scale, -8, 8), np.random.default_rng(seed)
    pairs = values[random.choice(better, worse.size * PAIRS_PER_BAD)] - values[np.repeat(worse, PAIRS_PER_BAD)]
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(pairs @ weights, -50, 50)))
        gradient = pairs.T @ (1 - chance) / len(pairs) - PENALTY * weights
        curvature = (pairs * (chance * (1 - chance))[:, None]).T @ pairs / len(pairs) + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, weights=weights)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _with_feature_score(docs: DataFrame, name: str, rate: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(rate(style_features(texts)))

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def quality_cut(docs: DataFrame, known: DataFrame, model: QualityModel) -> float | None:
    """The raw score below which lies the share of bad documents, over all rows of known (doc_id, quality).

    Null if none of them is in docs.
    """
    rated = _with_feature_score(docs.select("doc_id", "text"), "raw", model.raw).drop("text")
    rated = materialize(rated.join(known.select("doc_id", "quality"), "doc_id").select("raw", "quality"), "rated_labels")
    bad = rated.agg(F.avg((F.col("quality") <= 0).cast("int"))).first()[0]
    return None if bad is None else exact_quantiles(rated, "raw", [bad], max_groups=1).first()["q0"]


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from the labelled documents (doc_id, quality) outside the held-out fold.

    The weights come from the texts of at most max_rows of them, picked by the hash of their id, so the
    choice is the same each time; the cut comes from all. Labels of other documents, null labels and
    null ids are passed over. Repeated rows of documents or labels count each. Without both kinds of
    labels, and so with an empty table, every text gets the score at the cut.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    picked = known.select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)
    width = style_features(pa.array([""])).shape[1]

    def features(batches):
        for batch in batches:
            rows = style_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("quality").cast("int")).mapInArrow(features, "quality int, features array<double>").toArrow()
    model = fit_pairs(np.array(rows["features"].to_pylist(), float).reshape(-1, width), rows["quality"].to_numpy() > 0)
    return replace(model, cut=quality_cut(docs, known, model)) if model.weights.any() else model


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the score (0 to 1) of each row's whole text; nulls count as empty texts.

    A column of that name is replaced.
    """
    return _with_feature_score(docs, name, model.score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
