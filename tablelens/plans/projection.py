"""Prepared features, standardisation and principal component jobs on the catalogue.

The prepared feature table is written once to the shared work folder and every later
fit reads that narrow table instead of re-deriving it from the wide catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.clusters import fit_clusters, nearest_centre
from tablelens.operators.pca import PcaModel, fit_pca, spectrum_rows, standardized_covariance
from tablelens.operators.scale import fit_standardizer
from tablelens.plans.catalog import (
    CLUSTERS,
    CURVE_COMPONENTS,
    KEY,
    PROJECTION_COMPONENTS,
    RETAINED_COMPONENTS,
    YEAR_EDGES,
    YEAR_EDGES_WIDE,
    read_catalog,
)
from tablelens.plans.csv_jobs import load_catalog_lines
from tablelens.plans.preparer import NUMERIC_FEATURES, PreparedFit, apply_preparation, feature_names, fit_preparation
from tablelens.session import job_folder
from tablelens.sources.tables import read_table

PREPARED_ORDER = list(NUMERIC_FEATURES) + ["budget_x", "budget_y", "year_range", "imdb_score_bin", "age"]


def prepare_and_write(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    folder: str,
    year_edges: Sequence[float] = YEAR_EDGES,
    as_of_year: int | None = None,
    with_pc_imdb: bool = False,
    fit: PreparedFit | None = None,
) -> tuple[DataFrame, PreparedFit]:
    """Fit (unless given) and apply the preparation, write the features, read them back."""
    fit = fit or fit_preparation(df, year_edges, as_of_year, with_pc_imdb)
    apply_preparation(df, fit, keys).write.parquet(folder)
    return spark.read.parquet(folder), fit


def _prepared(spark: SparkSession, data_dir: str, job: str, wide: bool = False, as_of_year: int | None = None):
    folder = job_folder(spark, job)
    edges = YEAR_EDGES_WIDE if wide else YEAR_EDGES
    return prepare_and_write(spark, read_catalog(spark, data_dir), [KEY], f"{folder}/features", edges, as_of_year, with_pc_imdb=wide)


def prepared_features(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The complete numeric feature table of the three-component projection."""
    table, _ = _prepared(spark, data_dir, "prepared_features", as_of_year=as_of_year)
    return table.select(KEY, *PREPARED_ORDER, "score_class")


def _fit(spark: SparkSession, data_dir: str, job: str, k: int | None, wide: bool = False):
    table, fit = _prepared(spark, data_dir, job, wide)
    return table, fit, fit_pca(table, feature_names(fit), k)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (population deviation; constant gives 0) of the twenty prepared features."""
    table, fit = _prepared(spark, data_dir, "standardized_features")
    sc = fit_standardizer(table, feature_names(fit))
    return table.select(KEY, *[sc.z(f).alias(f) for f in PREPARED_ORDER])


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the first three sign-ruled components."""
    _, _, model = _fit(spark, data_dir, "pca_loadings", PROJECTION_COMPONENTS)
    rows = [(i + 1, f, float(w)) for i in range(PROJECTION_COMPONENTS) for f, w in zip(model.features, model.components[i])]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def score_rows(table: DataFrame, model: PcaModel, keys: Sequence[str], folder: str, k: int = PROJECTION_COMPONENTS) -> DataFrame:
    """Write the rows' component scores (with score_class) to ``folder`` and read them back."""
    spark = table.sparkSession
    model.project(table, k, keep=list(keys) + ["score_class"]).write.parquet(folder)
    out = spark.read.parquet(folder)
    return out.select(*keys, *[f"pc{i + 1}" for i in range(k)], "score_class")


def labelled_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared film's first three component scores with its five-class score."""
    table, _, model = _fit(spark, data_dir, "labelled_projection", PROJECTION_COMPONENTS)
    return score_rows(table, model, [KEY], job_folder(spark, "labelled_projection") + "/scores")


def projection_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    """The labelled projection with a cluster for each film, from 0 for the largest one.

    Clusters are groups of near neighbours among the three components; score classes play no part.
    """
    scores = labelled_projection(spark, data_dir)
    centres = fit_clusters(scores, [f"pc{i + 1}" for i in range(PROJECTION_COMPONENTS)], k)
    cluster = nearest_centre([f"pc{i + 1}" for i in range(PROJECTION_COMPONENTS)], centres)["cluster"] if centres else F.lit(0)
    return scores.withColumn("cluster", cluster.cast("int"))


def projection_class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean component scores and size of each score class."""
    scores = labelled_projection(spark, data_dir)
    return scores.groupBy("score_class").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pc1").alias("mean_pc1"), F.avg("pc2").alias("mean_pc2"), F.avg("pc3").alias("mean_pc3")
    )


def projection_variance_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues, ratios and running percentage of all twenty components."""
    _, _, model = _fit(spark, data_dir, "projection_variance_spectrum", k=0)
    return spark.createDataFrame(spectrum_rows(model), "component int, eigenvalue double, ratio double, cumulative_pct double")


def prepared_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the twenty prepared features (NULL where a feature is constant)."""
    table, fit = _prepared(spark, data_dir, "prepared_feature_correlations")
    names = feature_names(fit)
    scaler, cov, _ = standardized_covariance(table, names)
    live = {f: (scaler.stds[f] or 0.0) > 0 for f in names}
    rows = [
        (a, b, float(cov[i, j]) if live[a] and live[b] else None)
        for i, a in enumerate(names)
        for j, b in enumerate(names)
    ]
    return spark.createDataFrame(rows, "a string, b string, r double")


def variance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share and running percentage of the first 20 of 21 components (1900 bins, pc_imdb)."""
    _, _, model = _fit(spark, data_dir, "variance_curve", k=0, wide=True)
    rows = [(c, r, p) for c, _, r, p in spectrum_rows(model, CURVE_COMPONENTS)]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative_pct double")


def variance_retained_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance held by the ten largest components of the 21-feature setup."""
    _, _, model = _fit(spark, data_dir, "variance_retained", k=0, wide=True)
    total = sum(model.eigenvalues)
    share = sum(model.eigenvalues[:RETAINED_COMPONENTS]) / total if total > 0 else 0.0
    return spark.createDataFrame([(RETAINED_COMPONENTS, share)], "n_components int, share double")


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, feature count and sorted feature names of the 21-feature matrix."""
    df = read_catalog(spark, data_dir)
    fit = fit_preparation(df, YEAR_EDGES_WIDE, with_pc_imdb=True)
    table = apply_preparation(df, fit, [KEY])
    names = feature_names(fit)
    return table.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(names)).cast("int").alias("n_features"), F.array(*[F.lit(n) for n in names]).alias("feature_names")
    )


def csv_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole projection job from raw CSV export lines, keyed by (file, line)."""
    folder = job_folder(spark, "csv_projection")
    parsed = load_catalog_lines(spark, read_table(spark, data_dir, "catalog_csv_lines"), f"{folder}/parsed")
    keys = ["file_name", "line_no"]
    table, fit = prepare_and_write(spark, parsed.rows, keys, f"{folder}/features")
    model = fit_pca(table, feature_names(fit), PROJECTION_COMPONENTS)
    return score_rows(table, model, keys, f"{folder}/scores")


def save_projection(spark: SparkSession, fit: PreparedFit, model: PcaModel, folder: str) -> None:
    """Store a fitted preparation and projection as two JSON text records."""
    spark.createDataFrame([(fit.to_json(),)], "value string").coalesce(1).write.text(f"{folder}/preparation")
    spark.createDataFrame([(model.to_json(),)], "value string").coalesce(1).write.text(f"{folder}/pca")


def load_projection(spark: SparkSession, folder: str) -> tuple[PreparedFit, PcaModel]:
    prep = spark.read.text(f"{folder}/preparation").first()["value"]
    pca = spark.read.text(f"{folder}/pca").first()["value"]
    return PreparedFit.from_json(prep), PcaModel.from_json(pca)


def projection_model_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the catalogue, save the fit, reload it and score the CSV export rows with it."""
    folder = job_folder(spark, "projection_model_reuse")
    table, fit, model = _fit(spark, data_dir, "projection_model_reuse_fit", PROJECTION_COMPONENTS)
    save_projection(spark, fit, model, f"{folder}/model")

    prep, pca = load_projection(spark, f"{folder}/model")
    parsed = load_catalog_lines(spark, read_table(spark, data_dir, "catalog_csv_lines"), f"{folder}/parsed")
    keys = ["file_name", "line_no"]
    features = apply_preparation(parsed.rows, prep, keys)
    return score_rows(features, pca, keys, f"{folder}/scores")
