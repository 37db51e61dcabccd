"""Principal components of fixed-length embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.pca import fit_pca, spectrum_rows
from tablelens.session import job_folder
from tablelens.sources.tables import read_table

DIMENSIONS = 64


def embedding_features(df: DataFrame, dims: int = DIMENSIONS) -> DataFrame:
    """Valid vectors only (non-null, ``dims`` long, no NULL or NaN element), one column per element."""
    e = F.col("embedding")
    ok = e.isNotNull() & (F.size(e) == dims) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x))
    return df.where(ok).select("vec_id", "label", *[e[i].cast("double").alias(f"f{i + 1}") for i in range(dims)])


def _fit(spark: SparkSession, data_dir: str, k: int | None):
    feats = embedding_features(read_table(spark, data_dir, "embeddings"))
    folder = job_folder(spark, "embeddings") + "/features"
    feats.write.parquet(folder)
    table = spark.read.parquet(folder)
    names = [f"f{i + 1}" for i in range(DIMENSIONS)]
    return table, fit_pca(table, names, k)


def embedding_variance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance ratio and running percentage of every embedding component."""
    _, model = _fit(spark, data_dir, 0)
    rows = [(c, r, p) for c, _, r, p in spectrum_rows(model)]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative_pct double")


def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid embedding's first three component scores with its label."""
    table, model = _fit(spark, data_dir, 3)
    return model.project(table, 3, keep=["vec_id", "label"])
