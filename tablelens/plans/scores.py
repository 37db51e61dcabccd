"""Predicting a film's audience score from its other attributes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.missing import nan_to_null
from tablelens.plans.catalog import DATA_COLUMNS, NUMERIC_COLUMNS, TOKEN_SEPARATOR, read_catalog
from tablelens.plans.csv_jobs import load_catalog_lines
from tablelens.session import job_folder, materialize
from tablelens.sources.tables import read_table

TARGET = "imdb_score"
LOWEST, HIGHEST = 1.0, 10.0
MEASURES = tuple(c for c in NUMERIC_COLUMNS if c != TARGET)
LISTS = ("genres", "plot_keywords")
NAMES = tuple(c for c in DATA_COLUMNS if c not in NUMERIC_COLUMNS and c not in LISTS and c not in ("movie_title", "title_link"))

TOKEN_SLOTS = 1 << 16
#: A name or token moves a prediction as if so many more films without an effect had been seen.
PRIOR_FILMS = 20.0


def _log(name: str) -> Column:
    x = F.col(name).cast("double")
    return F.when(~F.isnan(x), F.signum(x) * F.log1p(F.abs(x)))


@dataclass(frozen=True)
class ScoreModel:
    """Effects of scaled measures, their gaps, names and tokens on the score.

    centres holds mean and deviation of each measure after scaling; a gap counts as the mean, with an
    effect of its own.
    """

    centres: dict[str, tuple[float, float]]
    mean: float
    effects: LinearRegressionModel | None

    def predict(self, films: DataFrame, name: str = "predicted_score") -> DataFrame:
        """Add the score that the model expects, between 1 and 10, from every column but the score."""
        if self.effects is None:
            return films.withColumn(name, F.lit(self.mean))
        featured = with_features(films, self.centres)
        scored = self.effects.setPredictionCol("__predicted").transform(featured)
        return scored.withColumn(name, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("__predicted")))).select(*films.columns, name)


def with_features(films: DataFrame, centres: dict[str, tuple[float, float]]) -> DataFrame:
    """films with the vector __features; rows with gaps get one too."""
    named = lambda c: F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), c))
    listed = lambda c: F.transform(F.split(F.coalesce(c, F.lit("")), f"[{TOKEN_SEPARATOR}]"), lambda t: F.concat(F.lit(f"{c}="), t))
    tokens = F.array_distinct(F.concat(F.array_compact(F.array(*map(named, NAMES))), *map(listed, LISTS)))
    scaled = {f"__m_{c}": F.coalesce((_log(c) - mean) / deviation, F.lit(0.0)) for c, (mean, deviation) in centres.items()}
    gaps = {f"__g_{c}": _log(c).isNull().cast("double") for c in centres}
    wide = films.withColumns({"__tokens": tokens, **scaled, **gaps})
    hashed = HashingTF(numFeatures=TOKEN_SLOTS, binary=True, inputCol="__tokens", outputCol="__names").transform(wide)
    return VectorAssembler(inputCols=[*scaled, *gaps, "__names"], outputCol="__features").transform(hashed)


def fit_scores(films: DataFrame) -> ScoreModel:
    """Learn from the films with a score; the others are left out. Without any, 5.5 is predicted."""
    known = nan_to_null(films).where(F.col(TARGET).isNotNull())
    row = known.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean"), *(f(_log(c)).alias(f"{k}_{c}") for c in MEASURES for k, f in (("a", F.avg), ("s", F.stddev_pop)))).first()
    if not row["n"]:
        return ScoreModel({}, (LOWEST + HIGHEST) / 2, None)
    centres = {c: (row[f"a_{c}"], row[f"s_{c}"]) for c in MEASURES if row[f"s_{c}"]}
    # The fit passes over the features many times, so they are written once.
    table = materialize(with_features(known, centres).select("__features", F.col(TARGET).cast("double").alias("label")), "score_features")
    # Penalties are set against the mean error of a row, so the prior's weight falls with their number.
    fit = LinearRegression(featuresCol="__features", labelCol="label", solver="l-bfgs", regParam=PRIOR_FILMS / row["n"], standardization=False, maxIter=50)
    return ScoreModel(centres, row["mean"], fit.fit(table))


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience score expected for every film of the CSV exports, learned from the catalogue."""
    exports = load_catalog_lines(spark, read_table(spark, data_dir, "catalog_csv_lines"), job_folder(spark, "score_prediction")).rows
    model = fit_scores(read_catalog(spark, data_dir))
    return model.predict(exports).select("file_name", "line_no", TARGET, "predicted_score")
