"""Home value models on the training panel: features, split, scaling, five regressors.

The labelled feature rows are written once under the checkpoint root and every fit
reads that table, so no fit recomputes the panel. Fits run on MLlib; only fitted
parameters and one-row statistics reach the driver.

Model order (and tie-break order) is random_forest, lasso, ridge, linear,
gradient_boosting.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.aggregate import exact_medians, missing_profile
from panelforge.plans.panel import PANEL_COLUMNS, build_panel
from panelforge.session import materialize, new_work_dir, reuse
from panelforge.sources.tables import INPUT_TABLES, table_path
from panelforge.sources.files import write_table

# Feature names as published, and their columns in the feature matrix.
FEATURES = ["year", "zip", "income", "crime_rate", "business_count"]
MATRIX = {"year": "year", "zip": "zip_num", "income": "income", "crime_rate": "crime_rate",
          "business_count": "business_count"}
MODELS = ["random_forest", "lasso", "ridge", "linear", "gradient_boosting"]
LINEAR_MODELS = ["lasso", "ridge", "linear"]
TREE_MODELS = ["random_forest", "gradient_boosting"]
#: Training rows that are worth a task. Each task of a forest holds statistics of every node, so many small ones cost more.
ROWS_A_TASK = 50_000


def labelled_features(panel: DataFrame) -> DataFrame:
    """Panel rows with a home value, as numbers (missing features still null)."""
    return panel_features(panel).where("zhvi is not null")


def panel_features(panel: DataFrame) -> DataFrame:
    """Panel rows as numbers (missing values still null)."""
    return panel.select(
        "zip", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("zip").try_cast("double").alias("zip_num"),
        F.col("median_income").cast("double").alias("income"),
        F.col("crime_rate_per_1000").cast("double").alias("crime_rate"),
        F.col("business_count").cast("double").alias("business_count"),
        F.col("ZHVI").cast("double").alias("zhvi"))


def impute_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls of each column by its exact median over ``df``."""
    med = exact_medians(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(med[c]).cast("double")) for c in cols})


def split_column(seed: int = 42, test_fraction: float = 0.3, keys=("zip", "year", "month")):
    """'test' when md5('seed|zip|year|month')'s first 8 hex digits / 2^32 < fraction.

    A function of the row key only, so it does not depend on partitioning."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.when(h.cast("double") / F.lit(4294967296.0) < F.lit(test_fraction), F.lit("test")) \
            .otherwise(F.lit("train"))


def train_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (deviation 0 becomes 1)."""
    r = df.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        out[c] = (m if m is not None else 0.0, s if s else 1.0)
    return out


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z_<feature> = (value - train mean) / train deviation for every row."""
    return df.withColumns({f"z_{f}": (F.col(MATRIX[f]) - F.lit(stats[MATRIX[f]][0])) / F.lit(stats[MATRIX[f]][1])
                           for f in FEATURES})


def fit_linear_model(train: DataFrame, kind: str, label: str = "zhvi", features: str = "features",
                     alpha: float = 1.0):
    """Fit one linear model with intercept on an assembled feature column.

    * ``linear``: least squares.
    * ``ridge``: least squares plus ``alpha`` times the squared coefficients. MLlib
      divides the label by its deviation and averages the loss over rows, so the
      same penalty is ``alpha * stddev_pop(label) / n`` in its units.
    * ``lasso``: squared error over 2n plus ``alpha`` times the absolute coefficients,
      which is MLlib's elastic net at mixing 1 with ``regParam = alpha``.
    """
    if kind == "linear":
        lr = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal")
    elif kind == "ridge":
        s = train.agg(F.stddev_pop(label).alias("s"), F.count(F.lit(1)).alias("n")).first()
        lr = LinearRegression(regParam=alpha * (s["s"] or 0.0) / max(s["n"], 1),
                              elasticNetParam=0.0, solver="normal")
    elif kind == "lasso":
        lr = LinearRegression(regParam=alpha, elasticNetParam=1.0, solver="l-bfgs",
                              maxIter=10000, tol=1e-12)
    else:
        raise ValueError(kind)
    lr.setLabelCol(label).setFeaturesCol(features).setStandardization(False).setFitIntercept(True)
    return lr.fit(train)


def spread(train: DataFrame, rows_a_task: int = ROWS_A_TASK, fits: int = 1) -> DataFrame:
    """Training rows dealt over as many tasks as they are worth, up to the cluster's cores, which ``fits`` fits at once share.

    Feature rows take few bytes, so a read of their files alone gives a fit one or a few tasks. The dealt rows are
    stored, as a fit reads them several times, and sorted, as a forest is faster if rows of one node follow each other."""
    cores = train.sparkSession.sparkContext.defaultParallelism
    tasks = min(-(-cores // fits), -(-train.count() // rows_a_task))
    return materialize(train.repartition(tasks).sortWithinPartitions("zip_num", "year", "month")) if tasks > 1 else train


def assembled(rows: DataFrame, scaled: bool) -> DataFrame:
    """Prepared rows with their features, or their standardised features, as one vector."""
    cols = [f"z_{f}" for f in FEATURES] if scaled else [MATRIX[f] for f in FEATURES]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(rows)


def fit_model(name: str, train: DataFrame, seed: int = 42, alpha: float = 1.0, forest_depth: int = 12, forest_bins: int = 128) -> dict:
    """Fit one of ``MODELS`` on prepared rows; returns {'model', 'coefficients' or 'importances', 'shift'}."""
    scaled = name in LINEAR_MODELS
    train = assembled(train, scaled)
    if scaled:
        m = fit_linear_model(train, name, alpha=alpha)
        return {"model": m, "shift": 0.0, "scaled": True,
                "coefficients": dict(zip(FEATURES, [float(v) for v in m.coefficients])), "intercept": float(m.intercept)}
    shift = 0.0
    if name == "random_forest":
        m = RandomForestRegressor(labelCol="zhvi", featuresCol="features", numTrees=100, featureSubsetStrategy="all",
                                  maxDepth=forest_depth, maxBins=forest_bins, seed=seed, subsamplingRate=1.0,
                                  cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512).fit(train)
    elif name == "gradient_boosting":
        shift = train.agg(F.avg("zhvi")).first()[0]
        # Boost the residual around the train mean; MLlib's squared-error gradient is
        # twice the residual, so half the step size gives a learning rate of 0.1.
        m = GBTRegressor(labelCol="resid", featuresCol="features", maxIter=100, maxDepth=5, stepSize=0.05, seed=seed,
                         lossType="squared", maxBins=128).fit(train.withColumn("resid", F.col("zhvi") - F.lit(shift)))
    else:
        raise ValueError(name)
    return {"model": m, "shift": shift, "scaled": False,
            "importances": dict(zip(FEATURES, [float(v) for v in m.featureImportances.toArray()]))}


def predicted(fit: dict, rows: DataFrame) -> DataFrame:
    """Prepared rows with the model's prediction."""
    return fit["model"].transform(assembled(rows, fit["scaled"])).withColumn("prediction", F.col("prediction") + F.lit(fit["shift"]))


class ModelStudy:
    """Feature matrix, split, scaling and the five fitted models of one panel."""

    def __init__(self, spark: SparkSession, panel: DataFrame, work_dir: str, seed: int = 42,
                 test_fraction: float = 0.3, alpha: float = 1.0, forest_depth: int = 12,
                 forest_bins: int = 128):
        self.spark, self.panel, self.work_dir = spark, panel, work_dir
        self.seed, self.test_fraction, self.alpha = seed, test_fraction, alpha
        self.forest_depth, self.forest_bins = forest_depth, forest_bins
        self._matrix = None
        self._fits: dict[str, dict] = {}
        self._metrics: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **kw) -> "ModelStudy":
        return cls(spark, build_panel(spark, data_dir), new_work_dir(spark, "model_study"), **kw)

    # ------------------------------------------------------------------ data
    def matrix(self) -> DataFrame:
        """Stored feature matrix with split and standardised features."""
        if self._matrix is None:
            raw = write_table(labelled_features(self.panel), os.path.join(self.work_dir, "labelled"))
            filled = impute_medians(raw, [MATRIX[f] for f in FEATURES if f != "year"])
            split = filled.withColumn("split", split_column(self.seed, self.test_fraction))
            stats = train_stats(split, [MATRIX[f] for f in FEATURES])
            self._matrix = write_table(standardize(split, stats), os.path.join(self.work_dir, "matrix"))
        return self._matrix

    def feature_matrix(self) -> DataFrame:
        return self.matrix().select("zip", "year", "month", "zip_num", "income", "crime_rate",
                                    "business_count", "zhvi")

    def assignment(self) -> DataFrame:
        return self.matrix().select("zip", "year", "month", "split")

    def standardized(self) -> DataFrame:
        return self.matrix().select("zip", "year", "month", "split", *[f"z_{f}" for f in FEATURES])

    def test_rows(self) -> DataFrame:
        return self.matrix().where(F.col("split") == "test")

    # ------------------------------------------------------------------ fits
    def fit(self, name: str) -> dict:
        """Fit one model; returns {'model', 'coefficients' or 'importances', 'shift'}."""
        if name not in self._fits:
            self._fits[name] = fit_model(name, spread(self.matrix().where(F.col("split") == "train")), self.seed, self.alpha,
                                         self.forest_depth, self.forest_bins)
        return self._fits[name]

    def fit_all(self, names: list[str] = MODELS) -> None:
        """Fit several models at once. The fits are independent Spark jobs over the same
        stored matrix; submitting them from parallel threads lets the scheduler run their
        stages side by side instead of leaving cores idle between one model's small jobs."""
        from concurrent.futures import ThreadPoolExecutor
        self.matrix()
        todo = [n for n in names if n not in self._fits]
        if len(todo) > 1:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                list(pool.map(self.fit, todo))
        for n in todo:
            self.fit(n)

    def predictions(self, name: str) -> DataFrame:
        """(zip, year, month, prediction) for the test rows."""
        return self._scored(name).select("zip", "year", "month", "prediction")

    def _scored(self, name: str) -> DataFrame:
        """The test rows with their labels and the model's prediction."""
        return predicted(self.fit(name), self.test_rows())

    def coefficients(self, name: str) -> DataFrame:
        f = self.fit(name)
        rows = [(k, f["coefficients"][k]) for k in FEATURES] + [("intercept", f["intercept"])]
        return self.spark.createDataFrame(rows, "feature string, coefficient double")

    def metrics(self) -> DataFrame:
        """(model, ordinal, mse, rmse, mae, r2) on the test rows, in training order; scored
        once and stored."""
        if self._metrics is None:
            self.fit_all()
            scored = [self._scored(name).select(F.lit(name).alias("model"), F.lit(i).alias("ordinal"), "zhvi", "prediction")
                      for i, name in enumerate(MODELS, start=1)]
            self._metrics = materialize(regression_metrics(reduce(DataFrame.unionByName, scored)))
        return self._metrics

    def linear_coefficients(self) -> DataFrame:
        self.fit_all(LINEAR_MODELS)
        rows = []
        for name in LINEAR_MODELS:
            co = self.fit(name)["coefficients"]
            order = sorted(FEATURES, key=lambda k: (-co[k], FEATURES.index(k)))
            rows += [(name, k, co[k], order.index(k) + 1) for k in FEATURES]
        return self.spark.createDataFrame(rows, "model string, feature string, coefficient double, rank int")

    def importances(self) -> DataFrame:
        self.fit_all(TREE_MODELS)
        rows = []
        for name in TREE_MODELS:
            imp = self.fit(name)["importances"]
            order = sorted(FEATURES, key=lambda k: (-imp[k], FEATURES.index(k)))
            rows += [(name, k, imp[k], order.index(k) + 1) for k in FEATURES]
        return self.spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Per model: mse, rmse, mae and r2 = 1 - mse / population variance of the labels.

    ``scored``: model, ordinal, zhvi (label), prediction.
    """
    e = F.col("zhvi") - F.col("prediction")
    agg = scored.groupBy("model", "ordinal").agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.var_pop("zhvi").alias("v"))
    return agg.select("model", F.col("ordinal").cast("int"), "mse", F.sqrt("mse").alias("rmse"), "mae",
                      (F.lit(1.0) - F.col("mse") / F.col("v")).alias("r2")).orderBy("ordinal")


def best_models(metrics: DataFrame) -> DataFrame:
    """(criterion, model, value): highest r2 and lowest rmse, ties to the earliest model."""
    r2 = metrics.agg(F.min_by(F.struct("model", "r2"), F.struct(-F.col("r2"), F.col("ordinal"))).alias("b")) \
                .select(F.lit("r2").alias("criterion"), "b.model", F.col("b.r2").alias("value"))
    rmse = metrics.agg(F.min_by(F.struct("model", "rmse"), F.struct(F.col("rmse"), F.col("ordinal"))).alias("b")) \
                  .select(F.lit("rmse").alias("criterion"), "b.model", F.col("b.rmse").alias("value"))
    return r2.unionByName(rmse)


# --------------------------------------------------------------------------- tables

def model_study(spark: SparkSession, data_dir: str) -> ModelStudy:
    """One study per session and state of the input files: every model table of a run
    reads the same stored feature matrix and the same fitted models."""
    inputs = [table_path(data_dir, t) for t in INPUT_TABLES]
    return reuse(spark, "model_study", inputs, lambda: ModelStudy.from_tables(spark, data_dir))


def model_feature_matrix(spark, data_dir):
    """Labelled panel rows as numbers, missing features filled by exact medians."""
    return model_study(spark, data_dir).feature_matrix()


def train_test_assignment(spark, data_dir):
    """Seeded 70/30 split of the feature rows, independent of partitioning."""
    return model_study(spark, data_dir).assignment()


def standardized_features(spark, data_dir):
    """Features as z-scores with training-set mean and population deviation."""
    return model_study(spark, data_dir).standardized()


def linear_model_fit(spark, data_dir):
    """Ordinary least squares coefficients in standardised units, plus intercept."""
    return model_study(spark, data_dir).coefficients("linear")


def ridge_model_fit(spark, data_dir):
    """Ridge coefficients (penalty 1.0 on the squared coefficients), plus intercept."""
    return model_study(spark, data_dir).coefficients("ridge")


def lasso_model_fit(spark, data_dir):
    """Lasso coefficients (RSS / 2n + 1.0 * L1), plus intercept."""
    return model_study(spark, data_dir).coefficients("lasso")


def random_forest_fit(spark, data_dir):
    """Test-row predictions of a 100-tree random forest on the raw features."""
    return model_study(spark, data_dir).predictions("random_forest")


def gradient_boosting_fit(spark, data_dir):
    """Test-row predictions of 100 boosted depth-5 trees at rate 0.1 from the train mean."""
    return model_study(spark, data_dir).predictions("gradient_boosting")


def model_test_metrics(spark, data_dir):
    """MSE, RMSE, MAE and R squared of the five models on the held-out rows."""
    return model_study(spark, data_dir).metrics()


def tree_feature_importances(spark, data_dir):
    """Feature importances of both tree ensembles, ranked."""
    return model_study(spark, data_dir).importances()


def linear_coefficients(spark, data_dir):
    """Coefficients of the three linear models, ranked by signed value."""
    return model_study(spark, data_dir).linear_coefficients()


def best_model_choice(spark, data_dir):
    """The model with the highest R squared and the one with the lowest RMSE."""
    return best_models(model_study(spark, data_dir).metrics())


def panel_missing_profile(spark, data_dir):
    """Null counts of every panel column (raw) and of the model columns after filling."""
    study = model_study(spark, data_dir)
    raw = missing_profile(study.panel.select(*[F.col(f"`{c}`") for c in PANEL_COLUMNS]), "raw")
    clean = missing_profile(study.feature_matrix().select(
        "zip", "year", "month", "income", "crime_rate", "business_count", "zhvi"), "clean")
    return raw.unionByName(clean)
