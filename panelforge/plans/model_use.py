"""Trust and use of the home value models: unseen ZIPs, importance of features, missing home values.

All three work on the panel's feature rows and fit or apply the models of ``plans.models``.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators.aggregate import exact_medians
from panelforge.operators.ranking import ranked
from panelforge.plans.models import (FEATURES, MATRIX, MODELS, ModelStudy, best_models, fit_model, labelled_features, model_study,
                                     panel_features, predicted, spread, standardize, train_stats)
from panelforge.session import materialize, new_work_dir
from panelforge.sources.files import write_table

FOLDS = 5
REPEATS = 5
#: Fits that run at once. Each is a row of small jobs, so several keep the cluster busy.
FITS_AT_ONCE = 8


def prepared_for(rows: DataFrame, fitting: Column) -> DataFrame:
    """Feature rows made ready for models that are fitted on those where ``fitting`` holds.

    Medians for missing features, means and deviations come from these rows alone, so nothing is
    learned from the others. A feature that has no value in them is 0. ``split`` tells both apart.
    """
    filled = [MATRIX[f] for f in FEATURES if f != "year"]
    medians = exact_medians(rows.where(fitting), filled)
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c] or 0.0)) for c in filled})
    rows = rows.withColumn("split", F.when(fitting, "train").otherwise("test"))
    return standardize(rows, train_stats(rows, [MATRIX[f] for f in FEATURES]))


def fold_of(zip_code: Column, folds: int = FOLDS, seed: int = 42) -> Column:
    """The fold of a ZIP, from a hash of the ZIP alone."""
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}|"), zip_code)), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), F.lit(folds)).cast("int")


def cross_validate(labelled: DataFrame, work_dir: str, models: list[str] = MODELS, folds: int = FOLDS) -> DataFrame:
    """(model, fold, n, mse, rmse, mae, r2): each fold's ZIPs predicted by models fitted on the others.

    Fold null covers the predictions of all folds. Folds without rows are absent, and so is
    everything if all rows are in one fold, as no rows are left to learn from.
    """
    rows = write_table(labelled.withColumn("fold", fold_of(F.col("zip"), folds)), os.path.join(work_dir, "folds"))
    found = [row["fold"] for row in rows.select("fold").distinct().orderBy("fold").collect()]
    result = "model string, fold int, n long, mse double, rmse double, mae double, r2 double"
    if len(found) < 2:
        return labelled.sparkSession.createDataFrame([], result)

    def ready(fold: int) -> DataFrame:
        return write_table(prepared_for(rows, F.col("fold") != fold), os.path.join(work_dir, f"without-{fold}"))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        tables = dict(zip(found, pool.map(ready, found)))
        train = dict(zip(found, pool.map(lambda fold: spread(tables[fold].where("split = 'train'"), fits=len(found)), found)))
        tasks = [(fold, name) for name in sorted(models, key=MODELS.index, reverse=True) for fold in found]  # the longest first
        fits = list(pool.map(lambda task: fit_model(task[1], train[task[0]]), tasks))
    scored = reduce(DataFrame.unionByName, [
        predicted(fit, tables[fold].where("split = 'test'")).select(F.lit(name).alias("model"), "fold", "zhvi", "prediction")
        for (fold, name), fit in zip(tasks, fits)])
    error = F.col("zhvi") - F.col("prediction")
    sums = (materialize(scored).rollup("model", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.nullif(F.var_pop("zhvi"), F.lit(0.0)).alias("variance")).where("model is not null"))
    return sums.select("model", "fold", "n", "mse", F.sqrt("mse").alias("rmse"), "mae", (1 - F.col("mse") / F.col("variance")).alias("r2"))


def permuted_features(test: DataFrame, repeats: int = REPEATS, seed: int = 42) -> DataFrame:
    """The test rows once for each feature and repeat, with that feature's values dealt anew.

    The i-th row by key gets the value of the i-th row by a hash. Ranks come from one range sort
    of all repeats together: each holds every row once, so a row's rank within its repeat is the
    remainder of its rank over all. Adds feature, repeat and, for each column of values, the new one
    as new_<column>.
    """
    key = ["zip", "year", "month"]
    rows = ranked(test, key, "place")
    count = test.count()
    draws = F.explode(F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(f).alias("feature"), F.lit(k).alias("repeat"),
                                         F.col(MATRIX[f]).cast("double").alias("value"), F.col(f"z_{f}").alias("z_value"))
                                for i, f in enumerate(FEATURES) for k in range(1, repeats + 1)]))
    drawn = test.select(*key, draws.alias("draw")).select(*key, "draw.*")
    text = F.concat_ws("|", F.lit(str(seed)), "repeat", "feature", *key)
    order = ["ordinal", "repeat", "hash", *key]
    dealt = (ranked(drawn.withColumn("hash", F.md5(text)), order, "rank")
             .select("feature", "repeat", "value", "z_value", (F.col("rank") % max(count, 1)).alias("place")))
    new = {f"new_{column}": F.when(F.col("feature") == f, F.col(value)).otherwise(F.col(column))
           for f in FEATURES for column, value in ((MATRIX[f], "value"), (f"z_{f}", "z_value"))}
    return rows.join(dealt, "place").withColumns(new).drop("place", "value", "z_value")


def permutation_importance(fits: dict[str, dict], test: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """(model, feature, importance, deviation, rank): how much r2 falls when a feature's values are dealt
    anew among the test rows, over all repeats.

    Each row's squared errors before and after are subtracted first, so a feature that a model
    doesn't use has exactly 0.
    """
    rows = materialize(permuted_features(test, repeats))
    values = [*MATRIX.values(), *[f"z_{f}" for f in FEATURES]]
    keep = ["feature", "repeat", "zhvi"]

    def errors(name: str, fit: dict) -> DataFrame:
        before = predicted(fit, rows).drop("features").withColumnRenamed("prediction", "before")
        after = predicted(fit, before.select(*keep, "before", *[F.col(f"new_{c}").alias(c) for c in values]))
        gain = (F.col("zhvi") - F.col("prediction")) ** 2 - (F.col("zhvi") - F.col("before")) ** 2
        return after.select(F.lit(name).alias("model"), *keep, gain.alias("gain"))

    drops = (reduce(DataFrame.unionByName, [errors(name, fit) for name, fit in fits.items()])
             .groupBy("model", "feature", "repeat").agg((F.avg("gain") / F.nullif(F.var_pop("zhvi"), F.lit(0.0))).alias("drop")))
    ordinal = F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature"))
    return (drops.groupBy("model", "feature").agg(F.avg("drop").alias("importance"), F.stddev_pop("drop").alias("deviation"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), ordinal)).cast("int")))


def fill_gaps(panel: DataFrame, model: str, work_dir: str) -> DataFrame:
    """(zip, year, month, zhvi, predicted, model): every panel row with a home value, its own or else the
    prediction of ``model``, fitted on all rows that have one."""
    known = F.col("zhvi").isNotNull()
    rows = write_table(panel_features(panel), os.path.join(work_dir, "panel"))
    if rows.where(known).isEmpty():
        raise ValueError("no panel row has a home value to learn from")
    rows = write_table(prepared_for(rows, known), os.path.join(work_dir, "prepared"))
    fit = fit_model(model, spread(rows.where("split = 'train'")))
    key = ["zip", "year", "month"]
    own = rows.where(known).select(*key, "zhvi", F.lit(False).alias("predicted"), F.lit(None).cast("string").alias("model"))
    return own.unionByName(predicted(fit, rows.where(~known)).select(*key, F.col("prediction").alias("zhvi"), F.lit(True).alias("predicted"),
                                                                     F.lit(model).alias("model")))


# --------------------------------------------------------------------------- tables

def model_cross_validation_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the five models on ZIPs that they have never seen."""
    study = model_study(spark, data_dir)
    return cross_validate(labelled_features(study.panel), new_work_dir(spark, "cross-validation"))


def model_feature_importance_by_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the five models relies on each feature, on the held-out rows."""
    study: ModelStudy = model_study(spark, data_dir)
    study.fit_all()
    return permutation_importance({name: study.fit(name) for name in MODELS}, study.test_rows())


def home_value_gap_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's home values with every gap filled by the study's best model."""
    study = model_study(spark, data_dir)
    best = best_models(study.metrics()).where("criterion = 'r2'").first()["model"]
    return fill_gaps(study.panel, best, new_work_dir(spark, "home-value-gaps"))
