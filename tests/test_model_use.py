"""Cross-validation, permutation importance and filled gaps against NumPy on made-up panels."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.plans import model_use as U
from panelforge.plans.models import FEATURES, LINEAR_MODELS, fit_model
from panelforge.session import new_work_dir

COLUMNS = "zip string, year int, month int, zip_num double, income double, crime_rate double, business_count double, zhvi double"


@pytest.fixture(scope="module")
def panel():
    """Rows (zip, year, month, features, home value); some features are missing."""
    rng, rows = np.random.default_rng(5), []
    for z in range(85000, 85024):
        for month in range(1, 9):
            income, crime, count = rng.normal(60, 9), rng.gamma(2.0), float(rng.integers(1, 20))
            value = 1000 + 8 * income - 30 * crime + rng.normal(scale=5)
            holes = rng.random(3) < 0.15
            rows.append((str(z), 2018 + month % 3, month, float(z), *[None if hole else v for hole, v in zip(holes, (income, crime, count))], value))
    return rows


def features(rows, fitting):
    """Filled and standardised by the rows at ``fitting``."""
    x = np.array([[row[1], *[np.nan if v is None else v for v in row[3:7]]] for row in rows], float)
    x = np.where(np.isnan(x), np.nanmedian(x[fitting], axis=0), x)
    return (x - x[fitting].mean(0)) / x[fitting].std(0)


def least_squares(x, y, fitting, penalty=0.0):
    centre = y[fitting].mean()
    weights = np.linalg.solve(x[fitting].T @ x[fitting] + penalty * np.eye(x.shape[1]), x[fitting].T @ (y[fitting] - centre))
    return x @ weights + centre


def test_unseen_zips_are_predicted_from_the_others_alone(spark, panel):
    y = np.array([row[7] for row in panel])
    fold = np.array([int(hashlib.md5(f"42|{row[0]}".encode()).hexdigest()[:8], 16) % 5 for row in panel])
    got = {(row["model"], row["fold"]): row for row in
           U.cross_validate(spark.createDataFrame(panel, COLUMNS), new_work_dir(spark, "folds"), LINEAR_MODELS).collect()}
    assert len(got) == 3 * (len(set(fold)) + 1)
    for model, penalty in (("linear", 0.0), ("ridge", 1.0)):
        every = np.zeros(len(y))
        for f in set(fold.tolist()):
            every[fold == f] = least_squares(features(panel, fold != f), y, fold != f, penalty)[fold == f]
        for f, at in [(f, fold == f) for f in set(fold.tolist())] + [(None, fold >= 0)]:
            error, row = y[at] - every[at], got[model, f]
            assert row["n"] == at.sum() and row["mse"] == pytest.approx((error ** 2).mean()) and row["mae"] == pytest.approx(abs(error).mean())
            assert row["rmse"] == pytest.approx(row["mse"] ** 0.5) and row["r2"] == pytest.approx(1 - row["mse"] / y[at].var())
    one = [row for row in panel if row[0] == panel[0][0]]
    assert U.cross_validate(spark.createDataFrame(one, COLUMNS), new_work_dir(spark, "folds"), ["linear"]).collect() == []


def test_fits_of_folds_with_many_rows_use_several_tasks(spark, monkeypatch):
    rows = spark.range(120_000).select(
        F.format_string("%05d", F.col("id") % 1000).alias("zip"), F.lit(2018).alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"),
        (F.col("id") % 1000).cast("double").alias("zip_num"), F.lit(1.0).alias("income"), F.lit(1.0).alias("crime_rate"),
        F.lit(1.0).alias("business_count"), F.col("id").cast("double").alias("zhvi"))
    sizes = []

    def fit(name, train):
        sizes.append([row["count"] for row in train.groupBy(F.spark_partition_id()).count().collect()])
        return fit_model(name, train)

    monkeypatch.setattr(U, "fit_model", fit)
    got = {row["fold"]: row["n"] for row in U.cross_validate(rows.coalesce(1), new_work_dir(spark, "folds"), ["ridge"], folds=2).collect()}
    assert got[None] == 120_000 and sorted(map(sum, sizes)) == sorted([got[0], got[1]])
    assert all(len(tasks) > 1 for tasks in sizes)


def test_importances_equal_those_of_plain_permutations(spark, panel):
    rows = U.prepared_for(spark.createDataFrame(panel, COLUMNS), F.col("month") > 3)
    fits = {name: fit_model(name, rows.where("split = 'train'")) for name in ("linear", "lasso")}
    fits["lasso"] = fits["lasso"] | {"model": fit_model("lasso", rows.where("split = 'train'"), alpha=15.0)["model"]}
    got = {(row["model"], row["feature"]): row for row in U.permutation_importance(fits, rows.where("split = 'test'").repartition(7), repeats=3).collect()}
    fitting = np.array([row[2] > 3 for row in panel])
    x, y = features(panel, fitting), np.array([row[7] for row in panel])
    test = sorted(np.flatnonzero(~fitting), key=lambda i: panel[i][:3])
    for name, fit in fits.items():
        predict = lambda x: x @ fit["model"].coefficients.toArray() + fit["model"].intercept
        r2 = lambda x: 1 - ((y[test] - predict(x)) ** 2).mean() / y[test].var()
        for j, feature in enumerate(FEATURES):
            drops = []
            for k in (1, 2, 3):
                drawn = sorted(test, key=lambda i: hashlib.md5(f"42|{k}|{feature}|{'|'.join(map(str, panel[i][:3]))}".encode()).hexdigest())
                dealt = x[test].copy()
                dealt[:, j] = x[drawn, j]
                drops.append(r2(x[test]) - r2(dealt))
            row = got[name, feature]
            assert row["importance"] == pytest.approx(np.mean(drops), abs=1e-9) and row["deviation"] == pytest.approx(np.std(drops), abs=1e-9)
    unused = [f for j, f in enumerate(FEATURES) if fits["lasso"]["model"].coefficients[j] == 0]
    assert unused and all(got["lasso", f]["importance"] == got["lasso", f]["deviation"] == 0 for f in unused)
    for name in fits:
        order = sorted(FEATURES, key=lambda f: got[name, f]["rank"])
        assert order == sorted(FEATURES, key=lambda f: (-got[name, f]["importance"], FEATURES.index(f)))


def test_gaps_get_the_model_of_all_known_rows(spark, panel):
    gaps = [i % 4 == 1 for i in range(len(panel))]
    rows = [(row[0], row[1], row[2], row[4], row[5], row[6], None if gap else row[7]) for row, gap in zip(panel, gaps)]
    df = spark.createDataFrame(rows, "zip string, year int, month int, median_income double, crime_rate_per_1000 double, business_count double, ZHVI double")
    got = {(row["zip"], row["month"]): row for row in U.fill_gaps(df, "ridge", new_work_dir(spark, "gaps")).collect()}
    known = ~np.array(gaps)
    want = least_squares(features(panel, known), np.array([row[7] for row in panel]), known, 1.0)
    for row, gap, value in zip(panel, gaps, want):
        found = got[row[0], row[2]]
        assert (found["predicted"], found["model"]) == (gap, "ridge" if gap else None)
        assert found["zhvi"] == (pytest.approx(value) if gap else row[7])
    with pytest.raises(ValueError):
        U.fill_gaps(df.where("ZHVI is null"), "ridge", new_work_dir(spark, "gaps"))
