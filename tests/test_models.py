"""Model pieces against NumPy and hand-computed values on synthetic rows."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from panelforge.operators.aggregate import exact_medians
from panelforge.plans import models
from panelforge.plans.models import best_models, fit_linear_model, regression_metrics, split_column


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3)) * [1.0, 3.0, 0.5] + [2.0, -1.0, 0.0]
    y = 5.0 + x @ np.array([2.0, -0.7, 0.05]) + rng.normal(scale=0.3, size=n)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, zhvi double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    return df, x, y


def coefs(model):
    return np.array(list(model.coefficients)), model.intercept


def test_least_squares_matches_numpy(planted):
    df, x, y = planted
    w, b = coefs(fit_linear_model(df, "linear"))
    sol = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert np.allclose(w, sol[1:], rtol=1e-8, atol=1e-8) and abs(b - sol[0]) < 1e-8


def test_ridge_matches_closed_form(planted):
    df, x, y = planted
    alpha = 25.0
    w, b = coefs(fit_linear_model(df, "ridge", alpha=alpha))
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
    assert np.allclose(w, want, rtol=1e-7, atol=1e-9)
    assert abs(b - (y.mean() - x.mean(0) @ want)) < 1e-7


def lasso_cd(x, y, alpha, iters=20000):
    n = len(y)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        prev = w.copy()
        for j in range(len(w)):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / (xc[:, j] @ xc[:, j] / n)
        if np.max(np.abs(w - prev)) < 1e-13:
            break
    return w, y.mean() - x.mean(0) @ w


def test_lasso_matches_coordinate_descent(planted):
    df, x, y = planted
    alpha = 0.1
    w, b = coefs(fit_linear_model(df, "lasso", alpha=alpha))
    want, wb = lasso_cd(x, y, alpha)
    assert np.allclose(w, want, atol=1e-4 * np.max(np.abs(want)))
    assert want[2] == 0.0 and abs(w[2]) < 1e-4
    assert abs(b - wb) < 1e-3


def test_metrics_hand_example(spark):
    scored = spark.createDataFrame([("m", 1, 1.0, 1.0), ("m", 1, 2.0, 2.0), ("m", 1, 3.0, 5.0)],
                                   "model string, ordinal int, zhvi double, prediction double")
    r = regression_metrics(scored).first()
    assert r["mse"] == pytest.approx(4 / 3) and r["mae"] == pytest.approx(2 / 3)
    assert r["rmse"] == pytest.approx((4 / 3) ** 0.5) and r["r2"] == pytest.approx(-1.0)


def test_best_model_ties_go_to_first_trained(spark):
    m = spark.createDataFrame([("random_forest", 1, 1.0, 0.5), ("lasso", 2, 1.0, 0.5), ("ridge", 3, 2.0, 0.1)],
                              "model string, ordinal int, rmse double, r2 double")
    got = {r["criterion"]: (r["model"], r["value"]) for r in best_models(m).collect()}
    assert got == {"r2": ("random_forest", 0.5), "rmse": ("random_forest", 1.0)}


def test_exact_median_even_count_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_medians(df, ["v"]) == {"v": 2.5}


def test_exact_median_narrowing_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(10, 1, size=5001), 2)
    df = spark.createDataFrame([(float(v), float(-v)) for v in vals], "a double, b double")
    got = exact_medians(df, ["a", "b"], buckets=16)
    assert got["a"] == np.median(vals) and got["b"] == np.median(-vals)


def test_exact_median_between_two_heavy_values_ends(spark):
    half = spark.range(20_002).select((F.col("id") % 2).cast("double").alias("v"), F.lit(None).cast("double").alias("none"))
    started = time.monotonic()
    assert exact_medians(half, ["v", "none"]) == {"v": 0.5, "none": None}
    assert time.monotonic() - started < 60


def test_exact_median_of_extreme_doubles(spark):
    df = spark.createDataFrame([(-1.7e308,), (1.7e308,), (5e-324,), (float("nan"),), (None,)], "v double")
    assert exact_medians(df, ["v"]) == {"v": 5e-324}


def test_split_is_md5_threshold_and_partition_free(spark):
    keys = [(f"{z:05d}", y, m) for z in range(30) for y in (2018, 2019) for m in range(1, 13)]
    df = spark.createDataFrame(keys, "zip string, year int, month int")
    want = {}
    for z, y, m in keys:
        h = int(hashlib.md5(f"42|{z}|{y}|{m}".encode()).hexdigest()[:8], 16)
        want[(z, y, m)] = "test" if h / 2 ** 32 < 0.3 else "train"
    for parts in (1, 7):
        got = {(r[0], r[1], r[2]): r[3] for r in df.repartition(parts).withColumn("s", split_column()).collect()}
        assert got == want


def test_fits_of_many_rows_use_several_tasks(spark, monkeypatch, tmp_path):
    panel = spark.range(120_000).select(
        F.format_string("%05d", F.col("id") % 1000).alias("zip"), F.lit(2018).alias("year"), (F.col("id") % 12 + 1).alias("month"),
        F.lit(1.0).alias("median_income"), F.lit(1.0).alias("crime_rate_per_1000"), F.lit(1).alias("business_count"), F.col("id").alias("ZHVI"))
    fitted = []
    monkeypatch.setattr(models, "fit_model", lambda name, train, *settings: fitted.append(train))
    study = models.ModelStudy(spark, panel.coalesce(1), str(tmp_path))
    study.fit("linear")
    assert fitted[0].rdd.getNumPartitions() > 1 and fitted[0].count() == study.matrix().where("split = 'train'").count()
