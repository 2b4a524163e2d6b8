"""The model study on real tables: the laws the published model tables must obey."""

import pytest

from support import data_dir
from panelforge.plans.models import FEATURES, MODELS, ModelStudy
from panelforge.session import new_work_dir
from panelforge.plans.panel import build_panel


@pytest.fixture(scope="module")
def study(spark):
    d = data_dir("sf0.01")
    return ModelStudy(spark, build_panel(spark, d), new_work_dir(spark, "model_study_test"))


def test_feature_matrix_is_filled_and_keyed(study):
    m = study.feature_matrix()
    rows = m.collect()
    assert rows and all(v is not None for r in rows for v in r)
    assert len({(r["zip"], r["year"], r["month"]) for r in rows}) == len(rows)
    assert dict(m.dtypes)["year"] == "int"


def test_split_is_disjoint_and_complete(study):
    a = study.assignment().collect()
    assert {r["split"] for r in a} == {"train", "test"}
    assert len(a) == study.feature_matrix().count()


def test_standardized_train_rows_have_zero_mean(study):
    rows = [r for r in study.standardized().collect() if r["split"] == "train"]
    for f in FEATURES:
        vals = [r[f"z_{f}"] for r in rows]
        assert abs(sum(vals) / len(vals)) < 1e-9


def test_metrics_order_and_tree_laws(study):
    metrics = study.metrics().collect()
    assert [r["model"] for r in metrics] == MODELS and [r["ordinal"] for r in metrics] == [1, 2, 3, 4, 5]
    train = study.matrix().where("split = 'train'").select("zhvi").collect()
    test = study.matrix().where("split = 'test'").select("zhvi").collect()
    mean = sum(r[0] for r in train) / len(train)
    tv = [r[0] for r in test]
    tm = sum(tv) / len(tv)
    baseline_r2 = 1 - (sum((v - mean) ** 2 for v in tv) / len(tv)) / (sum((v - tm) ** 2 for v in tv) / len(tv))
    by = {r["model"]: r for r in metrics}
    assert by["random_forest"]["r2"] > baseline_r2 and by["gradient_boosting"]["r2"] > baseline_r2
    preds = [r["prediction"] for r in study.predictions("random_forest").collect()]
    lo, hi = min(r[0] for r in train), max(r[0] for r in train)
    assert all(lo - 1e-6 <= p <= hi + 1e-6 for p in preds)
    imp = study.importances().collect()
    for model in ("random_forest", "gradient_boosting"):
        vals = [r["importance"] for r in imp if r["model"] == model]
        assert abs(sum(vals) - 1.0) < 1e-9 and min(vals) >= 0
