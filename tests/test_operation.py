"""The model in operation over three scoring days, and the curves of all models."""

from __future__ import annotations

import os

import numpy as np
import pytest

from churnscope.config import RunConfig
from churnscope.ml import metrics
from churnscope.operators import monitoring
from churnscope.plans import evaluation, modelling, operation
from churnscope.plans.warehouse import warehouse
from churnscope.session import latest_version, published, published_dir


def test_one_model_scores_all_days(spark, sf0001, scratch):
    report = operation.train_and_operate(spark, sf0001, scratch, evaluation.HISTORY_DAYS).collect()
    assert [str(r.run_date) for r in report] == ["2026-01-12", "2026-01-19", "2026-01-26"]
    assert {r.model_source for r in report} == {"loaded"} and [r.history_rows for r in report] == [1, 2, 3]
    assert {r.model_name for r in report} == {modelling.training(spark, sf0001).final_model}
    assert len(os.listdir(os.path.join(scratch, "model_bundle"))) == 1
    last, preds = report[-1], published(spark, os.path.join(scratch, "predictions"))
    scores = np.array([r[0] for r in preds.select("churn_probability").collect()])
    assert last.customers == len(scores) == warehouse(spark, sf0001, RunConfig(as_of=evaluation.HISTORY_DAYS[-1])).customer_features.count()
    assert last.mean_churn_probability == pytest.approx(scores.mean())
    assert last.alerts == monitoring.threshold_alerts(monitoring.monitoring_snapshot(preds, "2026-01-26")).count()
    importances = [r.importance for r in published(spark, os.path.join(scratch, "model_bundle-importances")).orderBy("rank").collect()]
    assert importances == sorted(importances, reverse=True)


def test_curves_enclose_the_area_of_each_model(spark, sf0001):
    run, curves = modelling.training(spark, sf0001), modelling.model_roc_curves(spark, sf0001).toPandas()
    assert set(curves.model_name) == {*modelling.models.MODELS, "soft_vote"}
    for name, curve in curves.groupby("model_name"):
        curve = curve.sort_values("threshold", ascending=False)
        assert curve.fpr.is_monotonic_increasing and curve.tpr.is_monotonic_increasing
        assert (curve.fpr.iloc[-1], curve.tpr.iloc[-1]) == (1, 1)
        held = run.soft_vote if name == "soft_vote" else run.held_out(name)
        area = np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
        assert area == pytest.approx(metrics.binary_metrics(held).first().roc_auc)


def test_the_store_can_be_named(spark, scratch):
    spark.conf.set("spark.churnscope.store", scratch)
    try:
        assert published_dir(spark, "/monday") == published_dir(spark, "/tuesday") == scratch
        assert latest_version(spark, modelling.model_dir(spark, "/monday")) is None
    finally:
        spark.conf.unset("spark.churnscope.store")
    assert published_dir(spark, "/monday") != published_dir(spark, "/tuesday")
