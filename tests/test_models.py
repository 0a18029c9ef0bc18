"""Churn classifiers: optimality, learned-better-than-chance, stumps, ensembles
and saved bundles."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.ml import bundle, metrics, models, prep
from churnscope.plans import modelling
from churnscope.plans.warehouse import warehouse


@pytest.fixture(scope="module")
def run(spark, sf001):
    return modelling.training(spark, sf001)


def _xyw(df):
    rows = df.select("features", "label", "weight").collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    w = np.array([r["weight"] for r in rows], dtype=float)
    return x, y, w


def test_logistic_probabilities_are_the_objective_optimum(run):
    fitted = run.fitted("fit_logistic")
    x, y, w = _xyw(run.td.train)
    coef = np.append(fitted.model.coefficients.toArray(), fitted.model.intercept)
    xb = np.hstack([x, np.ones((len(x), 1))])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0  # intercept unpenalised
    beta = coef.copy()
    for _ in range(50):  # Newton on 0.5 ||w||^2 + C sum weight x logloss, C = 1
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = reg @ beta + xb.T @ (w * (p - y))
        hess = reg + xb.T @ (xb * (w * p * (1 - p))[:, None])
        beta -= np.linalg.solve(hess, grad)
    xt = np.array([r["features"] for r in run.td.test.select("features").collect()], float)
    xt = np.hstack([xt, np.ones((len(xt), 1))])
    spark_p = np.array([r["probability"] for r in fitted.score(run.td.test)
                        .select("probability").collect()])
    assert np.max(np.abs(spark_p - 1 / (1 + np.exp(-xt @ beta)))) < 1e-3


@pytest.mark.parametrize("name", ["fit_logistic", "fit_random_forest", "fit_extra_trees",
                                  "fit_adaboost", "fit_gradient_boosting",
                                  "fit_hist_boosting"])
def test_held_out_predictions_beat_chance(run, name):
    held = run.held_out(name)
    assert held.columns == ["unified_customer_id", "churn_label", "probability", "prediction"]
    assert held.count() == run.td.test.count()
    assert held.select("unified_customer_id").distinct().count() == held.count()
    bad = held.where((F.col("probability") < 0) | (F.col("probability") > 1)
                     | (F.col("prediction") != (F.col("probability") > 0.5).cast("int")))
    assert bad.count() == 0
    assert metrics.binary_metrics(held).first()["roc_auc"] > 0.5


def test_ensemble_is_the_weighted_mean_of_members(run):
    a, b = run.fitted("fit_logistic"), run.fitted("fit_random_forest")
    ens = bundle.Ensemble([a, b], [2.0, 1.0])
    key = "unified_customer_id"
    pa = {r[key]: r["probability"] for r in a.score(run.td.test).collect()}
    pb = {r[key]: r["probability"] for r in b.score(run.td.test).collect()}
    for r in ens.score(run.td.test).collect():
        assert r["probability"] == pytest.approx((2 * pa[r[key]] + pb[r[key]]) / 3, abs=1e-12)
        assert r["prediction"] == int(r["probability"] > 0.5)


@pytest.mark.parametrize("kind", ["forest", "ensemble"])
def test_bundle_reloads_and_scores_identically(spark, sf001, run, scratch, kind):
    wh = warehouse(spark, sf001)
    path = os.path.join(scratch, "bundle")
    med, div = run.td.scaler_arrays
    model = run.fitted("fit_random_forest")
    if kind == "ensemble":
        model = bundle.Ensemble([model, run.fitted("fit_logistic"), run.fitted("fit_adaboost")], [3.0, 2.0, 1.0])
    bundle.save(spark, path, model, kind, med, div, prep.MODEL_INPUTS,
                run.fitted("fit_random_forest").importances(), run.td.caps_map)
    assert bundle.exists(spark, path)
    saved = bundle.load(spark, path).model.score(run.td.test).select("unified_customer_id", "probability")
    fresh = dict(map(tuple, model.score(run.td.test).select("unified_customer_id", "probability").collect()))
    assert dict(map(tuple, saved.collect())) == pytest.approx(fresh, abs=1e-12)
    assert modelling.score_with_bundle(wh, path, "loaded").count() == wh.customer_features.count()


def test_leaderboard_follows_from_the_predictions_and_folds(run):
    board, folds = run.compare_models.collect(), {r.model_name: r for r in run.cross_validate().collect()}
    assert sorted(r["rank"] for r in board) == [1, 2, 3, 4, 5, 6]
    assert [r.model_name for r in sorted(board, key=lambda r: r["rank"])] == [r.model_name for r in sorted(board, key=lambda r: (-r.accuracy, r.model_name))]
    for r in board:
        own = metrics.binary_metrics(run.held_out(r.model_name)).first()
        assert (r.accuracy, r.roc_auc) == pytest.approx((own.accuracy, own.roc_auc))
        five = folds[r.model_name].fold_accuracies
        assert len(five) == 5 and r.cv_mean == pytest.approx(np.mean(five)) and r.cv_std == pytest.approx(np.std(five))
        assert np.mean(five) > 0.5


def test_grid_tells_split_sizes_apart(run):
    grid = run.grid_search().collect()
    assert len(grid) in (0, 8) and sum(r.is_best for r in grid) == (1 if grid else 0)
    importance = [r.importance for r in run.feature_importance().collect()]
    assert importance == sorted(importance, reverse=True) and 0 < sum(importance) <= 1 + 1e-9


def test_score_customers_trains_a_fallback_then_loads_it(spark, sf001, scratch):
    wh = warehouse(spark, sf001)
    path = os.path.join(scratch, "daily")
    preds = modelling.score_all(wh, path, os.path.join(scratch, "p1"))
    assert {r[0] for r in preds.select("model_source").distinct().collect()} == {"trained"}
    again = modelling.score_all(wh, path, os.path.join(scratch, "p2"))
    assert {r[0] for r in again.select("model_source").distinct().collect()} == {"loaded"}
    cols = ["unified_customer_id", "churn_probability", "ml_risk_tier", "churn_prediction"]
    assert preds.select(*cols).exceptAll(again.select(*cols)).count() == 0
    tiers = preds.where(
        (F.col("churn_prediction") != (F.col("churn_probability") > 0.5).cast("int"))
        | ((F.col("churn_probability") >= 0.7) & (F.col("ml_risk_tier") != "Critical")))
    assert tiers.count() == 0
    assert spark.table("high_risk_ml_customers").count() == preds.where(
        F.col("ml_risk_tier") != "Low").count()


def _preset(**attrs):
    """A training run with its learned results given, to test the rules over them."""
    t = modelling.Training.__new__(modelling.Training)
    t.__dict__.update(attrs)
    return t


@pytest.mark.parametrize("ensemble, grid, want", [
    (0.84, True, "soft_vote"),     # a tie with the best single model keeps the ensemble
    (0.83, True, "tuned_random_forest"),
    (0.83, False, "fit_adaboost"),
])
def test_final_model_rule(ensemble, grid, want):
    t = _preset(ranking=[("fit_adaboost", 0.84), ("fit_logistic", 0.80)],
                ensemble_accuracy=ensemble, grid_ran=grid)
    assert t.final_model == want


def test_soft_vote_weights_three_two_one(spark, scratch):
    # Made-up held-out probabilities of three members for the test.
    def held(ps):
        return spark.createDataFrame(
            [(f"c{i}", i % 2, p, int(p > 0.5)) for i, p in enumerate(ps)],
            "unified_customer_id string, churn_label int, probability double, prediction int")

    first, second, third = [0.9, 0.2, 0.5], [0.1, 0.8, 0.5], [0.5, 0.5, 0.6]

    class Wh:
        run_dir = scratch

    t = _preset(ranking=[("a", 0.9), ("b", 0.8), ("c", 0.7)], wh=Wh,
                _held_out={"a": held(first), "b": held(second), "c": held(third)})
    rows = {r["unified_customer_id"]: r for r in t.soft_vote.collect()}
    for i in range(3):
        r = rows[f"c{i}"]
        p = (3 * first[i] + 2 * second[i] + third[i]) / 6
        assert (r["p_first"], r["p_second"], r["p_third"]) == (first[i], second[i], third[i])
        assert r["probability"] == pytest.approx(p, abs=1e-12)
        assert r["prediction"] == int(p > 0.5)
