"""Reasons for a risk against the model asked again for each input."""

from __future__ import annotations

import numpy as np

from churnscope.ml import trees
from churnscope.plans import modelling, reasons
from churnscope.plans.warehouse import warehouse


def test_effects_equal_scores_without_the_input(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(200, 5)).round(1)
    x[:40, 2] = 0
    y = (x[:, 0] + x[:, 3] + rng.normal(size=200) > 0).astype(float)
    made = trees.Settings("gradient", 20, 3)
    model = trees.TreeModel("m", list(trees.ensemble(trees.Inputs(x), y, np.ones(200), made)), True, 5)
    p, names = model.probability(x), ["b", "a", "e", "d", "c"]
    rows = [(f"c{i}", v.tolist(), (10 * v).tolist(), float(q)) for i, (v, q) in enumerate(zip(x, p, strict=True))]
    table = spark.createDataFrame(rows, "unified_customer_id string, features array<double>, values array<double>, churn_probability double")
    want = {}
    for k in range(5):
        without = x.copy()
        without[:, k] = 0
        for i, q in enumerate(model.probability(without)):
            if x[i, k] != 0 and p[i] - q > 0:
                want.setdefault(f"c{i}", []).append((-(p[i] - q), names[k], 10 * x[i, k]))
    want = {(c, n + 1): (name, round(value, 9), round(-effect, 9)) for c, found in want.items() for n, (effect, name, value) in enumerate(sorted(found)[:3])}
    got = reasons.strongest_effects(table, model, names).collect()
    assert {(r.unified_customer_id, r.reason_rank): (r.feature, round(r.value, 9), round(r.effect, 9)) for r in got} == want


def test_reasons_of_the_final_model(spark, sf0001):
    got = reasons.ml_risk_reasons(spark, sf0001).collect()
    known = {r[0]: r[1] for r in modelling.prep.feature_matrix(modelling.prep.interaction_features(warehouse(spark, sf0001).customer_features)).collect()}
    assert got and all(0 < r.effect <= r.churn_probability and r.reason_rank <= 3 for r in got)
    for r in got:
        assert known[r.unified_customer_id][modelling.prep.MODEL_INPUTS.index(r.feature)] == r.value
