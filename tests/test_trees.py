"""Trees against exhaustive searches over small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.ml import bundle
from churnscope.ml import trees as tr


def rows(n=300, width=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)).round(2)
    return x, ((x[:, 1] > 0.3) ^ (rng.random(n) < 0.15)).astype(float)


def one(x, y, s, pull=None, mass=None):
    ones = np.ones(len(y))
    return tr.grow(tr.Inputs(x), y if pull is None else pull, ones if mass is None else mass, s, np.random.default_rng(0), ones > 0, x.shape[1])


def best_gini(x, y):
    found = []
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            sides = [y[x[:, f] <= cut], y[x[:, f] > cut]]
            found.append((sum(2 * len(v) * v.mean() * (1 - v.mean()) for v in sides), f, cut))
    return min(found)


def test_first_split_is_the_best_of_all():
    x, y = rows()
    tree = one(x, y, tr.Settings("forest", 1, 1))
    impurity, feature, cut = best_gini(x, y)
    assert (tree.feature[0], tree.threshold[0]) == (feature, pytest.approx(cut))
    assert tree.gain[0] == pytest.approx((2 * len(y) * y.mean() * (1 - y.mean()) - impurity) / 2)
    assert tree.value[1:].tolist() == pytest.approx([y[x[:, feature] <= cut].mean(), y[x[:, feature] > cut].mean()])


def test_second_order_split_weighs_gradients_by_curvature():
    x, y = rows()
    p = np.random.default_rng(2).uniform(0.05, 0.95, len(y))
    pull, mass = y - p, p * (1 - p)
    tree = one(x, y, tr.Settings("curvature", 1, 1, min_leaf=20), pull, mass)
    found = []
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= cut
            if 20 <= low.sum() <= len(y) - 20:
                found.append((sum(pull[m].sum() ** 2 / mass[m].sum() for m in (low, ~low)), f, cut))
    _, feature, cut = max(found)
    assert tree.feature[0] == feature and (x[:, feature] <= tree.threshold[0]).tolist() == (x[:, feature] <= cut).tolist()


def test_smallest_node_to_split_counts():
    x, y = np.arange(4.0)[:, None], np.array([0.0, 1, 0, 1])
    sizes = {m: len(one(x, y, tr.Settings("forest", 1, 9, min_split=m)).value) for m in (2, 3, 5)}
    assert sizes[2] > sizes[3] > sizes[5] == 1
    x, y = rows(60)
    grown = {m: one(x, y, tr.Settings("forest", 1, 15, min_split=m, min_leaf=1)) for m in (3, 5)}
    assert len(grown[3].value) > len(grown[5].value)
    for m, tree in grown.items():
        size = np.bincount(tree.leaf(x), minlength=len(tree.value))
        for node in np.flatnonzero(tree.child)[::-1]:
            size[node] = size[tree.child[node]] + size[tree.child[node] + 1]
        assert size[tree.child > 0].min() >= m


def test_drawn_thresholds_are_random_within_the_node():
    x, y = rows()
    data, s = tr.Inputs(x), tr.Settings("drawn", 1, 1)
    cuts = [tr.grow(data, y, np.ones(len(y)), s, np.random.default_rng(k), y >= 0, 1) for k in range(200)]
    assert len({t.threshold[0] for t in cuts}) == 200
    for f in range(4):
        own = np.array([t.threshold[0] for t in cuts if t.feature[0] == f])
        assert x[:, f].min() < own.min() and own.max() < x[:, f].max()
        # far from the one best cut, over most of the range
        assert np.ptp(own) > np.ptp(x[:, f]) / 2


def test_boosted_stumps_weigh_mistakes():
    x, y = rows()
    s = tr.Settings("stumps", 2, 1)
    first, second = tr.ensemble(tr.Inputs(x), y, np.ones(len(y)), s)
    _, feature, cut = best_gini(x, y)
    assert (first.feature[0], first.threshold[0]) == (feature, pytest.approx(cut))
    wrong = (first.value[first.leaf(x)] > 0) != y
    say = 0.1 * np.log((1 - wrong.mean()) / wrong.mean())
    weight = np.exp(say * wrong)
    missed = weight[(second.value[second.leaf(x)] > 0) != y].sum() / weight.sum()
    again = 0.1 * np.log((1 - missed) / missed)
    assert np.abs(first.value[1:]).tolist() == pytest.approx([say / (say + again)] * 2)


@pytest.mark.parametrize("kind", ["gradient", "curvature"])
def test_boosting_lowers_the_loss_and_holds_out_of_sample(kind):
    x, y = rows(800)
    s = tr.Settings(kind, 60, 3, min_leaf=20, share=0.8 if kind == "gradient" else 1.0)
    grown = list(tr.ensemble(tr.Inputs(x), y, np.ones(len(y)), s))
    def loss(n):
        p = tr.TreeModel("m", grown[:n], True, 4).probability(x)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    assert loss(61) < loss(20) < loss(1)
    new, truth = rows(800, seed=5)
    assert ((tr.TreeModel("m", grown, True, 4).probability(new) > 0.5) == truth).mean() > 0.75


def test_many_values_share_bins():
    x = np.random.default_rng(3).normal(size=(5000, 1))
    data = tr.Inputs(x)
    assert 200 < data.bins <= 255
    for b in (0, 100, data.bins - 2):
        assert ((data.bin[:, 0] <= b) == (x[:, 0] <= data.cuts[0, b])).all()


def test_no_rows_to_learn_from(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        tr.fit_all(spark.createDataFrame([], "features array<double>, label double"), {"m": tr.Settings("forest", 3, 2)})


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_fitted_trees_score_and_save_however_rows_are_fetched(spark, scratch, arrow):
    x, y = rows(200)
    train = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y, strict=True)], "features array<double>, label double")
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    kept = spark.conf.get(setting)
    spark.conf.set(setting, arrow)
    try:
        model = tr.fit_all(train, {"m": tr.Settings("gradient", 5, 3)})["m"]
    finally:
        spark.conf.set(setting, kept)
    bundle.save(spark, scratch, model, "m", [], [], [], model.importances(), {})
    assert ((model.probability(x) > 0.5) == y).mean() > 0.75
    assert bundle.load(spark, scratch).model.probability(x).tolist() == model.probability(x).tolist()


@pytest.mark.parametrize("kind", ["forest", "drawn"])
def test_only_tried_inputs_are_searched(monkeypatch, kind):
    x, y = rows(400, width=25)
    name = "_drawn" if kind == "drawn" else "_searched"
    search, searched = getattr(tr, name), []

    def counted(data, own, node, inputs, *rest):
        searched.append(inputs.size)
        return search(data, own, node, inputs, *rest)

    monkeypatch.setattr(tr, name, counted)
    tree = next(tr.ensemble(tr.Inputs(x), y, np.ones(len(y)), tr.Settings(kind, 1, 15, min_split=5)))
    assert 0 < sum(searched) < len(tree.value) * 25 / 2
