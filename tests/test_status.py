"""Status periods and quarterly retraining over several dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from churnscope.ml import bundle
from churnscope.plans import history, retraining, status
from churnscope.plans.warehouse import warehouse

DAYS = [d.date() for d in status.SNAPSHOTS]


def test_periods_follow_from_the_snapshots(spark, sf0001):
    wh = warehouse(spark, sf0001)
    want = []
    states = [{r[0]: tuple(r)[1:] for r in status.status(history.past(wh, d)).collect()} for d in status.SNAPSHOTS]
    for customer in states[-1]:
        for day, known in zip(DAYS, states, strict=True):
            if customer not in known:
                continue
            if want and want[-1][0] == customer and want[-1][3:] == known[customer]:
                continue
            if want and want[-1][0] == customer:
                want[-1] = (*want[-1][:2], day, *want[-1][3:])
            want.append((customer, day, None, *known[customer]))
    got = status.customer_status_history(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str) and len(want) > len(states[-1])


def test_snapshots_close_open_and_repeat(spark):
    def snapshot(*rows):
        return spark.createDataFrame(rows, "unified_customer_id string, tenure_segment string, is_digitally_active boolean, risk_segment string")

    one, two, three = (dt.date(2025, m, 1) for m in (1, 4, 7))
    first = status.with_snapshot(spark.createDataFrame([], status.PERIODS), snapshot(("a", "New", True, "Low"), ("b", None, None, "Low")), one)
    second = status.with_snapshot(first, snapshot(("a", "New", False, "Low"), ("b", None, None, "Low"), ("c", "New", True, "High")), two)
    again = status.with_snapshot(second, snapshot(("a", "New", False, "Low"), ("b", None, None, "Low"), ("c", "New", True, "High")), two)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    third = status.with_snapshot(again, snapshot(("a", "New", True, "Low"), ("c", "New", True, "High")), three)
    assert {tuple(r)[:3] for r in third.collect()} == {("a", one, two), ("a", two, three), ("a", three, None), ("b", one, None), ("c", two, None)}


def test_a_model_that_misses_its_targets_is_replaced(spark, sf0001, scratch):
    path = os.path.join(scratch, "churn")
    runs = retraining.retraining_runs(history.churn_training_history(spark, sf0001), path).collect()
    assert [str(r.tested_cutoff) for r in runs] == ["2025-04-01", "2025-07-01", "2025-10-01"]
    until = dt.date(2025, 1, 1)
    for r in runs:
        assert r.retrained == any(r[k] is None or r[k] <= least for k, least in retraining.TARGETS.items())
        until = r.tested_cutoff if r.retrained else until
        assert r.fitted_until == until < r.run_date and 0 <= r.churned <= r.customers
    assert len(os.listdir(path)) == 1 + sum(r.retrained for r in runs)
    assert bundle.load(spark, path).name == until.isoformat()


def test_targets_decide(spark, scratch, monkeypatch):
    # made-up rows: the first input says it all, so the first model stays in force
    width = len(retraining.prep.MODEL_INPUTS)
    rows = [(c.date(), f"c{i}", 50, [float(i % 2)] + [0.0] * (width - 1), i % 2) for c in history.CUTOFFS for i in range(40)]
    made = spark.createDataFrame(rows, "cutoff date, unified_customer_id string, churn_risk_score int, features array<double>, churned int")
    runs = retraining.retraining_runs(made, os.path.join(scratch, "m")).collect()
    assert {(r.retrained, str(r.fitted_until), r.customers, r.churned) for r in runs} == {(False, "2025-01-01", 40, 20)}
    assert runs[0].roc_auc == pytest.approx(1)
