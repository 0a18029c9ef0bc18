"""Drift, calibration and histograms by label against plain counting."""

from __future__ import annotations

import math
import random

import pytest

from churnscope.ml import drift
from churnscope.operators import profiling


def _index(old, new, bins=10):
    ranked = sorted(old)
    cuts = sorted({ranked[math.ceil(j * len(old) / bins) - 1] for j in range(1, bins)})
    total = 0.0
    for lo, hi in zip([-math.inf, *cuts], [*cuts, math.inf]):
        e, a = (max(sum(lo < v <= hi for v in rows) / len(rows), 0.0001) for rows in (old, new))
        total += (a - e) * math.log(a / e)
    return len(cuts) + 1, total


def test_stability_index_equals_counting(spark):
    # Made-up values for the test: few distinct ones, all equal, spread out, moved away.
    rng = random.Random(5)
    cases = {
        "mostly zero": ([0.0] * 9 + [1.0], [0.0] * 8 + [1.0] * 2),
        "constant": ([3.0] * 7, [3.0] * 5),
        "constant, then above": ([3.0] * 7, [3.0] * 2 + [4.0] * 3),
        "spread": ([rng.gauss(0, 1) for _ in range(97)], [rng.gauss(1, 2) for _ in range(55)]),
        "small counts": ([float(rng.randrange(6)) for _ in range(80)],
                         [float(rng.randrange(8)) for _ in range(60)]),
        "moved": ([float(i) for i in range(20)], [100.0 + i for i in range(20)]),
    }
    old, new = (spark.createDataFrame([(f, v) for f, c in cases.items() for v in c[i]],
                                      "feature string, value double") for i in (0, 1))
    got = {r["feature"]: r for r in drift.stability_index(old, new).collect()}
    assert set(got) == set(cases)
    for name, (before, after) in cases.items():
        bins, psi = _index(before, after)
        assert got[name]["bins"] == bins, name
        assert got[name]["psi"] == pytest.approx(psi, abs=1e-9), name
    assert got["mostly zero"]["psi"] == pytest.approx(0.0811, abs=1e-4)


def test_calibration_shares_a_tenth_between_ties(spark):
    # Made-up scores for the test.
    rows = [(0.2, 0), (0.2, 1), (0.2, 0), (0.9, 1), (None, 1), (0.5, None)]
    got = drift.calibration(spark.createDataFrame(rows, "probability double, churn_label int"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 3, pytest.approx(0.2), 1, pytest.approx(1 / 3)), (8, 1, 0.9, 1, 1.0)]


def test_histograms_by_label_share_their_bins(spark):
    # Made-up values for the test: one label is absent from the upper bins.
    rows = [(float(v), v % 2 if v < 6 else 0) for v in range(11)] + [(None, 1)]
    df = spark.createDataFrame(rows, "x double, label int")
    whole = {r["bin"]: r for r in profiling.histogram(df, ["x"], 5).collect()}
    parts = profiling.histogram(df, ["x"], 5, by="label").collect()
    assert len(parts) == 10
    for b, r in whole.items():
        mine = [p for p in parts if p["bin"] == b]
        assert sum(p["count"] for p in mine) == r["count"]
        assert {(p["bin_start"], p["bin_end"]) for p in mine} == {(r["bin_start"], r["bin_end"])}
