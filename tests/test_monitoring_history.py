"""Weekly monitoring history: the first week equals the checked daily snapshot,
and the trends follow from the history rows."""

from __future__ import annotations

import datetime as dt

import pytest

from churnscope.operators.monitoring import HISTORY_COLUMNS
from churnscope.operators.sql import reference_sql
from churnscope.plans import evaluation

from .compare import duck


def test_history_weeks_and_trends(spark, sf001):
    hist = {r["report_date"]: r for r in evaluation.recent_history(spark, sf001).collect()}
    assert sorted(hist) == ["2026-01-12", "2026-01-19", "2026-01-26"]
    con = duck(sf001)
    snap = con.sql(reference_sql("model_monitoring_run")).df().iloc[0]
    first = hist["2026-01-12"]
    for c in HISTORY_COLUMNS:
        want = snap[c]
        assert first[c] == (pytest.approx(float(want), abs=1e-9)
                            if isinstance(first[c], float) else want)
    trend = evaluation.history_trend(spark, sf001).collect()
    assert [r["report_date"] for r in trend] == sorted(hist)
    assert trend[0]["change_in_mean"] is None
    for prev, cur in zip(trend, trend[1:]):
        assert cur["change_in_mean"] == pytest.approx(
            cur["mean_churn_probability"] - prev["mean_churn_probability"], abs=1e-12)

    preds = {r["scoring_date"]: r for r in evaluation.prediction_trend(spark, sf001).collect()}
    assert sorted(preds) == [dt.date(2026, 1, 12), dt.date(2026, 1, 19), dt.date(2026, 1, 26)]
    day1 = preds[dt.date(2026, 1, 12)]
    assert day1["total_customers"] == first["total_customers_scored"]
    assert day1["high_count"] == first["critical_risk_count"] + first["high_risk_count"]
    assert day1["medium_count"] == first["medium_risk_count"]
