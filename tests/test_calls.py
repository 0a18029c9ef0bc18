"""The effect of retention calls against a plain count."""

from __future__ import annotations

import math

import duckdb
import pytest

from churnscope.plans import calls, history
from churnscope.plans.warehouse import warehouse

SEGMENTS = ((60, "High Risk"), (40, "Medium Risk"), (20, "Low Risk"), (0, "Minimal Risk"))


def test_effect_of_made_up_calls(spark):
    # made-up customers: (segment, called, left) and how many there are
    groups = {("High Risk", True, True): 2, ("High Risk", True, False): 6, ("High Risk", False, True): 5, ("High Risk", False, False): 5,
              ("Low Risk", True, False): 2, ("Low Risk", False, True): 1, ("Low Risk", False, False): 3, ("Medium Risk", False, True): 4}
    rows = spark.createDataFrame([k for k, n in groups.items() for _ in range(n)], "risk_segment string, was_called boolean, has_left boolean")
    got = {r[0]: tuple(r)[1:] for r in calls.call_effect(rows).collect()}
    high = math.sqrt(0.25 * 0.75 / 8 + 0.25 / 10)
    low = math.sqrt(0.25 * 0.75 / 4)
    assert got["High Risk"] == (8, 2, 10, 5, -0.25, pytest.approx(high))
    assert got["Low Risk"] == (2, 0, 4, 1, -0.25, pytest.approx(low))
    assert got["Medium Risk"] == (0, 0, 4, 4, None, None)
    assert got["All Customers"] == (10, 2, 18, 10, pytest.approx(-0.25), pytest.approx(math.sqrt((8 * high) ** 2 + (2 * low) ** 2) / 10))
    assert [tuple(r) for r in calls.call_effect(rows.limit(0)).collect()] == [("All Customers", 0, 0, 0, 0, None, None)]


def test_counts_follow_from_tasks_and_outcomes(spark, sf001):
    known = history.churn_training_history(spark, sf001).select("cutoff", "unified_customer_id", "churn_risk_score", "churned").toPandas()
    want: dict[str, list[int]] = {}
    for start, end in zip(history.CUTOFFS, history.CUTOFFS[1:]):
        contact = dict(history.past(warehouse(spark, sf001), start).dim_customer_unified.select("unified_customer_id", "sf_contact_id").collect())
        reached = {r[0] for r in duckdb.sql(f"""SELECT sf_contact_id FROM '{sf001}/crm_tasks.parquet' WHERE subject = 'Retention call'
            AND status = 'Completed' AND activity_date >= '{start.date()}' AND activity_date < '{end.date()}' AND sf_contact_id IS NOT NULL""").fetchall()}
        gone = set(known[(known.cutoff == end.date()) & (known.churned == 1)].unified_customer_id)
        for r in known[known.cutoff == start.date()].itertuples():
            segment = next(name for least, name in SEGMENTS if r.churn_risk_score >= least)
            side = 0 if contact[r.unified_customer_id] in reached else 2
            for name in (segment, "All Customers"):
                counts = want.setdefault(name, [0] * 4)
                counts[side] += 1
                counts[side + 1] += r.unified_customer_id in gone
    got = {r[0]: list(r)[1:5] for r in calls.retention_call_effect(spark, sf001).collect()}
    assert got == want and want["All Customers"][0] > 0
