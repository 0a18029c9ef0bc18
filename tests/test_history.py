"""Past inputs against the reference statements over the rows recorded by then."""

from __future__ import annotations

import os

import duckdb
import pytest

from churnscope.config import RunConfig
from churnscope.operators.sql import reference_sql
from churnscope.plans import history
from churnscope.plans.warehouse import Warehouse
from churnscope.sources.schemas import TABLES

from .compare import _norm, close


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return history.churn_training_history(spark, sf001).toPandas()


def past(source_dir: str, cutoff: str) -> duckdb.DuckDBPyConnection:
    """The extracts as they stood before the cutoff."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        known = f"WHERE TRY_CAST({history.RECORDED[t]} AS TIMESTAMP) < TIMESTAMP '{cutoff}'" if t in history.RECORDED else ""
        closed = f"REPLACE (CASE WHEN TRY_CAST(closed_date AS TIMESTAMP) < TIMESTAMP '{cutoff}' THEN closed_date END AS closed_date)" if t == "crm_cases" else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * {closed} FROM read_parquet('{path}') {known}")
    con.execute(f"CREATE VIEW every_invoice AS SELECT * FROM read_parquet('{source_dir}/erp_invoices.parquet')")
    return con


@pytest.mark.parametrize(("cutoff", "active", "recent"), [("2025-01-01", "2024-10-03", "2024-12-02"), ("2025-10-01", "2025-07-03", "2025-09-01")])
def test_inputs_and_outcomes_equal_reference(rows, sf001, cutoff, active, recent):
    con = past(sf001, cutoff)
    sql = reference_sql("feature_matrix").replace("2026-01-12", cutoff).replace("2025-10-14", active).replace("2025-12-13", recent)
    outcome = reference_sql("dim_customer_unified").replace("2026-01-12", cutoff).replace("2025-10-14", active)
    stayed = {r[0] for r in con.sql(f"""SELECT unified_customer_id FROM ({outcome}) WHERE erp_customer_id IN (
        SELECT customer FROM every_invoice WHERE TRY_CAST(posting_date AS DATE) BETWEEN DATE '{cutoff}' AND DATE '{cutoff}' + 89)""").fetchall()}
    want = {r[0]: r[1] for r in con.sql(sql).fetchall()}
    got = rows[rows.cutoff.astype(str) == cutoff]
    assert sorted(got.unified_customer_id) == sorted(want) and len(want) > 20
    for r in got.itertuples():
        assert close(_norm(list(r.features)), _norm(want[r.unified_customer_id]), 1e-6)
        assert r.churned == (r.unified_customer_id not in stayed) and r.churn_risk_score == r.features[22]
    assert 0 < len(stayed) < len(want)


def test_backtest_counts_the_later_outcomes(spark, sf001, rows):
    got = {r.scorer: r for r in history.churn_backtest(spark, sf001).collect()}
    last = rows[rows.cutoff == rows.cutoff.max()]
    gone, flagged = last.churned == 1, last.churn_risk_score >= 60
    rule = got["rule"]
    assert tuple(rule)[1:4] == (len(last), gone.sum(), flagged.sum())
    assert rule.precision == pytest.approx((gone & flagged).sum() / max(flagged.sum(), 1))
    assert rule.recall == pytest.approx((gone & flagged).sum() / gone.sum())
    assert got["model"].customers == len(last)
    if 30 <= gone.sum() <= len(last) - 30:
        assert got["model"].roc_auc > 0.5


def test_app_extracts_are_read_once_for_all_dates(spark, sf001):
    class Counted(Warehouse):
        reads = []

        def extract(self, table):
            self.reads.append(table)
            return super().extract(table)

    wh = Counted(spark, sf001)
    activity = history.app_activity(wh, history.CUTOFFS, os.path.join(wh.run_dir, "activity"))
    assert sorted(wh.reads) == ["app_events", "app_sessions"]
    columns = ["customer_email", "engagement_date", "session_count", "avg_session_duration_seconds", "device_types_used", "event_count", "unique_event_types"]
    for cutoff in history.CUTOFFS[::3]:
        alone, shared = (history.PastWarehouse(spark, sf001, RunConfig(as_of=cutoff)) for _ in range(2))
        shared.activity = activity
        want, got = (sorted(map(tuple, w.fct_digital_engagement.select(columns).collect()), key=str) for w in (alone, shared))
        assert got == want and want
