"""Model inputs as they were known on past dates, with what customers then did.

A model judged on labels that come from its own inputs can only repeat a rule.
Here every input is computed from rows that had been recorded by the date, and
the label is whether the customer made no transaction in the days after it.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import UTC, RunConfig
from churnscope.functions.columns import attach_row, date_lit, first_match, parse_date, parse_ts, ts_lit
from churnscope.ml import metrics, models, prep, trees
from churnscope.operators import facts
from churnscope.plans.warehouse import Warehouse, warehouse
from churnscope.session import materialise, new_run_dir

CUTOFFS = tuple(dt.datetime(2025, month, 1, tzinfo=UTC) for month in (1, 4, 7, 10))
#: A customer without a transaction for so long has churned.
SILENT_DAYS = 90
#: When each table's rows were recorded.
RECORDED = {
    "erp_customers": "creation", "erp_items": "creation", "erp_territories": "creation", "erp_invoices": "creation",
    "crm_contacts": "created_date", "crm_cases": "created_date",
    "app_sessions": "created_at", "app_events": "created_at", "customer_notes": "note_date",
}
#: The rule score from which a customer counts as at high risk.
RULE_FLAG = 60


class AppActivity(NamedTuple):
    """Sessions and daily counts, each row with the first date by which it had been recorded."""

    sessions: DataFrame
    session_counts: DataFrame
    event_counts: DataFrame


class PastWarehouse(Warehouse):
    """The warehouse as it would have been built at ``cfg.as_of``, from the rows recorded before.

    Rows whose time of recording is missing or doesn't parse are left out, and
    a case closed later is still open.
    """

    #: App activity that was read once for several dates, if any.
    activity: AppActivity | None = None

    def extract(self, table: str) -> DataFrame:
        rows = super().extract(table)
        if table in RECORDED:
            rows = rows.where(parse_ts(RECORDED[table]) < ts_lit(self.cfg.as_of))
        if table == "crm_cases":
            rows = rows.withColumn("closed_date", F.when(parse_ts("closed_date") < ts_lit(self.cfg.as_of), F.col("closed_date")))
        return rows

    def staged(self, table: str) -> DataFrame:
        if table == "app_sessions" and self.activity:
            return self._known(self.activity.sessions)
        return super().staged(table)

    def engagement_counts(self) -> tuple[DataFrame, DataFrame]:
        if self.activity:
            return self._known(self.activity.session_counts), self._known(self.activity.event_counts)
        return super().engagement_counts()

    def _known(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col(facts.KNOWN) <= ts_lit(self.cfg.as_of)).drop(facts.KNOWN)


def past(wh: Warehouse, as_of: dt.datetime) -> PastWarehouse:
    """The warehouse of an earlier date over the same extracts, built once."""
    return wh.kept.setdefault(f"as of {as_of.date()}", PastWarehouse(wh.spark, wh.source_dir, RunConfig(as_of=as_of, run_ts=wh.cfg.run_ts), wh.fmt))


def app_activity(wh: Warehouse, dates: tuple[dt.datetime, ...], folder: str) -> AppActivity:
    """The app's sessions and daily counts for the warehouses of all ``dates``, written to ``folder``.

    Sessions and events are the largest extracts. They are read and parsed once, not once a date.
    """
    def recorded(table: str) -> DataFrame:
        by = [(F.col("created_at") < ts_lit(d), ts_lit(d)) for d in sorted(dates)]
        rows = wh.staged(table).where(F.col("created_at") < ts_lit(max(dates)))
        return rows.withColumn(facts.KNOWN, first_match(by, None))

    sessions = materialise(recorded("app_sessions"), os.path.join(folder, "sessions"))
    counts = {"session_counts": facts.session_counts(sessions), "event_counts": facts.event_counts(sessions, recorded("app_events"))}
    return AppActivity(sessions, **{name: materialise(rows, os.path.join(folder, name)) for name, rows in counts.items()})


def later_buyers(invoices: DataFrame, cutoff: dt.datetime, days: int = SILENT_DAYS) -> DataFrame:
    """Distinct ``erp_customer_id`` with any transaction from the cutoff to ``days`` - 1 days later."""
    posted = parse_date("posting_date")
    end = cutoff.date() + dt.timedelta(days=days - 1)
    return (invoices.where(posted.between(date_lit(cutoff.date()), date_lit(end)) & F.col("customer").isNotNull())
            .select(F.col("customer").alias("erp_customer_id")).distinct())


def observed(then: Warehouse, invoices: DataFrame) -> DataFrame:
    """One row for each customer known to ``then``: rule score, model inputs and the later outcome."""
    cutoff = then.cfg.as_of
    inputs = prep.interaction_features(then.customer_features)
    stayed = later_buyers(invoices, cutoff).withColumn("stayed", F.lit(True))
    return (inputs.select("unified_customer_id", "erp_customer_id", "churn_risk_score", prep.feature_array(inputs).alias("features"))
            .join(stayed, "erp_customer_id", "left")
            .select(date_lit(cutoff.date()).alias("cutoff"), "unified_customer_id", "churn_risk_score", "features",
                    F.when(F.col("stayed"), 0).otherwise(1).alias("churned")))


def training_history(wh: Warehouse, cutoffs: tuple[dt.datetime, ...] = CUTOFFS) -> DataFrame:
    """What was known on each cutoff and what came after, written once.

    The cutoffs share one reading of the app's activity. Beyond it they don't
    depend on each other, so their warehouses are built side by side.
    """
    invoices = wh.extract("erp_invoices").select("customer", "posting_date")
    folder = os.path.join(wh.run_dir, "churn_training_history")
    activity = app_activity(wh, cutoffs, os.path.join(wh.run_dir, "app_activity"))

    def one(cutoff: dt.datetime) -> DataFrame:
        then = past(wh, cutoff)
        then.activity = activity
        return materialise(observed(then, invoices), os.path.join(folder, f"known={cutoff.date()}"))

    with ThreadPoolExecutor(len(cutoffs)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, cutoffs))


def fit_on(rows: DataFrame) -> trees.TreeModel:
    """The churn forest on history rows, with both outcomes weighing the same."""
    weights = prep.class_weights(rows, "churned").select("churned", "weight")
    return models.fit("fit_random_forest", rows.join(F.broadcast(weights), "churned").withColumn("label", F.col("churned").cast("double")))


def backtest(history: DataFrame, folder: str) -> DataFrame:
    """How well the model and the rule foresee churn on the last cutoff of ``history``.

    The model learns from the earlier cutoffs alone. One row each for 'model',
    which flags a probability above one half, and 'rule', which flags scores of
    60 or more. The scored rows are written to ``folder``.
    """
    last = F.lit(history.agg(F.max("cutoff")).first()[0])
    model = fit_on(history.where(F.col("cutoff") < last))
    scored = model.score(history.where(F.col("cutoff") == last)).select("unified_customer_id", "churned", "probability", "churn_risk_score")
    scored = materialise(scored, folder)
    return (_judged(scored, "model", "probability", 0.5)
            .unionByName(_judged(scored, "rule", "churn_risk_score", RULE_FLAG - 1)))


def _judged(scored: DataFrame, scorer: str, score: str, threshold: float) -> DataFrame:
    """One scorer's row; scores above ``threshold`` flag a customer."""
    counts = scored.agg(F.count("*").alias("customers"), F.count_if(F.col("churned") == 1).alias("churned"),
                        F.count_if(F.col(score) > threshold).alias("flagged"))
    quality = metrics.binary_metrics(scored, "churned", score, threshold).select("precision", "recall", "roc_auc")
    return attach_row(counts, quality).select(F.lit(scorer).alias("scorer"), "customers", "churned", "flagged", "precision", "recall", "roc_auc")


def churn_training_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inputs known on four past dates, each with the outcome of the 90 days after it."""
    wh = warehouse(spark, source_dir)
    if "training history" not in wh.kept:
        wh.kept["training history"] = training_history(wh)
    return wh.kept["training history"]


def churn_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the churn model and the rule foresee who stops transacting, on outcomes unknown to both."""
    return backtest(churn_training_history(spark, source_dir), new_run_dir(spark, "backtest"))
