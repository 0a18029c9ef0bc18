"""Jobs for evaluation and model monitoring that read a predictions table.

Until a model is trained these jobs use the proxy label's pre-noise
probability (``base_probability``) as the churn probability: the reports,
metrics and alerts can then be checked against plain SQL, and they run
unchanged on a real model's predictions (``score_customers``).

Each job takes ``(spark, source_dir)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import UTC, RunConfig
from churnscope.ml import drift, metrics
from churnscope.operators import monitoring, profiling, scoring
from churnscope.plans.training_data import training_data
from churnscope.plans.warehouse import warehouse
from churnscope.session import materialise, new_run_dir, published_dir

# The three weekly scoring days of the shipped history.
HISTORY_DAYS = [dt.datetime(2026, 1, 12, tzinfo=UTC), dt.datetime(2026, 1, 19, tzinfo=UTC),
                dt.datetime(2026, 1, 26, tzinfo=UTC)]


def proxy_predictions(spark: SparkSession, source_dir: str,
                      cfg: RunConfig | None = None) -> DataFrame:
    """One prediction row per customer from the proxy label's base probability."""
    labelled = training_data(warehouse(spark, source_dir, cfg)).labelled
    p = F.col("base_probability")
    return labelled.select(
        "unified_customer_id", "erp_customer_id", "email",
        p.alias("churn_probability"), scoring.ml_risk_tier(p).alias("ml_risk_tier"),
        F.col("churn_risk_score").cast("int").alias("rule_based_risk_score"),
        F.col("engagement_health_score").cast("int").alias("engagement_health_score"))


def held_out_proxy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-split customers with label and the proxy probability as score."""
    td = training_data(warehouse(spark, source_dir))
    return (td.split.where(F.col("split") == "test")
            .select("unified_customer_id", "churn_label",
                    F.col("base_probability").alias("probability")))


# -- held-out evaluation ---------------------------------------------------
def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.binary_metrics(held_out_proxy(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(held_out_proxy(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(held_out_proxy(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_curve(held_out_proxy(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.pr_curve(held_out_proxy(spark, source_dir))


def scored_vs_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do customers churn as often as their scores say?"""
    labelled = training_data(warehouse(spark, source_dir)).labelled
    return drift.calibration(labelled, score="base_probability")


# -- reports over predictions ---------------------------------------------
def high_risk_ml_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.high_risk_ml_customers(proxy_predictions(spark, source_dir),
                                          warehouse(spark, source_dir).customer_360)


def scoring_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.scoring_summary(proxy_predictions(spark, source_dir))


def ml_vs_rule_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.ml_vs_rule_shares(proxy_predictions(spark, source_dir))


def probability_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.probability_stats(proxy_predictions(spark, source_dir))


def tier_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.tier_stats(proxy_predictions(spark, source_dir))


def agreement_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.agreement_matrix(proxy_predictions(spark, source_dir))


def agreement_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.agreement_pivot(proxy_predictions(spark, source_dir))


def agreement_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.agreement_rate(proxy_predictions(spark, source_dir))


def disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.disagreements(proxy_predictions(spark, source_dir))


def probability_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    h = profiling.histogram(proxy_predictions(spark, source_dir), ["churn_probability"], 50)
    return h.drop("feature")


def probability_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.ecdf(proxy_predictions(spark, source_dir), "churn_probability")


def linear_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.linear_trend(proxy_predictions(spark, source_dir),
                                  x="rule_based_risk_score", y="churn_probability")


# -- monitoring runs -------------------------------------------------------
def _snapshot(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> DataFrame:
    preds = proxy_predictions(spark, source_dir, RunConfig(as_of=as_of))
    return monitoring.monitoring_snapshot(preds, as_of.date().isoformat())


def record_snapshot(preds: DataFrame, as_of: dt.datetime, out_dir: str) -> DataFrame:
    """The day's snapshot of a predictions table.

    It is appended to the table ``history`` in ``out_dir``, and the alerts that
    it raises to the table ``alerts`` beside it; both last from run to run.
    """
    snap = materialise(monitoring.monitoring_snapshot(preds, as_of.date().isoformat()),
                       new_run_dir(preds.sparkSession, "snapshot"))
    monitoring.append_history(snap, os.path.join(out_dir, "history"))
    monitoring.append_alerts(snap, os.path.join(out_dir, "alerts"))
    return snap


def model_monitoring_run(spark: SparkSession, source_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Today's snapshot, recorded in ``out_dir``."""
    preds = proxy_predictions(spark, source_dir, RunConfig(as_of=HISTORY_DAYS[0]))
    return record_snapshot(preds, HISTORY_DAYS[0],
                           out_dir or os.path.join(published_dir(spark, source_dir), "monitoring"))


def threshold_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.threshold_alerts(_snapshot(spark, source_dir, HISTORY_DAYS[0]))


def monitoring_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.monitoring_recommendations(_snapshot(spark, source_dir, HISTORY_DAYS[0]))


def _weekly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history table after three weekly monitoring runs (built once per warehouse)."""
    wh = warehouse(spark, source_dir)
    if "weekly history" not in wh.kept:
        path = new_run_dir(spark, "weekly-history")
        for day in HISTORY_DAYS:
            monitoring.append_history(_snapshot(spark, source_dir, day), path)
        wh.kept["weekly history"] = path
    return monitoring.read_history(spark, wh.kept["weekly history"])


def recent_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.recent_history(_weekly_history(spark, source_dir))


def history_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.history_trend(_weekly_history(spark, source_dir))


def prediction_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    stacked = None
    for day in HISTORY_DAYS:
        p = proxy_predictions(spark, source_dir, RunConfig(as_of=day)).withColumn(
            "scoring_date", F.lit(day.date()))
        stacked = p if stacked is None else stacked.unionByName(p)
    return monitoring.prediction_trend(stacked)

