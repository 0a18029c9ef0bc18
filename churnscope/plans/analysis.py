"""Jobs for model preparation, profiling, monitoring of features, and the
customer-level extras (revenue momentum, login risk, record linkage,
reference checks).  Each takes ``(spark, source_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import UTC, RunConfig
from churnscope.ml import drift, prep
from churnscope.operators import activity, matching, monitoring, people, profiling, quality
from churnscope.plans.training_data import training_data
from churnscope.plans.warehouse import warehouse
from churnscope.sources.schemas import TABLES


def _td(spark: SparkSession, source_dir: str):
    return training_data(warehouse(spark, source_dir))


def churn_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return _td(spark, source_dir).labelled.select(
        "unified_customer_id", "base_probability", "final_probability", "churn_label")


def interaction_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.interaction_features(warehouse(spark, source_dir).customer_features).select(
        "unified_customer_id", *prep.INTERACTION_COLUMNS)


def cap_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _td(spark, source_dir).caps


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.feature_matrix(prep.interaction_features(
        warehouse(spark, source_dir).customer_features))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return _td(spark, source_dir).split.select("unified_customer_id", "churn_label", "split")


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return _td(spark, source_dir).scaler


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.class_weights(_td(spark, source_dir).split.where(F.col("split") == "train"))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_numeric(warehouse(spark, source_dir).customer_features)


def missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.missing_values(warehouse(spark, source_dir).customer_360)


PROFILE_CATEGORIES = ["tenure_segment", "territory", "customer_group", "lead_source",
                      "primary_source"]


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.value_counts(warehouse(spark, source_dir).customer_360, PROFILE_CATEGORIES)


def feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.histogram(warehouse(spark, source_dir).customer_features,
                               monitoring.MONITORED, 30)


def churn_feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where customers who churned and those who stayed differ, input by input."""
    return profiling.histogram(_td(spark, source_dir).labelled, LABEL_PROFILED, 30, by="churn_label")


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.correlation_matrix(warehouse(spark, source_dir).customer_features)


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    f = warehouse(spark, source_dir).customer_features
    labelled = _td(spark, source_dir).labelled.select("unified_customer_id", "churn_label")
    return profiling.target_correlation(f.join(labelled, "unified_customer_id"), "churn_label",
                                        profiling.numeric_columns(f))


BOX_FEATURES = ["tenure_days", "total_transactions", "days_since_last_transaction",
                "total_support_cases", "total_digital_sessions", "engagement_health_score",
                "churn_risk_score", "avg_resolution_days"]


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.box_stats(_td(spark, source_dir).labelled, BOX_FEATURES, "churn_label")


#: Inputs whose distribution is compared between the two labels.
LABEL_PROFILED = ["tenure_days", "total_transactions", "days_since_last_transaction",
                  "total_support_cases", "total_digital_sessions", "engagement_health_score",
                  "churn_risk_score", "transactions_last_30d", "sessions_last_30d"]


def feature_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.feature_stats(warehouse(spark, source_dir).customer_features)


APPROX_QS = [0.25, 0.5, 0.75, 0.9, 0.95]


def _input_values(features: DataFrame) -> DataFrame:
    """(feature, value) rows of the model inputs."""
    names = F.array(*[F.lit(n) for n in prep.MODEL_INPUTS])
    matrix = prep.feature_matrix(prep.interaction_features(features))
    return matrix.select(F.posexplode("features").alias("_pos", "value")).select(
        F.element_at(names, F.col("_pos") + 1).alias("feature"), "value")


def approx_feature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_quantiles(_input_values(warehouse(spark, source_dir).customer_features),
                                      APPROX_QS)


#: The day whose customers are held against the training rows.
DRIFT_DAY = dt.datetime(2026, 1, 26, tzinfo=UTC)


def drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which model inputs have moved since training, and how far."""
    today = warehouse(spark, source_dir, RunConfig(as_of=DRIFT_DAY)).customer_features
    trained = _td(spark, source_dir).split.where(F.col("split") == "train")
    return drift.stability_index(_input_values(trained), _input_values(today))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return activity.revenue_trend(wh.fct_transactions, wh.cfg)


#: The last complete month of the extracts.
LAST_MONTH = dt.date(2025, 12, 1)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers stay, by the month in which they came."""
    return activity.cohort_retention(warehouse(spark, source_dir).fct_transactions, LAST_MONTH)


def login_complaint_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return activity.login_complaint_risk(
        wh.dim_customer_unified, wh.staged("erp_customers"), wh.staged("crm_contacts"),
        wh.staged("app_sessions"), wh.fct_support_cases, wh.cfg)


def match_phone_or_email(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return matching.match_phone_or_email(wh.extract("erp_customers"), wh.extract("crm_contacts"))


def resolve_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which records of the four source systems are the same person."""
    wh = warehouse(spark, source_dir)
    return people.resolve_people(people.source_records(
        *(wh.extract(t) for t in ("erp_customers", "crm_contacts", "app_sessions", "customer_notes"))))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return quality.orphan_references({t: wh.extract(t) for t in TABLES})
