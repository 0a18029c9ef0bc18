"""Jobs that return one warehouse table for a folder of extracts.

Each takes ``(spark, source_dir)`` and uses the session's shared
``Warehouse`` for that folder, so the materialised dimension, profile and
features are built once however many of these run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import features as feat
from churnscope.plans.warehouse import warehouse


def customer_identity_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).customer_identity_bridge


def dim_customer_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_customer_unified


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_geography


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_product


def fct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_transactions


def fct_support_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_support_cases


def fct_digital_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_digital_engagement


def transaction_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).transaction_metrics


def support_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).support_metrics


def engagement_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).engagement_metrics


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).customer_360


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).customer_features


def demographic_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.demographic_features(warehouse(spark, source_dir).customer_360)


def behaviour_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.behaviour_features(warehouse(spark, source_dir).customer_360)


def engagement_health_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.engagement_health(warehouse(spark, source_dir).customer_360)


def churn_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.churn_risk(warehouse(spark, source_dir).customer_360)


def agg_churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).agg_churn_by_segment


def high_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).high_risk_customers
