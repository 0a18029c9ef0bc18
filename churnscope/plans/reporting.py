"""Dashboard report jobs over the gold tables of a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import reports
from churnscope.plans.warehouse import warehouse


def _seg(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).agg_churn_by_segment


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).customer_features


def _worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).high_risk_customers


def kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_cards(_seg(spark, source_dir))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.executive_kpis(_seg(spark, source_dir))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_distribution(_seg(spark, source_dir))


def risk_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_by_territory(_seg(spark, source_dir))


def risk_by_customer_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_by_customer_group(_seg(spark, source_dir))


def risk_by_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_by_tenure(_seg(spark, source_dir))


def risk_by_digital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_by_digital_status(_seg(spark, source_dir))


def risk_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_snapshot(_seg(spark, source_dir))


def risk_score_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_score_bands(_features(spark, source_dir))


def top_priority_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_priority_customers(_worklist(spark, source_dir))


def worklist_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.worklist_by_category(_worklist(spark, source_dir))


def worklist_by_action(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.worklist_by_action(_worklist(spark, source_dir))


def complaint_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.complaint_worklist(_worklist(spark, source_dir))


def digital_engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.digital_engagement_summary(_features(spark, source_dir))


def engagement_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.engagement_bands(_features(spark, source_dir))


def activity_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.activity_bands(_features(spark, source_dir))


def risk_engagement_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_engagement_points(_features(spark, source_dir))


def portfolio_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.portfolio_measures(wh.customer_features, wh.customer_360)
