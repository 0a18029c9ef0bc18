"""Risk bands and the churn-by-segment summary.

One rule score has several vocabularies (segment, worklist category, scatter
category, score band); each is a named scale here so reports cannot mix them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import exact_sum, first_match, ts_lit

# (lower bound inclusive, label), tested from the top.
RISK_SEGMENTS = [(60, "High Risk"), (40, "Medium Risk"), (20, "Low Risk")]
RISK_SEGMENT_ELSE = "Minimal Risk"
WORKLIST_CATEGORIES = [(60, "Critical")]
WORKLIST_CATEGORY_ELSE = "High"
THREE_WAY_RISK = [(60, "High Risk"), (40, "Medium Risk")]
THREE_WAY_RISK_ELSE = "Low Risk"
RULE_TIERS = [(60, "High"), (40, "Medium")]
RULE_TIER_ELSE = "Low"
SCORE_BANDS = [(80, "80-100 (Critical)", 1), (60, "60-79 (High)", 2),
               (40, "40-59 (Medium)", 3), (20, "20-39 (Low)", 4)]
SCORE_BAND_ELSE = ("0-19 (Minimal)", 5)
HEALTH_BANDS = [(80, "Highly Engaged (80-100)"), (60, "Engaged (60-79)"),
                (40, "Moderate (40-59)"), (20, "Low Engagement (20-39)")]
HEALTH_BAND_ELSE = "Minimal (0-19)"
# (upper bound inclusive, label, rank) on days since the last transaction.
ACTIVITY_BANDS = [(7, "Active (< 7 days)", 1), (30, "Recent (7-30 days)", 2),
                  (60, "Cooling (30-60 days)", 3), (90, "At Risk (60-90 days)", 4)]
ACTIVITY_BAND_ELSE = ("Inactive (90+ days)", 5)


def scale_at_least(score: Column, scale: list[tuple[int, str]], default: str) -> Column:
    return first_match([(score >= lo, label) for lo, label in scale], default)


def risk_segment(score: Column) -> Column:
    return scale_at_least(score, RISK_SEGMENTS, RISK_SEGMENT_ELSE)


def rule_tier(score: Column) -> Column:
    return scale_at_least(score, RULE_TIERS, RULE_TIER_ELSE)


SEGMENT_DIMENSIONS = ["territory", "customer_group", "tenure_segment",
                      "digital_status", "risk_segment"]


def agg_churn_by_segment(features: DataFrame, c360: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per (dimension, value) of five dimensions, plus an overall row.

    Each customer is expanded into one row per dimension and aggregated once
    (partial aggregation before the shuffle), instead of five separate scans.
    The overall row is a global aggregate, present even with no customers.
    """
    base = features.select("unified_customer_id", "churn_risk_score",
                           "engagement_health_score", "total_transaction_amount").join(
        c360.select("unified_customer_id", "territory", "customer_group",
                    "tenure_segment", "is_digitally_active"), "unified_customer_id")
    seg = risk_segment(F.col("churn_risk_score"))
    base = base.select(
        "churn_risk_score", "engagement_health_score", "total_transaction_amount",
        "territory", "customer_group", "tenure_segment",
        F.when(F.col("is_digitally_active"), "Digitally Active")
        .otherwise("Not Active").alias("digital_status"),
        seg.alias("risk_segment"))

    def measures():
        s = F.col("risk_segment")
        return [F.count(F.lit(1)).alias("customer_count"),
                F.avg("churn_risk_score").alias("avg_risk_score"),
                F.avg("engagement_health_score").alias("avg_engagement_score"),
                exact_sum("total_transaction_amount").alias("total_value"),
                F.count_if(s == "High Risk").alias("high_risk_count"),
                F.count_if(s == "Medium Risk").alias("medium_risk_count"),
                F.count_if(s == "Low Risk").alias("low_risk_count")]

    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.col(d).cast("string").alias("dimension_value"))
                      for d in SEGMENT_DIMENSIONS])
    per_dim = (base.select("*", F.inline(pairs))
               .groupBy("dimension", "dimension_value").agg(*measures()))
    overall = base.agg(*measures()).select(
        F.lit("overall").alias("dimension"), F.lit("All Customers").alias("dimension_value"),
        "*")
    out = per_dim.unionByName(overall)
    return out.select(
        "dimension", "dimension_value",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        F.col("avg_risk_score").cast("double").alias("avg_risk_score"),
        F.col("avg_engagement_score").cast("double").alias("avg_engagement_score"),
        F.col("total_value").cast("double").alias("total_value"),
        F.col("high_risk_count").cast("bigint").alias("high_risk_count"),
        F.col("medium_risk_count").cast("bigint").alias("medium_risk_count"),
        F.col("low_risk_count").cast("bigint").alias("low_risk_count"),
        ts_lit(cfg.run_ts).alias("aggregated_at"))
