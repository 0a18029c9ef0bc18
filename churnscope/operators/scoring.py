"""Model-score tiers and the reports over a predictions table.

A predictions table has one row per customer with ``churn_probability``,
``ml_risk_tier``, ``rule_based_risk_score`` and ``engagement_health_score``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import first_match

# Probability lower bounds (inclusive) -> ML risk tier, tested from the top.
ML_TIERS = [(0.7, "Critical"), (0.5, "High"), (0.3, "Medium")]
ML_TIER_ELSE = "Low"
TIER_ORDER = ["Critical", "High", "Medium", "Low"]
TIER_ACTIONS = {
    "Critical": "Immediate outreach required - assign senior RM",
    "High": "Schedule retention call within 48 hours",
    "Medium": "Include in proactive engagement campaign",
}


def ml_risk_tier(p: Column) -> Column:
    return first_match([(p >= lo, t) for lo, t in ML_TIERS], ML_TIER_ELSE)


def tier_order(tier: Column, default: int = 4) -> Column:
    return first_match([(tier == t, i + 1) for i, t in enumerate(TIER_ORDER[:3])],
                       default).cast("int")


def high_risk_ml_customers(preds: DataFrame, c360: DataFrame) -> DataFrame:
    """Medium tier and above with contact details, a tier action and a priority."""
    p = preds.where(F.col("ml_risk_tier").isin("Critical", "High", "Medium"))
    c = c360.select("unified_customer_id", "customer_name", "phone", "territory",
                    "customer_group", "total_transaction_amount")
    j = p.join(c, "unified_customer_id", "left")
    value = F.coalesce(F.col("total_transaction_amount"), F.lit(0.0))
    action = first_match([(F.col("ml_risk_tier") == t, a) for t, a in TIER_ACTIONS.items()],
                         None)
    priority = F.round(F.col("churn_probability").cast("decimal(30,15)") * 60
                       + F.least(F.lit(40).cast("decimal(30,10)"),
                                 value.cast("decimal(30,10)") / 10000), 1).cast("double")
    return j.select(
        "unified_customer_id", "erp_customer_id", "email", "customer_name", "phone",
        "territory", "customer_group", "churn_probability", "ml_risk_tier",
        "rule_based_risk_score", "engagement_health_score",
        action.alias("recommended_action"), priority.alias("priority_score"),
    ).orderBy(F.desc("churn_probability"), "unified_customer_id")


def scoring_summary(preds: DataFrame) -> DataFrame:
    return (preds.groupBy("ml_risk_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.avg("churn_probability"), 3).alias("avg_churn_prob"),
        F.round(F.avg("rule_based_risk_score"), 1).alias("avg_rule_risk"),
        F.round(F.avg("engagement_health_score"), 1).alias("avg_engagement"))
        .withColumn("sort_order", tier_order(F.col("ml_risk_tier"), 4))
        .orderBy("sort_order"))


def ml_vs_rule_shares(preds: DataFrame) -> DataFrame:
    s = F.col("rule_based_risk_score")

    def pct(cond: Column) -> Column:
        return F.round(F.avg(F.when(cond, 100.0).otherwise(0.0)), 1)

    return (preds.groupBy("ml_risk_tier").agg(
        pct(s >= 60).alias("pct_rule_high_risk"),
        pct((s >= 40) & (s < 60)).alias("pct_rule_medium_risk"),
        pct(s < 40).alias("pct_rule_low_risk"),
        F.count(F.lit(1)).alias("total_customers"))
        .orderBy(tier_order(F.col("ml_risk_tier"), 4)))
