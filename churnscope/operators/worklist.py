"""The rule-based retention worklist: whom to call first, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import first_match, ts_lit
from churnscope.operators.segments import (WORKLIST_CATEGORIES, WORKLIST_CATEGORY_ELSE,
                                           scale_at_least)

WORKLIST_MIN_SCORE = 40

# Recommended actions, in rule order (the first that holds wins).
ACTION_RESOLVE = "Resolve open complaint immediately"
ACTION_WIN_BACK = "Proactive outreach - win back campaign"
ACTION_CHECK_IN = "Check-in call from RM"
ACTION_ONBOARD = "Onboarding follow-up"
ACTION_APP = "Re-engage with app promotion"
ACTION_REVIEW = "Schedule relationship review"


def _stopped_app() -> Column:
    return (F.col("sessions_last_30d") == 0) & (F.col("total_digital_sessions") > 0)


def risk_factors() -> Column:
    """Reasons that hold, comma-joined in a fixed order; '' when none."""
    d = F.col("days_since_last_transaction")
    parts = [
        F.when(F.col("has_open_complaint") == 1, F.lit("Open complaint")),
        F.when(F.col("has_high_priority_complaint") == 1, F.lit("High priority complaint")),
        F.when(d > 60, F.lit("Inactive 60+ days")),
        F.when(d > 90, F.lit("Inactive 90+ days")),
        F.when(F.col("tenure_days") <= 90, F.lit("New customer")),
        F.when(_stopped_app(), F.lit("Stopped using app")),
    ]
    return F.concat_ws(", ", *parts)


def recommended_action() -> Column:
    d = F.col("days_since_last_transaction")
    return first_match([(F.col("has_open_complaint") == 1, ACTION_RESOLVE),
                        (d > 90, ACTION_WIN_BACK), (d > 60, ACTION_CHECK_IN),
                        (F.col("tenure_days") <= 90, ACTION_ONBOARD),
                        (_stopped_app(), ACTION_APP)], ACTION_REVIEW)


def priority_score(risk: Column, value: Column) -> Column:
    """round(0.6 x risk + min(40, value / 10000), 1), half up, in decimal."""
    part = F.least(F.lit(40).cast("decimal(30,10)"),
                   value.cast("decimal(30,10)") / F.lit(10000))
    return F.round(risk.cast("decimal(10,0)") * F.lit(0.6).cast("decimal(2,1)") + part,
                   1).cast("double")


def high_risk_customers(features: DataFrame, c360: DataFrame, cfg: RunConfig) -> DataFrame:
    f = features.where(F.col("churn_risk_score") >= WORKLIST_MIN_SCORE).select(
        "unified_customer_id", "erp_customer_id", "email", "churn_risk_score",
        "engagement_health_score", "total_transaction_amount", "avg_transaction_amount",
        "has_open_complaint", "has_high_priority_complaint", "days_since_last_transaction",
        "days_since_last_engagement", "tenure_days", "sessions_last_30d",
        "total_digital_sessions")
    c = c360.select("unified_customer_id", "customer_name", "phone", "territory",
                    "customer_group", "last_transaction_date", "last_engagement_date",
                    "last_case_date", "rm_note_count", "rm_last_note_date")
    j = f.join(c, "unified_customer_id")
    risk = F.col("churn_risk_score")
    return j.select(
        "unified_customer_id", "erp_customer_id", "customer_name", "email", "phone",
        "territory", "customer_group", "churn_risk_score", "engagement_health_score",
        scale_at_least(risk, WORKLIST_CATEGORIES, WORKLIST_CATEGORY_ELSE).alias("risk_category"),
        F.col("total_transaction_amount").alias("lifetime_value"),
        "avg_transaction_amount",
        risk_factors().alias("risk_factors"),
        "last_transaction_date", "last_engagement_date", "last_case_date",
        "days_since_last_transaction", "days_since_last_engagement",
        recommended_action().alias("recommended_action"),
        priority_score(risk, F.col("total_transaction_amount")).alias("priority_score"),
        "rm_note_count", "rm_last_note_date",
        ts_lit(cfg.run_ts).alias("generated_at"))
