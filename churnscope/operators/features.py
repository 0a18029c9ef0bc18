"""Per-customer model features and the two rule scores.

Everything is computed in one ``select`` over the profile, reading the raw
profile columns.  The rule score therefore sees a null recency (30 points,
"never transacted") and the boolean activity flag, while the published
feature columns carry 999 and 0/1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import first_match, flag, ratio_half_up, ts_lit

# Exact, case-sensitive territory -> region code.
REGION_CODES = [
    (("UAE", "Saudi Arabia", "Kuwait"), 1),
    (("USA", "UK", "Canada"), 2),
    (("India", "Pakistan"), 3),
]
NO_ACTIVITY_DAYS = 999


def _c(name: str) -> Column:
    return F.col(name)


def months10() -> Column:
    """tenure_months x 10 as an exact integer: round(tenure_days / 3), half up."""
    return F.round(_c("tenure_days").cast("decimal(20,0)") / F.lit(3), 0).cast("bigint")


def demographic_columns() -> dict[str, Column]:
    g = F.lower(_c("gender"))
    t = F.lower(_c("customer_type"))
    terr = _c("territory")
    return {
        "gender_encoded": first_match([(g == "male", 1), (g == "female", 2)], 0).cast("int"),
        "customer_type_encoded": first_match(
            [(t == "individual", 1), (t == "company", 2)], 0).cast("int"),
        "region_encoded": first_match(
            [(terr.isin(*names), code) for names, code in REGION_CODES], 0).cast("int"),
    }


def tenure_risk_score() -> Column:
    d = _c("tenure_days")
    return first_match([(d <= 90, 4), (d <= 180, 3), (d <= 365, 2)], 1).cast("int")


def inactivity_risk_score() -> Column:
    d = _c("days_since_last_transaction")
    return first_match([(d.isNull(), 5), (d > 90, 4), (d > 60, 3), (d > 30, 2)], 1).cast("int")


def per_month(count_col: str) -> Column:
    m10 = months10()
    return F.when(m10 > 0, ratio_half_up(_c(count_col) * 10, m10, 2)).otherwise(F.lit(0.0))


def behaviour_columns() -> dict[str, Column]:
    total = _c("total_transactions")
    trend = F.when(total > 0, ratio_half_up(_c("transactions_last_30d") * 12 * months10(),
                                           total * 10, 2)).otherwise(F.lit(0.0))
    return {
        "tenure_risk_score": tenure_risk_score(),
        "transaction_frequency": per_month("total_transactions"),
        "transaction_trend_ratio": trend,
        "days_since_last_transaction": F.coalesce(
            _c("days_since_last_transaction"), F.lit(NO_ACTIVITY_DAYS)).cast("bigint"),
        "inactivity_risk_score": inactivity_risk_score(),
        "complaint_rate": per_month("total_support_cases"),
        "has_open_complaint": flag(_c("open_support_cases") > 0),
        "has_high_priority_complaint": flag(_c("high_priority_cases") > 0),
        "avg_resolution_days": F.coalesce(_c("avg_resolution_days"), F.lit(0.0)).cast("double"),
        "is_digitally_active": flag(_c("is_digitally_active")),
        "app_usage_frequency": per_month("total_digital_sessions"),
        "days_since_last_engagement": F.coalesce(
            _c("days_since_last_engagement"), F.lit(NO_ACTIVITY_DAYS)).cast("bigint"),
        "has_rm_attention": flag(_c("rm_note_count") > 0),
    }


def engagement_health_score() -> Column:
    s = (F.least(F.lit(20), _c("total_transactions") * 4)
         + F.least(F.lit(30), _c("total_digital_sessions") * 3)
         + F.when(_c("transactions_last_30d") > 0, 25).otherwise(0)
         + F.when(_c("sessions_last_30d") > 0, 25).otherwise(0))
    return F.greatest(F.lit(0), F.least(F.lit(100), s)).cast("int")


def churn_risk_score() -> Column:
    """Tenure + inactivity + complaints + digital, on raw profile columns (5..100)."""
    d = _c("tenure_days")
    tenure = first_match([(d <= 90, 25), (d <= 180, 15), (d <= 365, 10)], 5)
    r = _c("days_since_last_transaction")
    inactivity = first_match([(r.isNull(), 30), (r > 90, 25), (r > 60, 15), (r > 30, 10)], 0)
    complaints = first_match([(_c("open_support_cases") > 0, 25),
                              (_c("high_priority_cases") > 0, 15),
                              (_c("total_support_cases") > 3, 10)], 0)
    sessions = _c("total_digital_sessions")
    digital = first_match([((~_c("is_digitally_active")) & (sessions > 0), 20),
                           (sessions == 0, 10)], 0)
    return (tenure + inactivity + complaints + digital).cast("int")


PASS_THROUGH = [
    "tenure_days", "tenure_months", "total_transactions", "total_transaction_amount",
    "avg_transaction_amount", "transactions_last_30d", "amount_last_30d",
    "total_support_cases", "open_support_cases", "high_priority_cases",
    "avg_case_priority", "total_digital_sessions", "total_digital_events",
    "avg_engagement_score", "engagement_days", "sessions_last_30d", "events_last_30d",
    "rm_note_count",
]

FEATURE_COLUMNS = [
    "unified_customer_id", "erp_customer_id", "email", "gender_encoded",
    "customer_type_encoded", "region_encoded", "tenure_days", "tenure_months",
    "tenure_risk_score", "total_transactions", "total_transaction_amount",
    "avg_transaction_amount", "transaction_frequency", "transactions_last_30d",
    "amount_last_30d", "transaction_trend_ratio", "days_since_last_transaction",
    "inactivity_risk_score", "total_support_cases", "open_support_cases",
    "high_priority_cases", "avg_case_priority", "complaint_rate", "has_open_complaint",
    "has_high_priority_complaint", "avg_resolution_days", "total_digital_sessions",
    "total_digital_events", "avg_engagement_score", "engagement_days",
    "is_digitally_active", "app_usage_frequency", "sessions_last_30d", "events_last_30d",
    "days_since_last_engagement", "rm_note_count", "has_rm_attention",
    "engagement_health_score", "churn_risk_score", "feature_generated_at",
]


def demographic_features(c360: DataFrame) -> DataFrame:
    return c360.select("unified_customer_id",
                       *[v.alias(k) for k, v in demographic_columns().items()])


def behaviour_features(c360: DataFrame) -> DataFrame:
    return c360.select("unified_customer_id",
                       *[v.alias(k) for k, v in behaviour_columns().items()])


def engagement_health(c360: DataFrame) -> DataFrame:
    return c360.select("unified_customer_id",
                       engagement_health_score().alias("engagement_health_score"))


def churn_risk(c360: DataFrame) -> DataFrame:
    return c360.select("unified_customer_id", churn_risk_score().alias("churn_risk_score"))


def customer_features(c360: DataFrame, cfg: RunConfig) -> DataFrame:
    """One feature row per customer, in a single projection of the profile."""
    exprs: dict[str, Column] = {c: _c(c) for c in
                                ["unified_customer_id", "erp_customer_id", "email",
                                 *PASS_THROUGH]}
    exprs.update(demographic_columns())
    exprs.update(behaviour_columns())
    exprs["engagement_health_score"] = engagement_health_score()
    exprs["churn_risk_score"] = churn_risk_score()
    exprs["feature_generated_at"] = ts_lit(cfg.run_ts)
    return c360.select(*[exprs[c].alias(c) for c in FEATURE_COLUMNS])
