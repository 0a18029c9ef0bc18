"""Customer profile (customer 360): per-customer metrics over the facts.

Lifetime and last-30-day metrics come out of one conditional aggregate per
fact, and all three aggregates are keyed by ``unified_customer_id``, so the
joins onto the dimension line up on one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import (date_lit, exact_avg, exact_sum, first_match, ts_lit,
                                          whole_days)

# Tenure days -> segment, upper bounds inclusive, tested in order.
TENURE_SEGMENTS = [(90, "New"), (365, "Established"), (730, "Loyal")]
TENURE_SEGMENT_ELSE = "Long-term"


def transaction_metrics(fct_tx: DataFrame, cfg: RunConfig) -> DataFrame:
    recent = F.col("transaction_date") >= date_lit(cfg.recent_cutoff.date())
    status = F.col("transaction_status")
    return (fct_tx.where(F.col("unified_customer_id").isNotNull())
            .groupBy("unified_customer_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 exact_sum("transaction_amount").alias("total_transaction_amount"),
                 exact_avg("transaction_amount").alias("avg_transaction_amount"),
                 F.min("transaction_date").alias("first_transaction_date"),
                 F.max("transaction_date").alias("last_transaction_date"),
                 F.count_if(status == "Completed").alias("completed_transactions"),
                 F.count_if(status == "Pending").alias("pending_transactions"),
                 F.count_if(status == "Failed").alias("failed_transactions"),
                 F.count_if(recent).alias("transactions_last_30d"),
                 F.coalesce(exact_sum(F.when(recent, F.col("transaction_amount"))),
                            F.lit(0.0)).alias("amount_last_30d")))


def support_metrics(fct_cases: DataFrame) -> DataFrame:
    return (fct_cases.where(F.col("unified_customer_id").isNotNull())
            .groupBy("unified_customer_id")
            .agg(F.count(F.lit(1)).alias("total_cases"),
                 F.count_if(~F.col("is_closed")).alias("open_cases"),
                 F.count_if(F.col("case_priority") == "High").alias("high_priority_cases"),
                 F.sum("priority_score").cast("bigint").alias("total_priority_score"),
                 F.avg("priority_score").alias("avg_priority_score"),
                 F.avg("resolution_days").alias("avg_resolution_days"),
                 F.min("created_at").alias("first_case_date"),
                 F.max("created_at").alias("last_case_date")))


def engagement_metrics(fct_eng: DataFrame, cfg: RunConfig) -> DataFrame:
    recent = F.col("engagement_date") >= date_lit(cfg.recent_cutoff.date())
    return (fct_eng.where(F.col("unified_customer_id").isNotNull())
            .groupBy("unified_customer_id")
            .agg(F.sum("session_count").cast("bigint").alias("total_sessions"),
                 F.sum("total_session_duration_seconds").cast("bigint")
                 .alias("total_session_duration_seconds"),
                 F.avg("avg_session_duration_seconds").alias("avg_session_duration_seconds"),
                 F.sum("event_count").cast("bigint").alias("total_events"),
                 F.avg("engagement_score").alias("avg_engagement_score"),
                 F.max("engagement_score").alias("max_engagement_score"),
                 F.min("engagement_date").alias("first_engagement_date"),
                 F.max("engagement_date").alias("last_engagement_date"),
                 F.count_distinct("engagement_date").alias("engagement_days"),
                 F.coalesce(F.sum(F.when(recent, F.col("session_count"))), F.lit(0))
                 .cast("bigint").alias("sessions_last_30d"),
                 F.coalesce(F.sum(F.when(recent, F.col("event_count"))), F.lit(0))
                 .cast("bigint").alias("events_last_30d")))


def tenure_months(days_col: str = "tenure_days"):
    """round(days / 30, 1), half up, through decimal arithmetic."""
    return F.round(F.col(days_col).cast("decimal(20,0)") / F.lit(30).cast("decimal(2,0)"),
                   1).cast("double")


def tenure_segment(days_col: str = "tenure_days"):
    d = F.col(days_col)
    return first_match([(d <= b, label) for b, label in TENURE_SEGMENTS], TENURE_SEGMENT_ELSE)


def customer_360(dim: DataFrame, tx_metrics: DataFrame, case_metrics: DataFrame,
                 eng_metrics: DataFrame, cfg: RunConfig) -> DataFrame:
    """The dimension left-joined to the three metric sets on the unified id."""
    j = (dim.join(tx_metrics, "unified_customer_id", "left")
         .join(case_metrics, "unified_customer_id", "left")
         .join(eng_metrics, "unified_customer_id", "left"))

    def z(c: str, t: str = "bigint"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    as_of_date = date_lit(cfg.as_of_date)
    return j.select(
        "unified_customer_id", "erp_customer_id", "sf_contact_id", "app_customer_email",
        "customer_name", "email", "phone", "gender", "customer_type", "customer_group",
        "territory", "lead_source", "tenure_days",
        tenure_months().alias("tenure_months"),
        tenure_segment().alias("tenure_segment"),
        z("total_transactions"),
        z("total_transaction_amount", "double"),
        z("avg_transaction_amount", "double"),
        "first_transaction_date", "last_transaction_date",
        z("completed_transactions"), z("failed_transactions"),
        z("transactions_last_30d"), z("amount_last_30d", "double"),
        F.coalesce("total_cases", F.lit(0)).cast("bigint").alias("total_support_cases"),
        F.coalesce("open_cases", F.lit(0)).cast("bigint").alias("open_support_cases"),
        z("high_priority_cases"),
        F.coalesce("avg_priority_score", F.lit(0.0)).cast("double").alias("avg_case_priority"),
        F.col("avg_resolution_days").cast("double").alias("avg_resolution_days"),
        "first_case_date", "last_case_date",
        "total_app_sessions", "is_digitally_active",
        F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_digital_sessions"),
        F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_digital_events"),
        z("avg_engagement_score", "double"),
        z("engagement_days"),
        "first_engagement_date", "last_engagement_date",
        z("sessions_last_30d"), z("events_last_30d"),
        F.col("note_count").alias("rm_note_count"),
        F.col("last_note_date").alias("rm_last_note_date"),
        F.datediff(as_of_date, "last_transaction_date").cast("bigint")
        .alias("days_since_last_transaction"),
        F.datediff(as_of_date, "last_engagement_date").cast("bigint")
        .alias("days_since_last_engagement"),
        whole_days("last_case_date", ts_lit(cfg.as_of)).cast("bigint")
        .alias("days_since_last_case"),
        "primary_source",
        ts_lit(cfg.run_ts).alias("updated_at"))
