"""Proxy churn label derived from behaviour.

The extracts carry no churn outcome, so training uses a label drawn from
behavioural risk points.  Random draws come from MD5 of
``seed:purpose:customer`` rather than a sequential generator: the label of a
customer does not depend on row order or partitioning, and a rerun with the
same seed gives the same labels.  A real outcome column can replace it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import first_match

def _points() -> list[tuple[Column, bool]]:
    """Risk points in hundredths of probability, and whether each rule also
    counts in the 'fallback' variant used to train a first model."""
    d = F.col("days_since_last_transaction")
    return [
        (first_match([(d > 90, 40), (d > 60, 25), (d > 30, 12)], 0), True),
        (F.when(F.col("has_open_complaint") == 1, 30).otherwise(0), True),
        (F.when(F.col("has_high_priority_complaint") == 1, 20).otherwise(0), True),
        (F.when(F.col("total_support_cases") > 3, 12).otherwise(0), False),
        (F.when((F.col("is_digitally_active") == 0) & (F.col("total_digital_sessions") > 0), 25)
         .otherwise(0), True),
        (F.when((F.col("sessions_last_30d") == 0) & (F.col("total_digital_sessions") > 5), 18)
         .otherwise(0), False),
        (F.when(F.col("engagement_health_score") < 30, 20).otherwise(0), True),
        (F.when((F.col("engagement_health_score") >= 30)
                & (F.col("engagement_health_score") < 50), 10).otherwise(0), False),
        (F.when(F.col("tenure_days") < 90, 12).otherwise(0), False),
        (F.when((F.col("transactions_last_30d") == 0) & (F.col("total_transactions") > 0), 18)
         .otherwise(0), True),
        (F.when(F.col("churn_risk_score") > 70, 15).otherwise(0), False),
    ]


MAX_POINTS = 95
NOISE = 0.08


def hash_uniform(seed: int, purpose: str, key: str | Column) -> Column:
    """A uniform draw in [0, 1) from MD5(seed:purpose:key)'s first 8 hex digits."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), k))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def base_points(variant: str = "train") -> Column:
    if variant not in ("train", "fallback"):
        raise ValueError("variant is 'train' or 'fallback'")
    total = F.lit(0)
    for expr, in_fallback in _points():
        if variant == "train" or in_fallback:
            total = total + F.coalesce(expr, F.lit(0))
    return total


def churn_label(features: DataFrame, seed: int = 42, variant: str = "train",
                key: str = "unified_customer_id") -> DataFrame:
    """Adds base_probability, final_probability and churn_label to ``features``."""
    base = F.least(F.lit(MAX_POINTS), base_points(variant)) / F.lit(100.0)
    noisy = base + F.lit(2 * NOISE) * hash_uniform(seed, "noise", key) - F.lit(NOISE)
    final = F.greatest(F.lit(0.0), F.least(F.lit(1.0), noisy))
    labelled = features.withColumns({"base_probability": base.cast("double"),
                                     "final_probability": final.cast("double")})
    return labelled.withColumn(
        "churn_label",
        F.when(hash_uniform(seed, "draw", key) < F.col("final_probability"), 1)
        .otherwise(0).cast("int"))
