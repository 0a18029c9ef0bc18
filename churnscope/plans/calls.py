"""Whether retention calls keep customers.

The team calls those at risk, who leave more often anyway, so called and uncalled
customers are compared within a risk segment. Risk is what was known before the
calls, leaving what happened after them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import date_lit, parse_date
from churnscope.operators.segments import risk_segment
from churnscope.plans.history import CUTOFFS, churn_training_history, past
from churnscope.plans.warehouse import Warehouse, warehouse

COUNTS = ("called", "called_left", "not_called", "not_called_left")


def calls_and_outcomes(wh: Warehouse, history: DataFrame) -> DataFrame:
    """Risk segment, ``was_called`` and ``has_left`` of each customer in each period between two cutoffs.

    A customer is called within the period, and has left if silent after its end.
    """
    tasks = wh.extract("crm_tasks").where("subject = 'Retention call' and status = 'Completed'")
    day, periods = parse_date("activity_date"), []
    for start, end in zip(CUTOFFS, CUTOFFS[1:]):
        first, after = date_lit(start.date()), date_lit(end.date())
        reached = tasks.where((day >= first) & (day < after)).select("sf_contact_id").distinct()
        called = (past(wh, start).dim_customer_unified.select("unified_customer_id", "sf_contact_id")
                  .join(reached, "sf_contact_id").select("unified_customer_id", F.lit(True).alias("was_called")))
        left = history.where((F.col("cutoff") == after) & (F.col("churned") == 1)).select("unified_customer_id", F.lit(True).alias("has_left"))
        known = history.where(F.col("cutoff") == first).select("unified_customer_id", risk_segment(F.col("churn_risk_score")).alias("risk_segment"))
        periods.append(known.join(called, "unified_customer_id", "left").join(left, "unified_customer_id", "left"))
    return reduce(DataFrame.unionByName, periods).select("risk_segment", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("was_called", "has_left")])


def call_effect(customers: DataFrame) -> DataFrame:
    """How much more often called customers leave than others, per segment and over all.

    A negative effect means that calls keep customers. Without customers on both
    sides there is none. Over all, segments weigh by their called customers.
    """
    called, left = F.col("was_called"), F.col("has_left")
    groups = customers.groupBy("risk_segment").agg(*[F.count_if(c).alias(name) for name, c in zip(
        COUNTS, (called, called & left, ~called, ~called & left), strict=True)])
    p, q = F.try_divide("called_left", "called"), F.try_divide("not_called_left", "not_called")
    variance = F.try_divide(p * (1 - p), F.col("called")) + F.try_divide(q * (1 - q), F.col("not_called"))
    segments = groups.withColumns({"effect": p - q, "std_error": F.sqrt(variance)})
    weight = F.sum(F.when(F.col("effect").isNotNull(), F.col("called")))
    total = segments.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.try_divide(F.sum(F.col("effect") * F.col("called")), weight).alias("effect"),
        F.try_divide(F.sqrt(F.sum(F.pow(F.col("called") * F.col("std_error"), 2))), weight).alias("std_error"))
    return segments.unionByName(total.withColumn("risk_segment", F.lit("All Customers")))


def retention_call_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether called customers stay more often than uncalled ones at equal risk."""
    return call_effect(calls_and_outcomes(warehouse(spark, source_dir), churn_training_history(spark, source_dir)))
