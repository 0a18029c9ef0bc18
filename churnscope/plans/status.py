"""How each customer's standing changed over time, with periods of validity.

The history is a lasting table. A run compares one new snapshot with the open
periods: a changed state closes its period and opens another, a new customer opens
one, and all else stays. Taking the same snapshot again so changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import UTC
from churnscope.functions.columns import date_lit
from churnscope.operators.segments import risk_segment
from churnscope.plans.history import CUTOFFS, past
from churnscope.plans.warehouse import Warehouse, warehouse
from churnscope.session import latest_version, new_run_dir, publish, published

SNAPSHOTS = (*CUTOFFS, dt.datetime(2026, 1, 1, tzinfo=UTC))
TRACKED = ["tenure_segment", "is_digitally_active", "risk_segment"]
PERIODS = ("unified_customer_id string, valid_from date, valid_to date, "
           "tenure_segment string, is_digitally_active boolean, risk_segment string")


def status(wh: Warehouse) -> DataFrame:
    """The tracked state of every customer known to a warehouse."""
    risk = wh.customer_features.select("unified_customer_id", risk_segment(F.col("churn_risk_score")).alias("risk_segment"))
    return wh.customer_360.join(risk, "unified_customer_id").select("unified_customer_id", *TRACKED)


def with_snapshot(history: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """The history after a snapshot of ``day``, which must not lie before the last one.

    A customer whom the snapshot lacks keeps the open period.
    """
    seen = snapshot.select("unified_customer_id", F.struct(*TRACKED).alias("now"))
    is_open = F.col("valid_to").isNull()
    joined = (history.where(is_open).withColumn("known", F.lit(True)).join(seen, "unified_customer_id", "full")
              .withColumn("changed", F.col("known").isNull() | (F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.struct(*TRACKED)))))
    before = joined.where("known").withColumn("valid_to", F.when(F.col("changed"), date_lit(day)))
    opened = joined.where("changed").select("unified_customer_id", date_lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "now.*")
    return history.where(~is_open).unionByName(before.select(history.columns)).unionByName(opened)


def record_status(wh: Warehouse, path: str) -> DataFrame:
    """Bring the history at ``path`` up to date with the state as of the warehouse's day."""
    spark = wh.spark
    history = published(spark, path) if latest_version(spark, path) else spark.createDataFrame([], PERIODS)
    return publish(with_snapshot(history, status(wh), wh.cfg.as_of_date), path)


def customer_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of unchanged risk, tenure and digital status, from five quarterly runs."""
    path = os.path.join(new_run_dir(spark, "status"), "history")
    for day in SNAPSHOTS:
        history = record_status(past(warehouse(spark, source_dir), day), path)
    return history
