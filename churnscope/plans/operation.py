"""The churn model in operation: trained once, then scoring and watched day by day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.operators import monitoring
from churnscope.plans import evaluation, modelling
from churnscope.plans.warehouse import warehouse
from churnscope.session import new_run_dir

REPORT = ("run_date date, model_name string, model_source string, customers bigint, "
          "mean_churn_probability double, alerts bigint, history_rows bigint")


def score_and_watch(spark: SparkSession, source_dir: str, store: str, as_of: dt.datetime) -> tuple:
    """Score every customer as of a day with the model in ``store`` and record how the scores lie.

    Monitoring reads the predictions just published. Returns the day's row of the report.
    """
    wh = warehouse(spark, source_dir, RunConfig(as_of=as_of))
    preds = modelling.score_all(wh, os.path.join(store, "model_bundle"), os.path.join(store, "predictions"))
    watched = os.path.join(store, "monitoring")
    evaluation.record_snapshot(preds, as_of, watched)
    name, source, customers, mean = preds.agg(
        F.max("model_name"), F.max("model_source"), F.count("*"), F.avg("churn_probability")).first()
    alerts = spark.read.parquet(os.path.join(watched, "alerts")).where(F.col("report_date") == as_of.date().isoformat())
    return as_of.date(), name, source, customers, mean, alerts.count(), monitoring.read_history(spark, os.path.join(watched, "history")).count()


def train_and_operate(spark: SparkSession, source_dir: str, store: str, days: list[dt.datetime]) -> DataFrame:
    """Train the model, then score and watch on each of the days; everything stays in ``store``."""
    modelling.train_churn_model(spark, source_dir, os.path.join(store, "model_bundle"))
    return spark.createDataFrame([score_and_watch(spark, source_dir, store, day) for day in days], REPORT)


def train_score_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three weekly scoring days with one trained model, in a store of their own."""
    return train_and_operate(spark, source_dir, new_run_dir(spark, "store"), evaluation.HISTORY_DAYS)
