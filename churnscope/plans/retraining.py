"""The churn model kept good: tested each quarter on what customers really did.

The model in force is tested on the newest dates whose outcomes are complete, which
it has never seen. If it misses a target, a model that also learnt from those dates
takes its place.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import UTC
from churnscope.ml import bundle, metrics, prep
from churnscope.plans.history import CUTOFFS, churn_training_history, fit_on
from churnscope.session import materialise, new_run_dir

#: What the model in force must exceed.
TARGETS = {"roc_auc": 0.75, "precision": 0.70, "recall": 0.70, "f1": 0.70}
#: The day of each test, and the date whose customers are tested.
TESTS = tuple(zip((*CUTOFFS[2:], dt.datetime(2026, 1, 1, tzinfo=UTC)), CUTOFFS[1:], strict=True))
REPORT = ("run_date date, tested_cutoff date, customers bigint, churned bigint, roc_auc double, "
          "precision double, recall double, f1 double, retrained boolean, fitted_until date")


def put_in_force(history: DataFrame, until: dt.date, path: str) -> None:
    """Fit a model on all dates up to ``until`` and save it, under that date, as the newest at ``path``."""
    model, width = fit_on(history.where(F.col("cutoff") <= F.lit(until))), len(prep.MODEL_INPUTS)
    bundle.save(history.sparkSession, path, model, until.isoformat(), [0.0] * width, [1.0] * width, prep.MODEL_INPUTS, model.importances(), {})


def quarterly_test(history: DataFrame, run_date: dt.date, tested: dt.date, path: str) -> tuple:
    """Test the saved model on the customers of ``tested`` and replace it if it misses a target."""
    spark = history.sparkSession
    scored = bundle.load(spark, path).model.score(history.where(F.col("cutoff") == F.lit(tested)))
    scored = materialise(scored.select("churned", "probability"), new_run_dir(spark, "quarterly-test"))
    found, churned = metrics.binary_metrics(scored, "churned").first(), scored.where("churned = 1").count()
    missed = any(found[name] is None or found[name] <= least for name, least in TARGETS.items())
    if missed:
        put_in_force(history, tested, path)
    until = dt.date.fromisoformat(bundle.load(spark, path).name)
    return run_date, tested, found.rows, churned, *(found[name] for name in TARGETS), missed, until


def retraining_runs(history: DataFrame, path: str) -> DataFrame:
    """A first model and all quarterly tests; the models are saved at ``path``."""
    put_in_force(history, CUTOFFS[0].date(), path)
    return history.sparkSession.createDataFrame([quarterly_test(history, day.date(), tested.date(), path) for day, tested in TESTS], REPORT)


def churn_model_retraining(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the model did each quarter, and when it was replaced."""
    return retraining_runs(churn_training_history(spark, source_dir), os.path.join(new_run_dir(spark, "models"), "churn"))
