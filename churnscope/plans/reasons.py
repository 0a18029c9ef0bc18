"""Why the churn model rates a customer at risk.

An input's effect is how far the customer's probability falls when that input alone
takes the median of the training customers. The inputs with the largest effects are
what the retention team can talk about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.ml import bundle, prep
from churnscope.operators.scoring import ml_risk_tier
from churnscope.plans import modelling
from churnscope.plans.warehouse import Warehouse, warehouse
from churnscope.session import materialise, new_run_dir


def strongest_effects(scored: DataFrame, model, inputs: list[str], most: int = 3) -> DataFrame:
    """The ``most`` inputs of each customer with the largest effects above zero, ties by name.

    ``scored`` has the scaled ``features``, whose medians are zero, the inputs'
    own values as ``values`` and the ``churn_probability``. Every customer is
    scored once more for each input that isn't at its median.
    """
    names = F.array(*map(F.lit, inputs))
    tried = (scored.select("unified_customer_id", "churn_probability", "values", "features", F.explode(F.sequence(F.lit(0), F.lit(len(inputs) - 1))).alias("i"))
             .where(F.col("features")[F.col("i")] != 0)
             .withColumn("features", F.transform("features", lambda x, k: F.when(k == F.col("i"), 0.0).otherwise(x))))
    effect = F.col("churn_probability") - F.col("probability")
    found = model.score(prep.to_vector(tried)).select(
        "unified_customer_id", "churn_probability", names[F.col("i")].alias("feature"), F.col("values")[F.col("i")].alias("value"), effect.alias("effect"))
    strongest = Window.partitionBy("unified_customer_id").orderBy(F.desc("effect"), "feature")  # a row per input
    return (found.where("effect > 0").withColumn("reason_rank", F.row_number().over(strongest)).where(F.col("reason_rank") <= most)
            .select("unified_customer_id", "churn_probability", "reason_rank", "feature", "value", "effect"))


def risk_reasons(wh: Warehouse, path: str) -> DataFrame:
    """Reasons for every customer whom the model saved at ``path`` puts in a tier above Low."""
    saved = bundle.load(wh.spark, path)
    inputs = prep.interaction_features(wh.customer_features)
    rows = modelling.model_rows(inputs.withColumn("values", prep.feature_array(inputs, saved.inputs)), saved, "values")
    scored = saved.model.score(rows).select("unified_customer_id", "values", "features", F.col("probability").alias("churn_probability"))
    at_risk = materialise(scored.where(ml_risk_tier(F.col("churn_probability")) != "Low"), new_run_dir(wh.spark, "at-risk"))
    return strongest_effects(at_risk, saved.model, saved.inputs)


def ml_risk_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to three reasons for each customer at risk, by the final model of the weekly training."""
    path = os.path.join(new_run_dir(spark, "reasons"), "model")
    modelling.training(spark, source_dir).save(path)
    return risk_reasons(warehouse(spark, source_dir), path)
