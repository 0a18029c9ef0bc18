"""The six churn classifiers, fitted on the prepared training rows.

Training rows carry ``vec`` (the scaled model inputs as an ML vector),
``features`` (the same as an array), ``label`` (double), ``weight`` (the
balanced class weight) and ``churn_label``.  Every fitted model scores a
DataFrame to ``probability`` (class 1, in [0, 1]) and ``prediction``
(1 iff probability > 0.5), and reports impurity importances when it has them.

The logistic regression is Spark ML's, fitted on all rows.  The five tree
ensembles are grown by ``churnscope.ml.trees`` on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.ml import trees
from churnscope.ml.trees import Settings

SEED = 42

#: Job name -> how the trees are grown, in the order the leaderboard lists ties;
#: the logistic regression has no trees.
MODELS: dict[str, Settings | None] = {
    "fit_random_forest": Settings("forest", 300, 15, min_split=5, min_leaf=2, balanced=True),
    "fit_hist_boosting": Settings("curvature", 300, 10, min_leaf=20),
    "fit_gradient_boosting": Settings("gradient", 200, 6, share=0.8),
    "fit_extra_trees": Settings("drawn", 300, 15, min_split=5, balanced=True),
    "fit_adaboost": Settings("stumps", 200, 1),
    "fit_logistic": None,
}


def _outputs(est):
    return (est.setFeaturesCol("vec").setLabelCol("label")
            .setPredictionCol("_pred").setProbabilityCol("_prob")
            .setRawPredictionCol("_raw"))


@dataclass
class SparkModel:
    """A fitted Spark ML classifier."""

    name: str
    model: object

    def score(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df)
        p = vector_to_array(F.col("_prob"))[1]
        return (out.withColumn("probability", p.cast("double"))
                .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
                .drop("_pred", "_prob", "_raw"))

    def importances(self) -> list[float] | None:
        imp = getattr(self.model, "featureImportances", None)
        if imp is None:
            return None
        values = [float(v) for v in imp.toArray()]
        total = sum(values)
        return [v / total for v in values] if total > 0 else values


def _weight_sum(train: DataFrame) -> float:
    return float(train.agg(F.sum("weight")).first()[0] or 1.0)


def fit_logistic(train: DataFrame, c: float = 1.0, seed: int = SEED) -> SparkModel:
    """min 0.5 ||w||^2 + C sum_i weight_i logloss_i, intercept unpenalised.

    Spark minimises sum(weight logloss) / sum(weight) + regParam / 2 ||w||^2;
    dividing the target objective by C x sum(weight) gives regParam = 1 / (C x sum(weight)).
    """
    lr = _outputs(LogisticRegression(
        maxIter=1000, tol=1e-10, elasticNetParam=0.0, standardization=False,
        fitIntercept=True, regParam=1.0 / (c * _weight_sum(train)))).setWeightCol("weight")
    return SparkModel("fit_logistic", lr.fit(train))


def fit(name: str, train: DataFrame, **changed) -> SparkModel | trees.TreeModel:
    """One of the ``MODELS``, with some of its tree settings ``changed``."""
    if MODELS[name] is None:
        return fit_logistic(train)
    return trees.fit_all(train, {name: replace(MODELS[name], **changed)})[name]
